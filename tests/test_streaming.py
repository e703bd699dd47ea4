"""Streaming jobs over inputs split into several files in shuffled order equal the batch answers."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from helpers import assert_same_rows, sql_rows
from golden import fresh_store, new_folder, session, trial, unit, write_inputs
from spikeweave import jobs
from spikeweave.plans.ingest import run_load
from spikeweave.schemas import NEURONS
from spikeweave.sources.store import Store
from spikeweave.streaming import jobs as streams


def _split(spark, df, folder, n):
    # Several files, rows shuffled between them, one file per micro-batch.
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return folder


def test_region_firing_stream_matches_batch(spark, odd_dir, scratch):
    work = new_folder(scratch, "stream-regions")
    neurons = jobs.stored(spark, odd_dir)["neurons"]
    source = _split(spark, neurons.unionByName(neurons.limit(10)), f"{work}/in", 4)
    got = streams.region_firing_stream(spark, source, work, files_per_batch=1)
    _, want = sql_rows(odd_dir, streams.STREAMING_REGION_FIRING_SQL)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_asset_watch_stream_matches_batch(spark, odd_dir, scratch):
    work = new_folder(scratch, "stream-assets")
    source = _split(spark, jobs.listing(spark, odd_dir), f"{work}/in", 3)
    got = streams.asset_watch_stream(spark, source, work, files_per_batch=1)
    _, want = sql_rows(odd_dir, streams.STREAMING_ASSET_WATCH_SQL)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_ingest_stream_matches_batch_load(spark, odd_dir, scratch):
    work = new_folder(scratch, "stream-ingest")
    docs = jobs.decoded(spark, odd_dir)
    source = _split(spark, docs.unionByName(docs.limit(3)), f"{work}/in", 3)
    stream_store = Store.of_folder(odd_dir, root=f"{work}/store")
    streamed = streams.ingest_stream(spark, jobs.listing(spark, odd_dir), source, stream_store, work, files_per_batch=1)
    batch_store = Store.of_folder(odd_dir, root=f"{work}/batch-store")
    run_load(spark, jobs.listing(spark, odd_dir), docs, batch_store)
    cols = ["session_id", "unit_index", "brain_region", "n_spikes", "mean_firing_rate"]
    want = batch_store.read(spark, "neurons").select(*cols)
    assert_same_rows([tuple(r) for r in streamed.select(*cols).collect()], [tuple(r) for r in want.collect()])
    ids = [r["neuron_id"] for r in streamed.collect()]
    assert len(ids) == len(set(ids))
    for name in ("sessions", "subjects"):
        assert_same_rows([tuple(r) for r in stream_store.read(spark, name).collect()],
                         [tuple(r) for r in batch_store.read(spark, name).collect()])


def test_region_firing_stream_restarts_from_its_checkpoint(spark, odd_dir, scratch):
    work = new_folder(scratch, "stream-restart")
    neurons = jobs.stored(spark, odd_dir)["neurons"]
    first, second = neurons.randomSplit([0.5, 0.5], seed=3)
    first.repartition(2).write.mode("overwrite").parquet(f"{work}/in")
    streams.region_firing_stream(spark, f"{work}/in", work).collect()
    second.repartition(2).write.mode("append").parquet(f"{work}/in")
    got = streams.region_firing_stream(spark, f"{work}/in", work)
    _, want = sql_rows(odd_dir, streams.STREAMING_REGION_FIRING_SQL)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_streams_read_tables_of_part_files(spark, odd_dir, scratch):
    # The same tables as one file and as folders of three part files.
    parts = new_folder(scratch, "parts")
    for path in sorted(glob.glob(f"{odd_dir}/*.parquet")):
        spark.read.parquet(path).repartition(3).write.parquet(f"{parts}/{os.path.basename(path)}")
    for job in (jobs.streaming_region_firing, jobs.streaming_asset_watch):
        assert_same_rows([tuple(r) for r in job(spark, parts).collect()], [tuple(r) for r in job(spark, odd_dir).collect()])
    units = lambda folder: jobs.streaming_ingest(spark, folder).select("session_id", "unit_index", "n_spikes")
    assert_same_rows([tuple(r) for r in units(parts).collect()], [tuple(r) for r in units(odd_dir).collect()])


def test_empty_stream_gives_an_empty_summary(spark, scratch):
    work = new_folder(scratch, "stream-empty")
    spark.createDataFrame([], NEURONS).write.parquet(f"{work}/in")
    assert streams.region_firing_stream(spark, f"{work}/in", work).count() == 0


def test_lower_path_wins_even_if_it_arrives_last(spark, scratch):
    folder, store = fresh_store(spark, scratch)
    low, high = (session(f"sub-1/sub-1_{x}.nwb", "S1", "P1", 3, [unit([1, 2])], [trial(0)]) for x in "ab")
    write_inputs(spark, folder, [low, high])
    source = new_folder(scratch, "arrivals")
    docs = jobs.decoded(spark, folder)
    docs.where(F.col("path") == "sub-1/sub-1_b.nwb").coalesce(1).write.parquet(f"{source}/a")
    time.sleep(1.1)
    docs.where(F.col("path") == "sub-1/sub-1_a.nwb").coalesce(1).write.parquet(f"{source}/b")
    streams.ingest_stream(spark, jobs.listing(spark, folder), source, store, new_folder(scratch, "late"), files_per_batch=1)
    assert [r["nwb_asset_path"] for r in store.read(spark, "sessions").collect()] == ["sub-1/sub-1_a.nwb"]
