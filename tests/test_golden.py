"""The golden three-file fixture, loaded into an empty store, through every report and graph query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import fresh_store, golden_sessions, new_folder, write_inputs
from spikeweave.plans import graph as g
from spikeweave.plans import relational as rel
from spikeweave.plans.ingest import run_load
from spikeweave.sources.archive import read_decoded, read_listing


@pytest.fixture(scope="module")
def loaded(spark, scratch):
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, golden_sessions())
    batch = run_load(spark, read_listing(spark, f"{folder}/asset_listing.parquet"),
                     read_decoded(spark, f"{folder}/nwb_sessions.parquet"), store)
    return store.tables(spark), batch


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_ids_regions_and_rates(loaded):
    t, _ = loaded
    got = rows(t["neurons"].orderBy("neuron_id"), "session_id", "unit_index", "neuron_id", "brain_region",
               "mean_firing_rate")
    assert got == [("A", 0, 1, "HPC", 1.0), ("A", 1, 2, "HPC", 2.0), ("A", 2, 3, "AMY", 1.0),
                   ("B", 0, 4, "HPC", 0.0), ("B", 1, 5, "HPC", 2.0)]
    assert rows(t["trials"].orderBy("trial_id"), "session_id", "trial_index", "trial_id") == [
        ("A", 0, 1), ("A", 1, 2), ("C", 0, 3)]


def test_report(loaded):
    _, batch = loaded
    got = sorted(rows(batch.report, "path", "status", "session_id", "n_neurons", "n_trials"))
    assert got == [("a.nwb", "loaded", "A", 3, 2), ("b.nwb", "loaded", "B", 2, 0), ("c.nwb", "loaded", "C", 0, 1)]


def test_session_summary(loaded):
    t, _ = loaded
    q = rel.session_summary(t["sessions"], t["subjects"], t["neurons"], t["trials"])
    assert rows(q, "session_id", "n_neurons", "n_trials") == [("A", 3, 2), ("B", 2, 0), ("C", 0, 1)]


def test_region_firing_summary(loaded):
    q = rel.region_firing_summary(loaded[0]["neurons"])
    assert rows(q, "brain_region", "n_neurons", "n_sessions", "avg_firing_rate", "min_firing_rate",
                "max_firing_rate") == [("HPC", 4, 2, 1.25, 0.0, 2.0), ("AMY", 1, 1, 1.0, 1.0, 1.0)]


def test_region_ranked_neurons(loaded):
    q = rel.region_ranked_neurons(loaded[0]["neurons"], top_n=2)
    assert rows(q, "brain_region", "session_id", "neuron_id", "mean_firing_rate", "region_rank") == [
        ("AMY", "A", 3, 1.0, 1), ("HPC", "A", 2, 2.0, 1), ("HPC", "B", 5, 2.0, 2)]
    assert rel.region_ranked_neurons(loaded[0]["neurons"], top_n=0).count() == 0


def test_region_spike_distribution(loaded):
    q = rel.region_spike_distribution(loaded[0]["neurons"])
    assert rows(q, "brain_region", "total_spikes", "n_neurons", "avg_spike_time", "first_spike_time",
                "last_spike_time") == [("AMY", 1, 1, 7.0, 7.0, 7.0), ("HPC", 9, 3, 2.2222, 0.0, 5.0)]


def test_region_session_zscores(loaded):
    q = rel.region_session_zscores(loaded[0]["neurons"])
    assert rows(q, "brain_region", "session_id", "session_avg_rate", "region_mean", "z_score_within_region") == [
        ("AMY", "A", 1.0, 1.0, 0.0), ("HPC", "A", 1.5, 1.25, 1.0), ("HPC", "B", 1.0, 1.25, -1.0)]


def test_graph_queries(loaded):
    t, _ = loaded
    graph = g.build_graph(t["sessions"], t["neurons"])
    assert rows(g.graph_summary(graph), "labels", "count") == [
        (["Neuron"], 5), (["Session"], 3), (["BrainRegion"], 2), (["Subject"], 2)]
    assert rows(g.brain_regions(graph), "brain_region", "n_neurons") == [("HPC", 4), ("AMY", 1)]
    flow = g.experiment_flow(graph)
    assert [r["neuron_id"] for r in flow.collect()] == [1, 2, 3, 4, 5]
    assert flow.where(F.col("session_id") == "C").count() == 0
    assert g.neuron_clusters(graph).count() == 5
    assert rows(g.multi_region_sessions(graph), "session_id", "regions", "unit_count") == [("A", ["AMY", "HPC"], 3)]


def test_detach_session_a(spark, loaded):
    t, _ = loaded
    graph = g.build_graph(t["sessions"], t["neurons"])
    ids = spark.createDataFrame([("A",)], "session_id string")
    after = g.detach_sessions(graph, ids)
    assert sorted(rows(g.graph_summary(after), "labels", "count")) == [
        (["BrainRegion"], 2), (["Neuron"], 2), (["Session"], 2), (["Subject"], 2)]
    assert rows(g.brain_regions(after), "brain_region", "n_neurons") == [("HPC", 2)]
    twice = g.detach_sessions(after, ids)
    assert sorted(rows(g.node_report(twice), "label", "node_key", "out_degree", "in_degree")) == sorted(
        rows(g.node_report(after), "label", "node_key", "out_degree", "in_degree"))


def test_second_batch_ids_continue(spark, loaded, scratch):
    t, _ = loaded
    from golden import session, trial, unit
    from spikeweave.sources.store import Store
    folder = new_folder(scratch, "second")
    store = Store(base={name: () for name in t}, root=f"{folder}/store")
    write_inputs(spark, folder, golden_sessions())
    first = f"{folder}/first"
    run_load(spark, read_listing(spark, f"{folder}/asset_listing.parquet"),
             read_decoded(spark, f"{folder}/nwb_sessions.parquet"), store)
    write_inputs(spark, first, [session("d.nwb", "D", "P3", 4, [unit([1, 2])], [trial(0)])])
    run_load(spark, read_listing(spark, f"{first}/asset_listing.parquet"),
             read_decoded(spark, f"{first}/nwb_sessions.parquet"), store)
    after = store.tables(spark)
    assert rows(after["neurons"].where("session_id = 'D'"), "neuron_id") == [(6,)]
    assert rows(after["trials"].where("session_id = 'D'"), "trial_id") == [(4,)]
