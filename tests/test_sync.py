"""The stored tables follow the archive; removal switches all tables at once; the graph lasts over loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import fresh_store, golden_sessions, new_folder, session, trial, unit, write_inputs
from helpers import assert_same_rows, spark_rows
from spikeweave import jobs
from spikeweave.plans import graph as g
from spikeweave.plans import sync
from spikeweave.plans.ingest import run_load, table_fingerprint
from spikeweave.schemas import STORED
from spikeweave.sources.archive import read_decoded, read_listing
from spikeweave.sources.store import Store


def _inputs(spark, folder):
    return read_listing(spark, f"{folder}/asset_listing.parquet"), read_decoded(spark, f"{folder}/nwb_sessions.parquet")


def _loaded(spark, scratch, docs):
    folder, store = fresh_store(spark, scratch)
    write_inputs(spark, folder, docs)
    run_load(spark, *_inputs(spark, folder), store)
    return store


def test_sessions_follow_their_files(spark, scratch):
    # Made-up files: a is as it was but for the order of trials, b has other spikes, d lost a trial, e is gone, f is new.
    nan = float("nan")
    a, b, c = golden_sessions()
    a["trials"][1]["response_time"] = nan
    d = session("d.nwb", "D", "P3", 4, [unit([1, 2])], [trial(0), trial(1)])
    e = session("e.nwb", "E", "P4", 5, [unit([1, 2])], [trial(0)])
    store = _loaded(spark, scratch, [a, b, c, d, e])
    now = new_folder(scratch, "now")
    b2 = b | {"units": [b["units"][0], unit([2, 2.5, 3.75])]}
    f = session("f.nwb", "F", "P4", 6, [unit([1, 2]), unit([3])], None)
    write_inputs(spark, now, [a | {"trials": a["trials"][::-1]}, b2, c, d | {"trials": d["trials"][:1]}, f])
    report = sync.sync_archive(spark, *_inputs(spark, now), store)
    assert sorted(spark_rows(report)) == [
        ("A", "kept", 3, 2), ("B", "replaced", 2, 0), ("C", "kept", 0, 1), ("D", "replaced", 1, 1), ("E", "withdrawn", 0, 0),
        ("F", "added", 2, 0)]
    t = store.tables(spark)
    assert {r["subject_id"] for r in t["subjects"].collect()} == {"P1", "P2", "P3", "P4"}
    assert [r["spike_times"] for r in t["neurons"].where("session_id = 'B' and unit_index = 1").collect()] == [[2.0, 2.5, 3.75]]
    once = table_fingerprint(store, spark).collect()
    again = sync.sync_archive(spark, *_inputs(spark, now), store)
    assert {r["action"] for r in again.collect()} == {"kept"}
    assert table_fingerprint(store, spark).collect() == once


def test_second_run_on_dirty_tables_changes_nothing(spark, sf_small, scratch):
    store = Store.of_folder(sf_small, root=f"{new_folder(scratch, 'sync')}/store")
    inputs = jobs.listing(spark, sf_small), jobs.decoded(spark, sf_small)
    first = spark_rows(sync.sync_archive(spark, *inputs, store))
    once = table_fingerprint(store, spark).collect()
    second = spark_rows(sync.sync_archive(spark, *inputs, store))
    assert table_fingerprint(store, spark).collect() == once
    assert sorted(second) == sorted((i, "kept", n, m) for i, action, n, m in first if action != "withdrawn")


def test_stopped_removal_leaves_the_old_version(spark, scratch, monkeypatch):
    store = _loaded(spark, scratch, golden_sessions())
    once = table_fingerprint(store, spark).collect()
    gone = spark.createDataFrame([("A",), (None,)], "session_id string")
    with monkeypatch.context() as patched:
        # Made up for the test: the writer stops before the manifest is complete.
        patched.setattr(Store, "_publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.remove_sessions(spark, gone)
    assert table_fingerprint(store, spark).collect() == once
    store.remove_sessions(spark, gone)
    left = store.tables(spark)
    assert {r["session_id"] for name in ("sessions", "neurons", "trials") for r in left[name].collect()} == {"B", "C"}
    version = store.version(spark)
    store.remove_sessions(spark, gone)
    assert store.version(spark) == version


def test_reset_empties_all_tables(spark, scratch):
    store = _loaded(spark, scratch, golden_sessions())
    want = [(name, i, f.name, f.dataType.simpleString(), 0) for name, schema in STORED.items() for i, f in enumerate(schema)]
    for _ in range(2):
        store.reset(spark)
        assert sorted(spark_rows(sync.table_columns(spark, store))) == sorted(want)
    missing = Store(root=new_folder(scratch, "none"))
    missing.reset(spark)
    assert sorted(spark_rows(sync.table_columns(spark, missing))) == sorted(want)
    folder = write_inputs(spark, new_folder(scratch, "after"), golden_sessions())
    run_load(spark, *_inputs(spark, folder), store)
    assert store.read(spark, "neurons").count() == 5


def test_graph_lasts_over_loads(spark, sf_small, scratch):
    got = spark_rows(jobs.graph_across_loads(spark, sf_small))
    store = Store.of_folder(sf_small, root=f"{new_folder(scratch, 'loads')}/store")
    docs, early = jobs.decoded(spark, sf_small), F.col("session_start_time") < F.lit("2022-01-01 00:00:00Z").cast("timestamp")
    seen = {}
    for version, part in enumerate((None, docs.where(early), docs.where(~early))):
        if part is not None:
            run_load(spark, jobs.listing(spark, sf_small), part, store)
        t = store.tables(spark)
        nodes = spark_rows(g.node_report(g.build_graph(t["sessions"], t["neurons"])))
        for label, key, *_ in nodes:
            seen.setdefault((label, key), version)
    assert_same_rows(got, [(*row, seen[row[:2]]) for row in nodes])
    assert {row[-1] for row in got} == {0, 1, 2}


def test_load_without_files_leaves_the_graph(spark, scratch):
    store = _loaded(spark, scratch, golden_sessions())
    t, graphs = store.tables(spark), g.GraphStore(new_folder(scratch, "graph"))
    assert graphs.latest(spark) is None
    graphs.write(spark, g.build_graph(t["sessions"], t["neurons"]))
    graphs.replace_sessions(spark, t, spark.createDataFrame([], "session_id string"))
    assert graphs.latest(spark) == 1
    assert_same_rows(*(spark_rows(g.node_report(graphs.read(spark, v))) for v in (0, 1)))
