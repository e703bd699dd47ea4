"""Graph replacement after a load equals rebuilding the graph from the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import new_folder
from helpers import assert_same_rows
from spikeweave import jobs
from spikeweave.plans import graph as g
from spikeweave.plans.ingest import run_load
from spikeweave.sources.store import Store


def test_replace_after_load_equals_rebuild(spark, odd_dir, scratch):
    before = jobs.stored(spark, odd_dir)
    old = g.build_graph(before["sessions"], before["neurons"])
    store = Store.of_folder(odd_dir, root=f"{new_folder(scratch, 'replace')}/store")
    batch = run_load(spark, jobs.listing(spark, odd_dir), jobs.decoded(spark, odd_dir), store)
    touched = batch.report.where(F.col("status").isin("loaded", "skipped")).select("session_id")
    after = store.tables(spark)
    rebuilt = g.build_graph(after["sessions"], after["neurons"])
    replaced = g.node_report(g.replace_sessions(old, rebuilt, touched))
    assert_same_rows([tuple(r) for r in replaced.collect()], [tuple(r) for r in g.node_report(rebuilt).collect()])


def test_replace_keeps_untouched_sessions(spark, odd_dir):
    t = jobs.stored(spark, odd_dir)
    graph = g.build_graph(t["sessions"], t["neurons"])
    some = t["sessions"].select("session_id").orderBy("session_id").limit(2)
    replaced = g.replace_sessions(graph, graph, some)
    assert_same_rows([tuple(r) for r in g.node_report(replaced).collect()],
                     [tuple(r) for r in g.node_report(graph).collect()])
