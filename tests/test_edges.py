"""Edge cases of the reports and properties that must not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from spikeweave import jobs
from spikeweave.operators.ids import prefix_offsets
from spikeweave.plans import graph as g
from spikeweave.plans import relational as rel
from spikeweave.schemas import NEURONS, SESSIONS


def _neurons(spark, rows):
    # Made-up stored neurons: (neuron_id, session_id, region, rate).
    return spark.createDataFrame(
        [(i, s, 0, r, 1, rate, [1.0], 1, 1.0, 1.0) for i, s, r, rate in rows], NEURONS)


def test_near_equal_rates_round_equal_but_rank_by_raw_value(spark):
    n = _neurons(spark, [(1, "S", "R", 1.00001), (2, "S", "R", 1.00002)])
    got = [(r["neuron_id"], r["mean_firing_rate"], r["region_rank"])
           for r in rel.region_ranked_neurons(n, 2).collect()]
    assert got == [(2, 1.0, 1), (1, 1.0, 2)]


def test_region_mean_is_unweighted_over_sessions(spark):
    n = _neurons(spark, [(1, "A", "R", 1.0), (2, "A", "R", 1.0), (3, "A", "R", 1.0), (4, "B", "R", 5.0)])
    assert rel.region_firing_summary(n).first()["avg_firing_rate"] == 2.0
    assert {r["region_mean"] for r in rel.region_session_zscores(n).collect()} == {3.0}


def test_null_rate_ranks_first(spark):
    n = _neurons(spark, [(1, "S", "R", 5.0), (2, "S", "R", None)])
    assert [r["neuron_id"] for r in rel.region_ranked_neurons(n, 1).collect()] == [2]


def test_path_queries_return_first_hundred_in_key_order(spark):
    n = _neurons(spark, [(i, "S", "R", 1.0) for i in range(1, 102)])
    s = spark.createDataFrame([("S", "P", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), "s.nwb")], SESSIONS)
    graph = g.build_graph(s, n)
    assert [r["neuron_id"] for r in g.experiment_flow(graph).collect()] == list(range(1, 101))
    assert g.neuron_clusters(graph).count() == 100


def test_prefix_offsets_do_not_depend_on_range_count(spark):
    files = spark.createDataFrame([(f"p{i:03d}", i % 7) for i in range(200)], "path string, n int")
    want = None
    for ranges in (1, 3, 17):
        got = sorted((r["path"], r["n_offset"]) for r in prefix_offsets(files, "path", ["n"], ranges).collect())
        want = want or got
        assert got == want
    running, expected = 0, []
    for i in range(200):
        expected.append((f"p{i:03d}", running))
        running += i % 7
    assert want == expected


def test_reports_do_not_depend_on_input_split(spark, odd_dir):
    t = jobs.stored(spark, odd_dir)
    one = t["neurons"].coalesce(1)
    many = t["neurons"].repartition(7, F.rand(seed=5))
    for report in (rel.region_firing_summary, rel.region_session_zscores, rel.region_spike_distribution):
        assert_same_rows([tuple(r) for r in report(many).collect()], [tuple(r) for r in report(one).collect()])
