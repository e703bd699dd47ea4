"""Physical-plan checks: column pruning, per-group limits, no join fan-out, pushed filters."""

from __future__ import annotations

from spikeweave import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_spike_reports_read_spike_arrays(spark, sf_small):
    assert "spike_times" not in _plan(jobs.region_firing_summary(spark, sf_small))
    assert "spike_times" not in _plan(jobs.session_summary(spark, sf_small))
    assert "spike_times" not in _plan(jobs.graph_summary(spark, sf_small))
    assert "spike_times" in _plan(jobs.region_spike_distribution(spark, sf_small))


def test_top_n_uses_group_limit_before_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(jobs.region_ranked_neurons(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_session_summary_has_no_expand(spark, sf_small):
    assert "Expand" not in _plan(jobs.session_summary(spark, sf_small))


def test_discovery_filter_reaches_the_scan(spark, sf_small):
    plan = jobs.asset_discovery(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan or "EndsWith" in plan
    assert "asset_id" not in plan


def test_load_decisions_do_not_read_spike_arrays(spark, sf_small):
    for job in (jobs.session_guard, jobs.session_scan, jobs.pending_assets):
        assert "spike_times" not in _plan(job(spark, sf_small))
