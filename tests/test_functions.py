"""Column expressions: report rounding, firing rate, NaN handling, integer casts, regions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spikeweave.functions import utc_text, first_location, firing_rate, nan_to_null, round4, whole_int
from spikeweave.functions.arrays import onset_bin_counts


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_round4_uses_fifteen_digits_then_half_away_from_zero(spark):
    got = _one(spark, round4("x"), "x double", [0.00015, 0.12344999999999999, -2.00005, 1.25, None])
    assert got == [0.0002, 0.1235, -2.0001, 1.25, None]


def test_round4_passes_nan_and_infinity(spark):
    got = _one(spark, round4("x"), "x double", [float("nan"), float("inf")])
    assert math.isnan(got[0]) and got[1] == float("inf")


@pytest.mark.parametrize("spikes,rate", [
    ([], 0.0), (None, 0.0), ([7.0], 1.0), ([1.0, 2.0, 3.0, 5.0], 1.0), ([0.0, 1.0], 2.0),
    ([2.0, 2.5, 3.5], 2.0), ([5.0, 1.0], -0.5), ([3.0, 3.0], None),
])
def test_firing_rate_uses_first_and_last_element(spark, spikes, rate):
    assert _one(spark, firing_rate("s"), "s array<double>", [spikes]) == [rate]


def test_nan_to_null_keeps_other_values(spark):
    got = _one(spark, nan_to_null("x"), "x double", [float("nan"), float("inf"), -1.0, None])
    assert got == [None, float("inf"), -1.0, None]


def test_whole_int_only_for_whole_values_in_range(spark):
    got = _one(spark, whole_int("x"), "x double", [3.0, 3.5, float("nan"), 1e12, -7.0, None, float("inf")])
    assert got == [3, None, None, None, -7, None, None]


def test_first_location_only_first_electrode(spark):
    schema = "e array<struct<location:string>>"
    rows = [[{"location": "HIP-L "}, {"location": "AMY"}], [], None, [{"location": None}]]
    assert _one(spark, first_location("e"), schema, rows) == ["HIP-L ", "None", "None", "None"]


def test_utc_text_in_any_session_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1577844000123456) AS a, timestamp_micros(-1) AS b, CAST(NULL AS timestamp) AS c")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_text("a"), utc_text("a", 7), utc_text("b"), utc_text("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2020-01-01 02:00:00", "2020-01", "1969-12-31 23:59:59", None)


def test_onset_bins_are_summed_per_group_of_onsets(spark):
    nan = float("nan")
    rows = [([3.05, 1.0, None, 1.25, nan], [[1.0, 3.0, 1.0], [], [2.5]]), (None, [[1.0]]), ([0.5], [])]
    df = spark.createDataFrame(rows, "s array<double>, o array<array<double>>").coalesce(1)
    first, no_spikes, no_onsets = [r[0] for r in df.select(onset_bin_counts("s", "o")).collect()]
    filled = [{i - 5: n for i, n in enumerate(bins) if n} for bins in first]
    assert filled == [{0: 3, 2: 2}, {}, {5: 1}]
    assert [len(bins) for bins in first] == [20, 20, 20]
    assert no_spikes == [[0] * 20] and no_onsets == []
