"""Approximate summaries: rate and spike-time quantiles, distinct stimuli per region.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
which combine map-side, so a region holding most spikes never gathers its
values in one task.  Distinct images use HyperLogLog sketches built per
session and unioned per region, so trials are never joined row by row to
the regions of their session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14


def approx_region_rate_quantiles(neurons: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile firing rate per region."""
    rate = F.col("mean_firing_rate")
    q = F.percentile_approx(rate, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (neurons.where(rate.isNotNull())
            .groupBy("brain_region").agg(F.count(rate).alias("n_rated"), q.alias("q"))
            .select("brain_region", "n_rated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_spike_time_quantiles(neurons: DataFrame) -> DataFrame:
    """Approximate quartiles of spike times per region over all spikes."""
    spikes = neurons.select("brain_region", F.explode("spike_times").alias("t"))
    q = F.percentile_approx("t", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (spikes.groupBy("brain_region").agg(F.count(F.lit(1)).alias("total_spikes"), q.alias("q"))
            .select("brain_region", "total_spikes", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_distinct_stimuli(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Per region: exact linked trial count and an HLL estimate of distinct images shown.

    A region is linked to every trial of any session with a neuron in it.
    Each session contributes one sketch row; trial ids are keys, so linked
    trials of different sessions never repeat.
    """
    regions = (neurons.where(F.col("brain_region").isNotNull() & F.col("session_id").isNotNull())
               .select("session_id", "brain_region").distinct())
    per_session = (trials.where(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(F.count_distinct("trial_id").alias("n_trials"),
                        F.hll_sketch_agg("external_image_file", HLL_LG_K).alias("sk")))
    return (regions.join(per_session, on="session_id")
            .groupBy("brain_region")
            .agg(F.sum("n_trials").cast("long").alias("n_linked_trials"),
                 F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("approx_distinct_images"))
            .where(F.col("n_linked_trials") > 0))
