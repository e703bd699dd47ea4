"""Quarantine report over decoded session documents.

Lists the files, units and trials that would stop a load or need repair:
one row per (path, rule, item), where item is the unit or trial position
and -1 for a file-level rule.  All checks are column expressions over the
nested arrays; only the repeated-trial-id rule needs a small per-file window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeweave.functions.arrays import element_count
from spikeweave.functions.numeric import is_whole


def _file_rules(decoded: DataFrame) -> DataFrame:
    no_subject = F.col("subject").isNull() | F.col("subject.subject_id").isNull()
    no_units = F.coalesce(element_count("units", "SNR"), F.lit(0)) <= 0
    rules = F.array(
        F.when(no_subject, F.lit("no_subject_id")),
        F.when(no_units, F.lit("no_units")),
    )
    return (decoded.select("path", F.explode(F.array_compact(rules)).alias("rule"))
            .withColumn("item", F.lit(-1)))


def _unit_rules(decoded: DataFrame) -> DataFrame:
    units = decoded.select("path", F.posexplode("units").alias("item", "u"))
    spikes = F.col("u.spike_times")
    n = F.coalesce(F.size(spikes), F.lit(0))
    first_el = F.try_element_at("u.electrodes", F.lit(1))
    step_down = F.exists(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: (n >= 2) & (F.try_element_at(spikes, i) < F.try_element_at(spikes, i - 1)),
    )
    rules = F.array(
        F.when(F.coalesce(F.size("u.electrodes"), F.lit(0)) <= 0, F.lit("no_electrode")),
        F.when((F.coalesce(F.size("u.electrodes"), F.lit(0)) > 0) & first_el.getField("location").isNull(),
               F.lit("null_location")),
        F.when((n >= 2) & (F.try_element_at(spikes, F.lit(1)) == F.try_element_at(spikes, F.lit(-1))),
               F.lit("zero_span")),
        F.when(F.coalesce(step_down, F.lit(False)), F.lit("unsorted_spikes")),
        F.when(~is_whole("u.origClusterID"), F.lit("bad_cluster_id")),
    )
    return units.select("path", F.explode(F.array_compact(rules)).alias("rule"), "item")


def _trial_rules(decoded: DataFrame) -> DataFrame:
    trials = decoded.select("path", F.posexplode("trials").alias("item", "t"))
    bad_category = trials.where(~is_whole("t.stimCategory")).select(
        "path", F.lit("bad_stim_category").alias("rule"), "item")
    earlier = F.row_number().over(Window.partitionBy("path", "t.id").orderBy("item"))
    repeated = (trials.where(F.col("t.id").isNotNull())
                .withColumn("k", earlier).where(F.col("k") > 1)
                .select("path", F.lit("repeated_trial_id").alias("rule"), "item"))
    return bad_category.unionByName(repeated)


def session_validation(decoded: DataFrame) -> DataFrame:
    """path, rule, item for every problem found in the decoded documents."""
    out = _file_rules(decoded).unionByName(_unit_rules(decoded)).unionByName(_trial_rules(decoded))
    return out.select("path", "rule", F.col("item").cast("int").alias("item"))


SESSION_VALIDATION_SQL = """
WITH u AS (SELECT path, unnest(units) AS u, (generate_subscripts(units, 1) - 1) AS item
           FROM nwb_sessions WHERE len(units) > 0),
     t AS (SELECT path, unnest(trials) AS t, (generate_subscripts(trials, 1) - 1) AS item
           FROM nwb_sessions WHERE len(trials) > 0),
     rows AS (
       SELECT path, 'no_subject_id' AS rule, -1 AS item FROM nwb_sessions
         WHERE subject IS NULL OR subject.subject_id IS NULL
       UNION ALL SELECT path, 'no_units', -1 FROM nwb_sessions WHERE units IS NULL OR len(units) = 0
       UNION ALL SELECT path, 'no_electrode', item FROM u WHERE coalesce(len(u.electrodes), 0) = 0
       UNION ALL SELECT path, 'null_location', item FROM u
         WHERE coalesce(len(u.electrodes), 0) > 0 AND u.electrodes[1].location IS NULL
       UNION ALL SELECT path, 'zero_span', item FROM u
         WHERE coalesce(len(u.spike_times), 0) >= 2 AND u.spike_times[1] = u.spike_times[-1]
       UNION ALL SELECT path, 'unsorted_spikes', item FROM u
         WHERE coalesce(len(u.spike_times), 0) >= 2
           AND len(list_filter(range(2, len(u.spike_times) + 1),
                               lambda i: u.spike_times[i] < u.spike_times[i - 1])) > 0
       UNION ALL SELECT path, 'bad_cluster_id', item FROM u
         WHERE u.origClusterID IS NULL OR NOT isfinite(u.origClusterID) OR u.origClusterID <> round(u.origClusterID)
       UNION ALL SELECT path, 'bad_stim_category', item FROM t
         WHERE t.stimCategory IS NULL OR NOT isfinite(t.stimCategory) OR t.stimCategory <> round(t.stimCategory)
       UNION ALL SELECT path, 'repeated_trial_id', item FROM
         (SELECT path, item, row_number() OVER (PARTITION BY path, t.id ORDER BY item) AS k FROM t
          WHERE t.id IS NOT NULL) WHERE k > 1)
SELECT path, rule, item::INTEGER AS item FROM rows
"""
