"""Behaviour of the memory task: recognition, what was on screen at a response, and firing that predicts memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeweave.functions import is_missing
from spikeweave.plans.spikes import windowed_spike_counts


def recognition_memory_roc(trials: DataFrame) -> DataFrame:
    """Per session and response value: hit and false-alarm rates at that threshold, and the area under the curve.

    Old and new trials are counted per response value; running counts from
    the highest value give the rates and the area, so no trials are paired.
    """
    answered = trials.where(F.col("new_old_labels_recog").isin("old", "new") & ~is_missing("response_value"))
    is_old = F.col("new_old_labels_recog") == "old"
    values = answered.groupBy("session_id", F.col("response_value").alias("threshold")).agg(
        F.count_if(is_old).alias("old"), F.count_if(~is_old).alias("new"))
    session = Window.partitionBy("session_id")
    above = session.orderBy(F.desc("threshold"))
    running = values.select(
        "session_id", "threshold", "old", "new", F.sum("old").over(above).alias("hits"), F.sum("new").over(above).alias("alarms"),
        F.sum("old").over(session).alias("n_old"), F.sum("new").over(session).alias("n_new"))
    # Each new trial against the old trials above it and half of those that equal it, all counted twice.
    wins = F.sum(F.col("new") * (2 * F.col("hits") - F.col("old"))).over(session)
    return running.where("n_old > 0 and n_new > 0").select(
        "session_id", "threshold", (F.col("hits") / F.col("n_old")).alias("hit_rate"),
        (F.col("alarms") / F.col("n_new")).alias("false_alarm_rate"), (wins / (2 * F.col("n_old") * F.col("n_new"))).alias("auc"))


RECOGNITION_MEMORY_ROC_SQL = """
WITH t AS (SELECT session_id, response_value AS v, new_old_labels_recog = 'old' AS old FROM loaded_trials
           WHERE new_old_labels_recog IN ('old', 'new') AND response_value IS NOT NULL AND (isfinite(response_value) OR isinf(response_value))),
     a AS (SELECT o.session_id, avg(CASE WHEN o.v > n.v THEN 1.0 WHEN o.v = n.v THEN 0.5 ELSE 0.0 END) AS auc
           FROM t o JOIN t n ON o.session_id = n.session_id WHERE o.old AND NOT n.old GROUP BY 1)
SELECT x.session_id, x.v AS threshold, avg((t.v >= x.v)::INTEGER) FILTER (WHERE t.old) AS hit_rate,
       avg((t.v >= x.v)::INTEGER) FILTER (WHERE NOT t.old) AS false_alarm_rate, any_value(a.auc) AS auc
FROM (SELECT DISTINCT session_id, v FROM t) x JOIN a ON a.session_id = x.session_id JOIN t ON t.session_id = x.session_id
GROUP BY 1, 2
"""


def response_last_stimulus(trials: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """For every response, the trial of its session whose image came on last before it, and how long before.

    An as-of join without pairs: image onsets and responses are sorted
    together in ranges, and a running maximum finds the last onset.  What a
    session's lower ranges hold comes from a table of one row per range and
    session, so a long session is spread over many tasks.
    """
    n_ranges = n_ranges or max(1, int(trials.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_session = trials.where(F.col("session_id").isNotNull())
    # The greatest of these is the latest onset, the lower trial_id of equal ones.
    shown = F.struct(F.col("stim_on_time").alias("on"), (-F.col("trial_id")).alias("order"), "trial_id", "external_image_file")
    onsets = in_session.where(~is_missing("stim_on_time")).select(
        "session_id", F.col("stim_on_time").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("trial_id"), shown.alias("shown"))
    responses = in_session.where(~is_missing("response_time")).select(
        "session_id", F.col("response_time").alias("at"), F.lit(1).alias("kind"), "trial_id", F.lit(None).alias("shown"))
    ranged = (onsets.unionByName(responses).repartitionByRange(n_ranges, "session_id", "at", "kind")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    so_far = Window.partitionBy("range", "session_id").orderBy("at", "kind")
    lower = Window.partitionBy("session_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("range", "session_id").agg(F.max("shown").alias("last")).select(
        "range", "session_id", F.max("last").over(lower).alias("carried"))
    found = (ranged.withColumn("here", F.max("shown").over(so_far)).where("kind = 1")
             .join(carried, ["range", "session_id"]).withColumn("s", F.coalesce("here", "carried")))
    lone = trials.where(F.col("session_id").isNull() & ~is_missing("response_time")).select(
        "trial_id", "session_id", "response_time", F.lit(None).cast("long").alias("shown_trial_id"),
        F.lit(None).cast("string").alias("external_image_file"), F.lit(None).cast("double").alias("delay"))
    return found.select(
        "trial_id", "session_id", F.col("at").alias("response_time"), F.col("s.trial_id").alias("shown_trial_id"),
        F.col("s.external_image_file").alias("external_image_file"), (F.col("at") - F.col("s.on")).alias("delay")).unionByName(lone)


RESPONSE_LAST_STIMULUS_SQL = """
WITH r AS (SELECT row_number() OVER () AS k, trial_id, session_id, response_time FROM loaded_trials
           WHERE response_time IS NOT NULL AND (isfinite(response_time) OR isinf(response_time))),
     m AS (SELECT r.k, s.trial_id, s.external_image_file, s.stim_on_time,
                  row_number() OVER (PARTITION BY r.k ORDER BY s.stim_on_time DESC, s.trial_id) AS i
           FROM r JOIN loaded_trials s ON s.session_id = r.session_id AND s.stim_on_time <= r.response_time
           WHERE (isfinite(s.stim_on_time) OR isinf(s.stim_on_time)))
SELECT r.trial_id, r.session_id, r.response_time, m.trial_id AS shown_trial_id, m.external_image_file,
       r.response_time - m.stim_on_time AS delay
FROM r LEFT JOIN m ON m.k = r.k AND m.i = 1
"""


def subsequent_memory_firing(neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Mean spikes of each neuron while images were learned, by the response to the same image when recognised later.

    Every learning trial is counted once per neuron and weighted with the
    number of later tests of its image that had that response.
    """
    image = ["session_id", "external_image_file"]
    shown = (F.col("stim_phase") == "learn") & ~is_missing("stim_on_time") & ~is_missing("stim_off_time")
    learned = trials.where(shown & F.col("external_image_file").isNotNull())
    tests = (trials.where((F.col("stim_phase") == "recognition") & (F.col("new_old_labels_recog") == "old") & ~is_missing("response_value"))
             .groupBy(*image, "response_value").agg(F.count(F.lit(1)).alias("n")))
    weights = learned.select(*image, "trial_id").join(tests, image).select("trial_id", "response_value", "n")
    counts = windowed_spike_counts(neurons, learned, "stim_on_time", "stim_off_time", []).select(
        "neuron_id", "brain_region", "trial_id", "n_spikes")
    return counts.join(weights, "trial_id").groupBy("neuron_id", "brain_region", "response_value").agg(
        F.sum("n").alias("n_pairs"), (F.sum(F.col("n") * F.col("n_spikes")) / F.sum("n")).alias("mean_spikes"))


SUBSEQUENT_MEMORY_FIRING_SQL = """
WITH p AS (SELECT l.session_id, l.stim_on_time AS a, l.stim_off_time AS b, r.response_value
           FROM loaded_trials l JOIN loaded_trials r USING (session_id, external_image_file)
           WHERE l.stim_phase = 'learn' AND (isfinite(l.stim_on_time) OR isinf(l.stim_on_time)) AND (isfinite(l.stim_off_time) OR isinf(l.stim_off_time))
             AND r.stim_phase = 'recognition' AND r.new_old_labels_recog = 'old' AND (isfinite(r.response_value) OR isinf(r.response_value)))
SELECT n.neuron_id, n.brain_region, p.response_value, count(*) AS n_pairs,
       avg(coalesce(len(list_filter(n.spike_times, lambda x: x >= p.a AND x < p.b)), 0)) AS mean_spikes
FROM loaded_neurons n JOIN p ON p.session_id = n.session_id GROUP BY 1, 2, 3
"""
