"""Relational reports over the four stored tables.

Each function takes the stored tables as DataFrames and returns a lazy plan.
Counts are aggregated per table before any join, so no join fans out
neurons x trials; the large ``spike_times`` column is only read where a
report needs individual spikes (``region_spike_distribution``), and even
there each array is reduced in place before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeweave.functions import element_count, is_missing, round4, utc_text


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on one key where NULL matches NULL (NULL region or session is a group)."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), how).drop("_rk")


def session_summary(sessions: DataFrame, subjects: DataFrame, neurons: DataFrame,
                    trials: DataFrame) -> DataFrame:
    """Every stored session with its subject's details and neuron and trial counts."""
    n = (neurons.where(F.col("neuron_id").isNotNull()).groupBy("session_id")
         .agg(F.count_distinct("neuron_id").alias("n_neurons")))
    t = (trials.where(F.col("trial_id").isNotNull()).groupBy("session_id")
         .agg(F.count_distinct("trial_id").alias("n_trials")))
    subj = subjects.select("subject_id", "age", "sex", "institution")
    return (sessions
            .join(subj, on="subject_id", how="left")
            .join(n, on="session_id", how="left")
            .join(t, on="session_id", how="left")
            .select("session_id", "subject_id", "age", "sex", "institution", "session_date",
                    F.coalesce("n_neurons", F.lit(0)).cast("long").alias("n_neurons"),
                    F.coalesce("n_trials", F.lit(0)).cast("long").alias("n_trials"))
            .orderBy(F.asc_nulls_last("session_date"), F.asc_nulls_last("session_id")))


SESSION_SUMMARY_SQL = """
WITH n AS (SELECT session_id, count(DISTINCT neuron_id) AS c FROM loaded_neurons GROUP BY 1),
     t AS (SELECT session_id, count(DISTINCT trial_id) AS c FROM loaded_trials GROUP BY 1)
SELECT s.session_id, s.subject_id, su.age, su.sex, su.institution, s.session_date,
       coalesce(n.c, 0)::BIGINT AS n_neurons, coalesce(t.c, 0)::BIGINT AS n_trials
FROM loaded_sessions s
LEFT JOIN loaded_subjects su ON s.subject_id = su.subject_id
LEFT JOIN n ON s.session_id = n.session_id
LEFT JOIN t ON s.session_id = t.session_id
"""


def region_firing_summary(neurons: DataFrame) -> DataFrame:
    """Neuron and session counts and rounded firing-rate statistics per region."""
    agg = neurons.groupBy("brain_region").agg(
        F.count(F.lit(1)).alias("n_neurons"),
        F.count_distinct("session_id").alias("n_sessions"),
        round4(F.avg("mean_firing_rate")).alias("avg_firing_rate"),
        round4(F.min("mean_firing_rate")).alias("min_firing_rate"),
        round4(F.max("mean_firing_rate")).alias("max_firing_rate"),
    )
    return agg.orderBy(F.desc_nulls_first("avg_firing_rate"), F.desc_nulls_first("max_firing_rate"),
                       F.desc_nulls_first("min_firing_rate"), F.asc_nulls_last("brain_region"))


R4 = "(CASE WHEN NOT isfinite({x}) THEN {x} ELSE printf('%.14e', {x})::DECIMAL(38,4)::DOUBLE END)"


def r4_sql(x: str) -> str:
    """DuckDB form of the 4-decimal report rounding."""
    return R4.format(x=x)


REGION_FIRING_SUMMARY_SQL = f"""
SELECT brain_region, count(*) AS n_neurons, count(DISTINCT session_id) AS n_sessions,
       {r4_sql('avg(mean_firing_rate)')} AS avg_firing_rate,
       {r4_sql('min(mean_firing_rate)')} AS min_firing_rate,
       {r4_sql('max(mean_firing_rate)')} AS max_firing_rate
FROM loaded_neurons GROUP BY brain_region
"""


def region_ranked_neurons(neurons: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` fastest-firing neurons per region; NULL rates rank first.

    The filter sits directly on the rank, so Spark plans a per-partition
    group limit before the shuffle and only top_n rows per region move.
    """
    if top_n <= 0:
        return neurons.select(
            "brain_region", "session_id", "neuron_id", "mean_firing_rate",
            F.lit(0).cast("long").alias("region_rank")).limit(0)
    w = Window.partitionBy("brain_region").orderBy(
        F.desc_nulls_first("mean_firing_rate"), F.asc_nulls_last("neuron_id"))
    ranked = (neurons.select("brain_region", "session_id", "neuron_id", "mean_firing_rate")
              .withColumn("region_rank", F.row_number().over(w))
              .where(F.col("region_rank") <= top_n))
    return (ranked.select("brain_region", "session_id", "neuron_id",
                          round4("mean_firing_rate").alias("mean_firing_rate"),
                          F.col("region_rank").cast("long").alias("region_rank"))
            .orderBy(F.asc_nulls_last("brain_region"), "region_rank"))


REGION_RANKED_NEURONS_SQL = f"""
SELECT brain_region, session_id, neuron_id, {r4_sql('mean_firing_rate')} AS mean_firing_rate,
       region_rank::BIGINT AS region_rank
FROM (SELECT *, row_number() OVER (PARTITION BY brain_region
                                   ORDER BY mean_firing_rate DESC NULLS FIRST, neuron_id ASC) AS region_rank
      FROM loaded_neurons)
WHERE region_rank <= 5
"""


def region_spike_distribution(neurons: DataFrame) -> DataFrame:
    """Spike count and spike-time statistics per region over all spikes.

    Each array is reduced to (count, sum, min, max) in place, so the shuffle
    carries one small row per neuron instead of one row per spike.
    """
    arr = F.col("spike_times")
    present = F.filter(arr, lambda x: x.isNotNull())
    per_neuron = neurons.select(
        "brain_region", "neuron_id",
        F.coalesce(F.size(arr), F.lit(0)).alias("n"),
        F.size(present).alias("n_valued"),
        F.aggregate(present, F.lit(0.0), lambda a, x: a + x).alias("s"),
        F.array_min(arr).alias("lo"), F.array_max(arr).alias("hi"),
    ).where(F.col("n") > 0)
    agg = per_neuron.groupBy("brain_region").agg(
        F.sum("n").cast("long").alias("total_spikes"),
        F.count_distinct("neuron_id").alias("n_neurons"),
        round4(F.try_divide(F.sum("s"), F.sum("n_valued"))).alias("avg_spike_time"),
        round4(F.min("lo")).alias("first_spike_time"),
        round4(F.max("hi")).alias("last_spike_time"),
    )
    return agg.orderBy(F.asc_nulls_last("brain_region"))


REGION_SPIKE_DISTRIBUTION_SQL = f"""
SELECT brain_region, count(*) AS total_spikes, count(DISTINCT neuron_id) AS n_neurons,
       {r4_sql('avg(t)')} AS avg_spike_time, {r4_sql('min(t)')} AS first_spike_time,
       {r4_sql('max(t)')} AS last_spike_time
FROM (SELECT brain_region, neuron_id, unnest(spike_times) AS t FROM loaded_neurons)
GROUP BY brain_region
"""


def region_session_zscores(neurons: DataFrame) -> DataFrame:
    """Z-score of each session's mean rate within its region.

    Region statistics come from a grouped aggregate (combined map-side) that
    is joined back, rather than a window holding a whole region in one task.
    """
    sessions = neurons.groupBy("brain_region", "session_id").agg(
        F.avg("mean_firing_rate").alias("session_avg_rate"))
    regions = (sessions.where(F.col("session_avg_rate").isNotNull())
               .groupBy("brain_region")
               .agg(F.avg("session_avg_rate").alias("region_mean"),
                    F.stddev_pop("session_avg_rate").alias("region_std")))
    joined = _null_safe_join(sessions, regions, "brain_region")
    z = (F.when(F.col("session_avg_rate").isNull(), F.lit(None).cast("double"))
         .when(F.col("region_std") == 0, F.lit(0.0))
         .otherwise((F.col("session_avg_rate") - F.col("region_mean")) / F.col("region_std")))
    return (joined.select(
        "brain_region", "session_id",
        round4("session_avg_rate").alias("session_avg_rate"),
        round4("region_mean").alias("region_mean"),
        round4(z).alias("z_score_within_region"))
        .orderBy(F.asc_nulls_last("brain_region"), F.desc_nulls_first("z_score_within_region"),
                 F.asc_nulls_last("session_id")))


REGION_SESSION_ZSCORES_SQL = f"""
WITH s AS (SELECT brain_region, session_id, avg(mean_firing_rate) AS a
           FROM loaded_neurons GROUP BY brain_region, session_id),
     r AS (SELECT brain_region, avg(a) AS m, stddev_pop(a) AS sd FROM s WHERE a IS NOT NULL GROUP BY brain_region)
SELECT s.brain_region, s.session_id, {r4_sql('s.a')} AS session_avg_rate, {r4_sql('r.m')} AS region_mean,
       {r4_sql('CASE WHEN s.a IS NULL THEN NULL WHEN r.sd = 0 THEN 0.0 ELSE (s.a - r.m) / r.sd END')}
         AS z_score_within_region
FROM s LEFT JOIN r ON s.brain_region IS NOT DISTINCT FROM r.brain_region
"""


def subject_summary(subjects: DataFrame, sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Per subject: sessions, neurons, regions and first and last session dates.

    Neurons are first reduced to (session, region) counts, so the join to
    sessions carries one row per recorded region instead of one per neuron.
    """
    known = subjects.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
    subj_sessions = sessions.join(known, on="subject_id", how="left_semi")
    session_stats = subj_sessions.groupBy("subject_id").agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("session_date").alias("first_session_date"),
        F.max("session_date").alias("last_session_date"))
    pairs = subj_sessions.select("subject_id", "session_id").where(F.col("session_id").isNotNull()).distinct()
    per_region = neurons.groupBy("session_id", "brain_region").agg(F.count(F.lit(1)).alias("n"))
    neuron_stats = (pairs.join(per_region, on="session_id")
                    .groupBy("subject_id")
                    .agg(F.sum("n").alias("n_neurons"), F.count_distinct("brain_region").alias("n_regions")))
    return (known.join(session_stats, on="subject_id", how="left")
            .join(neuron_stats, on="subject_id", how="left")
            .select("subject_id",
                    F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
                    F.coalesce("n_neurons", F.lit(0)).cast("long").alias("n_neurons"),
                    F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"),
                    "first_session_date", "last_session_date"))


SUBJECT_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT subject_id FROM loaded_subjects WHERE subject_id IS NOT NULL),
     ss AS (SELECT s.* FROM loaded_sessions s JOIN k USING (subject_id)),
     st AS (SELECT subject_id, count(DISTINCT session_id) AS n_sessions, min(session_date) AS f,
                   max(session_date) AS l FROM ss GROUP BY 1),
     p AS (SELECT DISTINCT subject_id, session_id FROM ss WHERE session_id IS NOT NULL),
     nt AS (SELECT p.subject_id, count(*) AS n_neurons, count(DISTINCT n.brain_region) AS n_regions
            FROM p JOIN loaded_neurons n ON n.session_id = p.session_id GROUP BY 1)
SELECT k.subject_id, coalesce(st.n_sessions, 0)::BIGINT AS n_sessions,
       coalesce(nt.n_neurons, 0)::BIGINT AS n_neurons, coalesce(nt.n_regions, 0)::BIGINT AS n_regions,
       st.f AS first_session_date, st.l AS last_session_date
FROM k LEFT JOIN st USING (subject_id) LEFT JOIN nt USING (subject_id)
"""


def subject_session_timeline(sessions: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Each subject's sessions in time order, numbered, with days since the previous one.

    A subject with very many sessions is split: rows are range-partitioned
    by (subject, date, id), numbered and lagged inside each range, and each
    range adds what lower ranges hold of the same subject (their count and
    last date), taken from a small table of one row per (range, subject).
    """
    spark = sessions.sparkSession
    n_ranges = n_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["subject_id", "session_date", "session_id"]
    rows = sessions.where(F.col("subject_id").isNotNull() & F.col("session_date").isNotNull()).select(
        "subject_id", "session_id", "session_date")
    ranged = (rows.repartitionByRange(n_ranges, *[F.asc_nulls_last(c) for c in order])
              .withColumn("_r", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_r", "subject_id").orderBy("session_date", F.asc_nulls_last("session_id"))
    numbered = ranged.select("*", F.row_number().over(local).alias("_n"),
                             F.lag("session_date").over(local).alias("_prev"))
    per_range = ranged.groupBy("_r", "subject_id").agg(
        F.count(F.lit(1)).alias("_c"), F.max("session_date").alias("_last"))
    earlier = Window.partitionBy("subject_id").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        "_r", "subject_id",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
        F.lag("_last").over(Window.partitionBy("subject_id").orderBy("_r")).alias("_carry_last"))
    joined = numbered.join(carry, on=["_r", "subject_id"])
    prev = F.when(F.col("_n") == 1, F.col("_carry_last")).otherwise(F.col("_prev"))
    gap = (F.unix_micros("session_date") - F.unix_micros(prev)) / F.lit(86_400_000_000.0)
    return joined.select("subject_id", "session_id", "session_date",
                         (F.col("_before") + F.col("_n")).cast("long").alias("session_number"),
                         gap.alias("days_since_previous"))


SUBJECT_SESSION_TIMELINE_SQL = """
SELECT subject_id, session_id, session_date,
       row_number() OVER w AS session_number,
       (epoch_us(session_date) - epoch_us(lag(session_date) OVER w)) / 86400000000.0 AS days_since_previous
FROM loaded_sessions
WHERE subject_id IS NOT NULL AND session_date IS NOT NULL
WINDOW w AS (PARTITION BY subject_id ORDER BY session_date, session_id NULLS LAST)
"""


def monthly_recording_volume(sessions: DataFrame, neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Sessions, subjects, neurons and trials per UTC calendar month of the session date."""
    dated = (sessions.where(F.col("session_date").isNotNull())
             .select(utc_text("session_date", 7).alias("month"), "session_id", "subject_id"))
    head = dated.groupBy("month").agg(F.count_distinct("session_id").alias("n_sessions"),
                                      F.count_distinct("subject_id").alias("n_subjects"))
    month_sessions = dated.select("month", "session_id").where(F.col("session_id").isNotNull()).distinct()
    n = neurons.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    t = trials.groupBy("session_id").agg(F.count(F.lit(1)).alias("t"))
    counts = (month_sessions.join(n, on="session_id", how="left").join(t, on="session_id", how="left")
              .groupBy("month").agg(F.sum("n").alias("n_neurons"), F.sum("t").alias("n_trials")))
    return (head.join(counts, on="month", how="left")
            .select("month", "n_sessions", "n_subjects",
                    F.coalesce("n_neurons", F.lit(0)).cast("long").alias("n_neurons"),
                    F.coalesce("n_trials", F.lit(0)).cast("long").alias("n_trials")))


MONTHLY_RECORDING_VOLUME_SQL = """
WITH d AS (SELECT strftime(session_date AT TIME ZONE 'UTC', '%Y-%m') AS month, session_id, subject_id
           FROM loaded_sessions WHERE session_date IS NOT NULL),
     h AS (SELECT month, count(DISTINCT session_id) AS n_sessions, count(DISTINCT subject_id) AS n_subjects
           FROM d GROUP BY 1),
     ms AS (SELECT DISTINCT month, session_id FROM d WHERE session_id IS NOT NULL),
     n AS (SELECT session_id, count(*) AS n FROM loaded_neurons GROUP BY 1),
     t AS (SELECT session_id, count(*) AS t FROM loaded_trials GROUP BY 1),
     c AS (SELECT month, sum(n.n) AS n_neurons, sum(t.t) AS n_trials
           FROM ms LEFT JOIN n USING (session_id) LEFT JOIN t USING (session_id) GROUP BY 1)
SELECT h.month, h.n_sessions, h.n_subjects, coalesce(c.n_neurons, 0)::BIGINT AS n_neurons,
       coalesce(c.n_trials, 0)::BIGINT AS n_trials
FROM h LEFT JOIN c USING (month)
"""


def region_co_recording_pairs(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Pairs of distinct regions recorded in the same session, with session and subject counts.

    Neurons are reduced to distinct (session, region) first; a session's
    distinct regions are few, so the self-join pairs regions, not neurons.
    """
    recorded = (neurons.where(F.col("brain_region").isNotNull() & F.col("session_id").isNotNull())
                .select("session_id", "brain_region").distinct())
    a = recorded.select("session_id", F.col("brain_region").alias("region_a"))
    b = recorded.select("session_id", F.col("brain_region").alias("region_b"))
    pairs = a.join(b, on="session_id").where(F.col("region_a") < F.col("region_b"))
    subj = sessions.where(F.col("session_id").isNotNull()).select("session_id", "subject_id").distinct()
    return (pairs.join(subj, on="session_id", how="left")
            .groupBy("region_a", "region_b")
            .agg(F.count_distinct("session_id").alias("n_sessions"),
                 F.count_distinct("subject_id").alias("n_subjects")))


REGION_CO_RECORDING_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT session_id, brain_region FROM loaded_neurons
           WHERE brain_region IS NOT NULL AND session_id IS NOT NULL),
     p AS (SELECT a.session_id, a.brain_region AS region_a, b.brain_region AS region_b
           FROM r a JOIN r b ON a.session_id = b.session_id AND a.brain_region < b.brain_region)
SELECT region_a, region_b, count(DISTINCT p.session_id) AS n_sessions, count(DISTINCT s.subject_id) AS n_subjects
FROM p LEFT JOIN (SELECT DISTINCT session_id, subject_id FROM loaded_sessions) s ON s.session_id = p.session_id
GROUP BY 1, 2
"""


def duplicate_session_files(decoded: DataFrame) -> DataFrame:
    """Identifiers held by two or more decoded files, with paths, unit counts and a content check.

    Only files of repeated identifiers move their ``units`` arrays, and each
    is compared with the lowest-path file of its identifier by a join, so no
    group collects unit arrays.
    """
    files = decoded.where(F.col("identifier").isNotNull()).select(
        "identifier", "path", F.coalesce(element_count("units", "SNR"), F.lit(0)).cast("int").alias("n_units"))
    repeated = (files.groupBy("identifier").agg(F.count(F.lit(1)).alias("n_files"),
                                                F.min("path").alias("first_path"))
                .where(F.col("n_files") >= 2))
    docs = decoded.select("identifier", "path", "units").join(
        repeated.select("identifier", "first_path"), on="identifier", how="inner")
    firsts = docs.where(F.col("path") == F.col("first_path")).select(
        "identifier", F.col("units").alias("first_units"))
    compared = (docs.join(firsts, on="identifier")
                .select("identifier", "path", F.col("units").eqNullSafe(F.col("first_units")).alias("same")))
    same = compared.groupBy("identifier").agg(F.bool_and("same").alias("same_units"))
    listed = (files.join(repeated.select("identifier", "n_files"), on="identifier")
              .groupBy("identifier", "n_files")
              .agg(F.sort_array(F.collect_list(F.struct("path", "n_units"))).alias("f")))
    return listed.join(same, on="identifier").select(
        "identifier", F.col("n_files").cast("long").alias("n_files"),
        F.transform("f", lambda x: x["path"]).alias("paths"),
        F.transform("f", lambda x: x["n_units"]).alias("unit_counts"),
        "same_units")


def trial_behaviour_summary(trials: DataFrame) -> DataFrame:
    """Per session and task phase: trials, responses, mean reaction time, new/old labels."""
    responded = ~is_missing("response_time")
    rt_ok = responded & ~is_missing("stim_on_time")
    return trials.groupBy("session_id", "stim_phase").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(responded).alias("n_responded"),
        F.avg(F.when(rt_ok, F.col("response_time") - F.col("stim_on_time"))).alias("mean_reaction_time"),
        F.count_if(F.col("new_old_labels_recog") == "new").alias("n_new"),
        F.count_if(F.col("new_old_labels_recog") == "old").alias("n_old"),
    )


TRIAL_BEHAVIOUR_SUMMARY_SQL = """
SELECT session_id, stim_phase, count(*) AS n_trials,
       count(*) FILTER (WHERE response_time IS NOT NULL AND NOT (NOT isfinite(response_time) AND NOT isinf(response_time))) AS n_responded,
       avg(response_time - stim_on_time) FILTER (WHERE response_time IS NOT NULL AND NOT (NOT isfinite(response_time) AND NOT isinf(response_time))
            AND stim_on_time IS NOT NULL AND NOT (NOT isfinite(stim_on_time) AND NOT isinf(stim_on_time))) AS mean_reaction_time,
       count(*) FILTER (WHERE new_old_labels_recog = 'new') AS n_new,
       count(*) FILTER (WHERE new_old_labels_recog = 'old') AS n_old
FROM loaded_trials GROUP BY session_id, stim_phase
"""


def unit_quality_by_region(neurons: DataFrame) -> DataFrame:
    """Sorting-quality metrics per region with counts of missing values."""
    return neurons.groupBy("brain_region").agg(
        F.count(F.lit(1)).alias("n_neurons"),
        F.count_if(is_missing("snr")).alias("n_snr_missing"),
        F.avg(F.when(~is_missing("snr"), F.col("snr"))).alias("avg_snr"),
        F.count_if(is_missing("isolation_dist")).alias("n_isolation_missing"),
        F.avg(F.when(~is_missing("isolation_dist"), F.col("isolation_dist"))).alias("avg_isolation_dist"),
        F.count_if(F.col("orig_cluster_id").isNull()).alias("n_cluster_missing"),
    )


UNIT_QUALITY_BY_REGION_SQL = """
SELECT brain_region, count(*) AS n_neurons,
       count(*) FILTER (WHERE snr IS NULL OR (NOT isfinite(snr) AND NOT isinf(snr))) AS n_snr_missing,
       avg(snr) FILTER (WHERE snr IS NOT NULL AND NOT (NOT isfinite(snr) AND NOT isinf(snr))) AS avg_snr,
       count(*) FILTER (WHERE isolation_dist IS NULL OR (NOT isfinite(isolation_dist) AND NOT isinf(isolation_dist))) AS n_isolation_missing,
       avg(isolation_dist) FILTER (WHERE isolation_dist IS NOT NULL AND NOT (NOT isfinite(isolation_dist) AND NOT isinf(isolation_dist)))
         AS avg_isolation_dist,
       count(*) FILTER (WHERE orig_cluster_id IS NULL) AS n_cluster_missing
FROM loaded_neurons GROUP BY brain_region
"""


def region_session_firing_stats(neurons: DataFrame) -> DataFrame:
    """Per (region, session): neuron count, rated count, mean, exact median, min and max rate."""
    rate = F.col("mean_firing_rate")
    return neurons.groupBy("brain_region", "session_id").agg(
        F.count(F.lit(1)).alias("n_neurons"),
        F.count(rate).alias("n_rated"),
        F.avg(rate).alias("mean_rate"),
        F.median(rate).alias("median_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )


REGION_SESSION_FIRING_STATS_SQL = """
SELECT brain_region, session_id, count(*) AS n_neurons, count(mean_firing_rate) AS n_rated,
       avg(mean_firing_rate) AS mean_rate, quantile_cont(mean_firing_rate, 0.5) AS median_rate,
       min(mean_firing_rate) AS min_rate, max(mean_firing_rate) AS max_rate
FROM loaded_neurons GROUP BY brain_region, session_id
"""


def firing_rate_histogram(neurons: DataFrame) -> DataFrame:
    """Neuron counts per region in quarter-decade bins of firing rate."""
    rate = F.col("mean_firing_rate")
    positive = rate.isNotNull() & ~F.isnan(rate) & (rate > 0) & (rate != F.lit(float("inf")))
    binned = neurons.select(
        "brain_region", F.when(positive, F.floor(F.lit(4.0) * F.log10(rate)).cast("int")).alias("bin"))
    return binned.groupBy("brain_region", "bin").agg(F.count(F.lit(1)).alias("n_neurons")).select(
        "brain_region", "bin", F.pow(F.lit(10.0), F.col("bin") / F.lit(4.0)).alias("lower_rate"), "n_neurons")


FIRING_RATE_HISTOGRAM_SQL = """
WITH b AS (SELECT brain_region,
                  CASE WHEN mean_firing_rate > 0 AND NOT (NOT isfinite(mean_firing_rate) AND NOT isinf(mean_firing_rate)) AND NOT isinf(mean_firing_rate)
                       THEN floor(4 * log10(mean_firing_rate))::INTEGER END AS bin
           FROM loaded_neurons)
SELECT brain_region, bin, pow(10.0, bin / 4.0) AS lower_rate, count(*) AS n_neurons
FROM b GROUP BY brain_region, bin
"""


def neuron_neighbourhood(sessions: DataFrame, neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Each neuron with its subject, session date, co-recorded neuron counts and shown stimuli.

    Everything per session is aggregated first (one row per session or per
    session and region) and joined to the narrow neuron projection; the
    stimulus list of a session is bounded by the distinct images it showed.
    """
    n = neurons.select("neuron_id", "session_id", "brain_region")
    sess = (sessions.where(F.col("session_id").isNotNull()).groupBy("session_id")
            .agg(F.min(F.struct(F.col("session_date").isNull().alias("undated"), "session_date", "subject_id")).alias("v")))
    per_session = n.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("in_session"))
    per_region = n.where(F.col("session_id").isNotNull()).groupBy("session_id", "brain_region").agg(
        F.count(F.lit(1)).alias("in_region"))
    shown = (trials.where(F.col("session_id").isNotNull() & F.col("external_image_file").isNotNull())
             .groupBy("session_id").agg(F.sort_array(F.collect_set("external_image_file")).alias("stimuli")))
    joined = (n.join(sess, on="session_id", how="left")
              .join(per_session, on="session_id", how="left")
              .join(per_region.withColumnRenamed("session_id", "_s").withColumnRenamed("brain_region", "_r"),
                    on=[n["session_id"] == F.col("_s"), n["brain_region"].eqNullSafe(F.col("_r"))], how="left")
              .join(shown, on="session_id", how="left"))
    return joined.select(
        "neuron_id", "session_id", F.col("v.subject_id").alias("subject_id"),
        F.col("v.session_date").alias("session_date"), "brain_region",
        (F.coalesce("in_session", F.lit(1)) - 1).cast("long").alias("n_co_recorded"),
        (F.coalesce("in_region", F.lit(1)) - 1).cast("long").alias("n_same_region"),
        F.coalesce("stimuli", F.array().cast("array<string>")).alias("stimuli"))


NEURON_NEIGHBOURHOOD_SQL = """
WITH s AS (SELECT session_id, first(subject_id ORDER BY session_date NULLS LAST, subject_id NULLS FIRST) AS subject_id,
                  min(session_date) AS session_date
           FROM loaded_sessions WHERE session_id IS NOT NULL GROUP BY 1),
     c AS (SELECT session_id, count(*) AS k FROM loaded_neurons WHERE session_id IS NOT NULL GROUP BY 1),
     r AS (SELECT session_id, brain_region, count(*) AS k FROM loaded_neurons WHERE session_id IS NOT NULL
           GROUP BY 1, 2),
     st AS (SELECT session_id, list_sort(list(DISTINCT external_image_file)) AS stimuli FROM loaded_trials
            WHERE session_id IS NOT NULL AND external_image_file IS NOT NULL GROUP BY 1)
SELECT n.neuron_id, n.session_id, s.subject_id, s.session_date, n.brain_region,
       (coalesce(c.k, 1) - 1)::BIGINT AS n_co_recorded, (coalesce(r.k, 1) - 1)::BIGINT AS n_same_region,
       coalesce(st.stimuli, []::VARCHAR[]) AS stimuli
FROM loaded_neurons n
LEFT JOIN s ON s.session_id = n.session_id
LEFT JOIN c ON c.session_id = n.session_id
LEFT JOIN r ON r.session_id = n.session_id AND r.brain_region IS NOT DISTINCT FROM n.brain_region
LEFT JOIN st ON st.session_id = n.session_id
"""


DUPLICATE_SESSION_FILES_SQL = """
WITH f AS (SELECT identifier, path, coalesce(len(units), 0)::INTEGER AS n, units FROM nwb_sessions
           WHERE identifier IS NOT NULL),
r AS (SELECT identifier FROM f GROUP BY 1 HAVING count(*) >= 2),
fr AS (SELECT f.* FROM f JOIN r USING (identifier)),
fst AS (SELECT identifier, units AS u0 FROM
          (SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY path) AS k FROM fr) WHERE k = 1)
SELECT fr.identifier, count(*) AS n_files, list(fr.path ORDER BY fr.path) AS paths,
       list(fr.n ORDER BY fr.path) AS unit_counts, bool_and(fr.units IS NOT DISTINCT FROM fst.u0) AS same_units
FROM fr JOIN fst USING (identifier) GROUP BY fr.identifier
"""
