"""Flatten decoded session documents into unit and trial rows.

Each function maps the nested per-file rows (RAW_SESSION) to one row per
unit or per trial with column expressions only; positions come from
``posexplode`` so they are the 0-based place in the file's array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeweave.functions import first_location, firing_rate, nan_to_null, whole_int
from spikeweave.functions.numeric import spike_count


def _unit_rows(decoded: DataFrame) -> DataFrame:
    """path, session_id, unit_index, unit: one row per element of ``units``."""
    return decoded.select(
        "path",
        F.col("identifier").alias("session_id"),
        F.posexplode("units").alias("unit_index", "unit"),
    )


def units_flatten(decoded: DataFrame) -> DataFrame:
    """One row per unit: position, spike array as stored, integer cluster id, raw metrics."""
    return _unit_rows(decoded).select(
        "path", "session_id", F.col("unit_index").cast("int").alias("unit_index"),
        F.col("unit.spike_times").alias("spike_times"),
        whole_int("unit.origClusterID").alias("orig_cluster_id"),
        F.col("unit.IsolationDist").alias("isolation_dist"),
        F.col("unit.SNR").alias("snr"),
    )


def unit_region(decoded: DataFrame) -> DataFrame:
    """One row per unit: its region, the location of its first electrode."""
    return _unit_rows(decoded).select(
        "path", F.col("unit_index").cast("int").alias("unit_index"),
        first_location("unit.electrodes").alias("brain_region"),
    )


def unit_firing_rate(decoded: DataFrame) -> DataFrame:
    """One row per unit: spike count and mean firing rate from its spike array."""
    return _unit_rows(decoded).select(
        "path", F.col("unit_index").cast("int").alias("unit_index"),
        spike_count("unit.spike_times").alias("n_spikes"),
        firing_rate("unit.spike_times").alias("mean_firing_rate"),
    )


def quality_nan_to_null(decoded: DataFrame) -> DataFrame:
    """One row per unit: isolation distance and SNR with NaN turned into NULL."""
    # Only these two fields of the units are zipped, so the scan leaves the spike trains out.
    both = F.arrays_zip(F.col("units.IsolationDist").alias("isolation_dist"), F.col("units.SNR").alias("snr"))
    return (decoded.select("path", F.posexplode(both).alias("unit_index", "unit"))
            .select("path", F.col("unit_index").cast("int").alias("unit_index"),
                    nan_to_null("unit.isolation_dist").alias("isolation_dist"), nan_to_null("unit.snr").alias("snr")))


def neuron_rows(decoded: DataFrame) -> DataFrame:
    """Stored-neuron columns for every unit (without ``neuron_id``), plus its path.

    Combines units_flatten, unit_region, firing_rate and quality_nan_to_null
    in one projection, so the nested array is exploded once.
    """
    return _unit_rows(decoded).select(
        "path", "session_id", F.col("unit_index").cast("int").alias("unit_index"),
        first_location("unit.electrodes").alias("brain_region"),
        spike_count("unit.spike_times").alias("n_spikes"),
        firing_rate("unit.spike_times").alias("mean_firing_rate"),
        F.col("unit.spike_times").alias("spike_times"),
        whole_int("unit.origClusterID").alias("orig_cluster_id"),
        nan_to_null("unit.IsolationDist").alias("isolation_dist"),
        nan_to_null("unit.SNR").alias("snr"),
    )


def unit_keys(decoded: DataFrame) -> DataFrame:
    """path, session_id, unit_index: the narrow key of every unit."""
    return decoded.select("path", F.col("identifier").alias("session_id"),
                          F.posexplode("units.SNR").alias("unit_index", "_u")).select(
        "path", "session_id", F.col("unit_index").cast("int").alias("unit_index"))


def trial_keys(decoded: DataFrame) -> DataFrame:
    """path, session_id, trial_position, trial_index: the narrow key of every trial."""
    return decoded.select("path", F.col("identifier").alias("session_id"),
                          F.posexplode("trials.id").alias("trial_position", "trial_index")).select(
        "path", "session_id", F.col("trial_position").cast("int").alias("trial_position"), "trial_index")


def trials_flatten(decoded: DataFrame) -> DataFrame:
    """One row per trial, renamed to the stored columns; the category becomes an INT.

    ``trial_index`` is the trial's own id label, not its position; doubles keep NaN.
    """
    t = F.col("trial")
    return decoded.select(
        "path", F.col("identifier").alias("session_id"),
        F.posexplode("trials").alias("trial_position", "trial"),
    ).select(
        "path", F.col("trial_position").cast("int").alias("trial_position"), "session_id",
        t.id.alias("trial_index"), t.stim_phase.alias("stim_phase"),
        t.start_time.alias("start_time"), t.stop_time.alias("stop_time"),
        t.stim_on_time.alias("stim_on_time"), t.stim_off_time.alias("stim_off_time"),
        t.delay1_time.alias("delay1_time"), t.delay2_time.alias("delay2_time"),
        whole_int(t.stimCategory).alias("stim_category"),
        t.category_name.alias("category_name"),
        t.external_image_file.alias("external_image_file"),
        t.new_old_labels_recog.alias("new_old_labels_recog"),
        t.response_value.alias("response_value"), t.response_time.alias("response_time"),
    )


_UNITS = """(SELECT path, identifier, unnest(units) AS u, generate_subscripts(units, 1) - 1 AS i
             FROM nwb_sessions WHERE len(units) > 0)"""
_WHOLE_INT = ("CASE WHEN isfinite({x}) AND {x} = round({x}) AND {x} BETWEEN -2147483648 AND 2147483647 "
              "THEN TRY_CAST({x} AS INTEGER) END")

UNITS_FLATTEN_SQL = f"""
SELECT path, identifier AS session_id, i::INTEGER AS unit_index, u.spike_times AS spike_times,
       {_WHOLE_INT.format(x='u.origClusterID')} AS orig_cluster_id,
       u.IsolationDist AS isolation_dist, u.SNR AS snr
FROM {_UNITS}
"""

UNIT_REGION_SQL = f"""
SELECT path, i::INTEGER AS unit_index, coalesce(u.electrodes[1].location, 'None') AS brain_region FROM {_UNITS}
"""

FIRING_RATE_SQL = f"""
SELECT path, i::INTEGER AS unit_index, coalesce(len(u.spike_times), 0)::INTEGER AS n_spikes,
       CASE WHEN coalesce(len(u.spike_times), 0) = 0 THEN 0.0
            WHEN len(u.spike_times) = 1 THEN 1.0
            WHEN u.spike_times[-1] = u.spike_times[1] THEN NULL
            ELSE len(u.spike_times) / (u.spike_times[-1] - u.spike_times[1]) END AS mean_firing_rate
FROM {_UNITS}
"""

QUALITY_NAN_TO_NULL_SQL = f"""
SELECT path, i::INTEGER AS unit_index,
       CASE WHEN (NOT isfinite(u.IsolationDist) AND NOT isinf(u.IsolationDist)) THEN NULL ELSE u.IsolationDist END AS isolation_dist,
       CASE WHEN (NOT isfinite(u.SNR) AND NOT isinf(u.SNR)) THEN NULL ELSE u.SNR END AS snr
FROM {_UNITS}
"""

TRIALS_FLATTEN_SQL = f"""
SELECT path, i::INTEGER AS trial_position, identifier AS session_id, t.id AS trial_index, t.stim_phase,
       t.start_time, t.stop_time, t.stim_on_time, t.stim_off_time, t.delay1_time, t.delay2_time,
       {_WHOLE_INT.format(x='t.stimCategory')} AS stim_category, t.category_name, t.external_image_file,
       t.new_old_labels_recog, t.response_value, t.response_time
FROM (SELECT path, identifier, unnest(trials) AS t, generate_subscripts(trials, 1) - 1 AS i
      FROM nwb_sessions WHERE len(trials) > 0)
"""
