"""Declared schemas of every input and stored table.

Nothing is inferred: the listing, the decoded session documents and the
stored tables are always read with these schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ASSET_LISTING = _s(
    ("path", StringType()),
    ("asset_id", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
)

ELECTRODE = _s(("location", StringType()))

UNIT = _s(
    ("spike_times", ArrayType(DoubleType())),
    ("electrodes", ArrayType(ELECTRODE)),
    ("origClusterID", DoubleType()),
    ("IsolationDist", DoubleType()),
    ("SNR", DoubleType()),
)

TRIAL = _s(
    ("id", IntegerType()),
    ("stim_phase", StringType()),
    ("start_time", DoubleType()),
    ("stop_time", DoubleType()),
    ("stim_on_time", DoubleType()),
    ("stim_off_time", DoubleType()),
    ("delay1_time", DoubleType()),
    ("delay2_time", DoubleType()),
    ("stimCategory", DoubleType()),
    ("category_name", StringType()),
    ("external_image_file", StringType()),
    ("new_old_labels_recog", StringType()),
    ("response_value", DoubleType()),
    ("response_time", DoubleType()),
)

SUBJECT_DOC = _s(
    ("subject_id", StringType()),
    ("age", StringType()),
    ("sex", StringType()),
    ("species", StringType()),
)

# One decoded recording file per row.
RAW_SESSION = _s(
    ("path", StringType()),
    ("identifier", StringType()),
    ("session_start_time", TimestampType()),
    ("institution", StringType()),
    ("subject", SUBJECT_DOC),
    ("units", ArrayType(UNIT)),
    ("trials", ArrayType(TRIAL)),
)

SUBJECTS = _s(
    ("subject_id", StringType()),
    ("age", StringType()),
    ("sex", StringType()),
    ("species", StringType()),
    ("institution", StringType()),
)

SESSIONS = _s(
    ("session_id", StringType()),
    ("subject_id", StringType()),
    ("session_date", TimestampType()),
    ("nwb_asset_path", StringType()),
)

NEURONS = _s(
    ("neuron_id", LongType()),
    ("session_id", StringType()),
    ("unit_index", IntegerType()),
    ("brain_region", StringType()),
    ("n_spikes", IntegerType()),
    ("mean_firing_rate", DoubleType()),
    ("spike_times", ArrayType(DoubleType())),
    ("orig_cluster_id", IntegerType()),
    ("isolation_dist", DoubleType()),
    ("snr", DoubleType()),
)

TRIALS = _s(
    ("trial_id", LongType()),
    ("session_id", StringType()),
    ("trial_index", IntegerType()),
    ("stim_phase", StringType()),
    ("start_time", DoubleType()),
    ("stop_time", DoubleType()),
    ("stim_on_time", DoubleType()),
    ("stim_off_time", DoubleType()),
    ("delay1_time", DoubleType()),
    ("delay2_time", DoubleType()),
    ("stim_category", IntegerType()),
    ("category_name", StringType()),
    ("external_image_file", StringType()),
    ("new_old_labels_recog", StringType()),
    ("response_value", DoubleType()),
    ("response_time", DoubleType()),
)

STIMULUS_CATALOG = _s(
    ("image_file", StringType()),
    ("category_id", IntegerType()),
    ("category_name", StringType()),
    ("caption", StringType()),
    ("embedding", ArrayType(FloatType())),
)

STORED = {
    "subjects": SUBJECTS,
    "sessions": SESSIONS,
    "neurons": NEURONS,
    "trials": TRIALS,
}

# Natural keys used to make every append idempotent.
NATURAL_KEYS = {
    "subjects": ["subject_id"],
    "sessions": ["session_id"],
    "neurons": ["session_id", "unit_index"],
    "trials": ["session_id", "trial_index"],
}

# Graph node and edge tables.
SUBJECT_NODES = _s(("subject_id", StringType()))
SESSION_NODES = _s(("session_id", StringType()), ("date", StringType()))
NEURON_NODES = _s(("db_id", LongType()), ("unit_index", IntegerType()), ("brain_region", StringType()))
REGION_NODES = _s(("name", StringType()))
HAS_SESSION = _s(("subject_id", StringType()), ("session_id", StringType()))
HAS_NEURON = _s(("session_id", StringType()), ("db_id", LongType()))
LOCATED_IN = _s(("db_id", LongType()), ("name", StringType()))

GRAPH = {
    "subject_nodes": SUBJECT_NODES,
    "session_nodes": SESSION_NODES,
    "neuron_nodes": NEURON_NODES,
    "region_nodes": REGION_NODES,
    "has_session": HAS_SESSION,
    "has_neuron": HAS_NEURON,
    "located_in": LOCATED_IN,
}

# The version of the stored graph that first held a node.
FIRST_SEEN = _s(("label", StringType()), ("node_key", StringType()), ("first_version", IntegerType()))

INGEST_REPORT = _s(
    ("path", StringType()),
    ("status", StringType()),
    ("session_id", StringType()),
    ("n_neurons", LongType()),
    ("n_trials", LongType()),
)

# One row per load step of a store: the start of a batch, once its plan is recorded, and its end.
LOAD_STATE = _s(
    ("batch_id", StringType()),
    ("status", StringType()),
    ("recorded_at", TimestampType()),
)

# Files that the tables of a store's version keep from the versions before it.
MANIFEST = _s(("table_name", StringType()), ("location", StringType()))

GUARD = _s(("path", StringType()), ("session_id", StringType()), ("accepted", BooleanType()))
