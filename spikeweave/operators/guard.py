"""Which pending files may be written, and the subject and session rows they add.

Files of a batch are decided together but as if loaded one after another in
path order: a file is accepted only if its session has no stored neurons
(counted only for sessions with a stored sessions row, so an interrupted
load can be finished) and no lower path of the same session has units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeweave.functions import element_count


def subject_key() -> F.Column:
    """A file's subject id; the text 'None' when the subject or its id is missing."""
    return F.coalesce(F.col("subject.subject_id"), F.lit("None"))


def loaded_session_ids(sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """Sessions that have both a stored sessions row and stored neurons."""
    with_neurons = neurons.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    recorded = sessions.select("session_id").where(F.col("session_id").isNotNull())
    return with_neurons.join(recorded, on="session_id", how="left_semi")


def session_guard(scanned: DataFrame, sessions: DataFrame, neurons: DataFrame) -> DataFrame:
    """path, session_id, accepted for every scanned (pending, decoded) file.

    Works on the narrow (path, identifier, unit count) projection only; the
    per-identifier window groups the few files of one session.
    """
    files = scanned.select(
        "path", F.col("identifier").alias("session_id"),
        (F.coalesce(element_count("units", "SNR"), F.lit(0)) > 0).alias("has_units"),
    )
    loaded = loaded_session_ids(sessions, neurons).withColumn("already_loaded", F.lit(True))
    first_with_units = F.min(F.when(F.col("has_units"), F.col("path"))).over(
        Window.partitionBy("session_id"))
    decided = (files.join(loaded, on="session_id", how="left")
               .withColumn("first_with_units", first_with_units))
    accepted = (
        F.col("session_id").isNotNull()
        & F.col("already_loaded").isNull()
        & (F.col("first_with_units").isNull() | (F.col("path") <= F.col("first_with_units")))
    )
    return decided.select("path", "session_id", accepted.alias("accepted"))


def accepted_documents(scanned: DataFrame, guard: DataFrame) -> DataFrame:
    """The decoded documents of accepted files."""
    ok = guard.where("accepted").select("path")
    return scanned.join(ok, on="path", how="left_semi")


def neuron_id_lookup(guard: DataFrame, neurons: DataFrame) -> DataFrame:
    """Stored (session_id, unit_index, neuron_id) of sessions whose files were rejected."""
    rejected = (guard.where(~F.col("accepted") & F.col("session_id").isNotNull())
                .select("session_id").distinct())
    return (neurons.join(rejected, on="session_id", how="left_semi")
            .select("session_id", "unit_index", "neuron_id"))


def subjects_insert(accepted: DataFrame, subjects: DataFrame) -> DataFrame:
    """New subject rows: the lowest-path accepted file wins; stored subjects never change.

    ``min_by`` is a partial aggregate, so a subject with very many files is
    combined map-side before the shuffle.
    """
    per_file = accepted.select(
        "path", subject_key().alias("subject_id"),
        F.struct(
            F.col("subject.age").alias("age"), F.col("subject.sex").alias("sex"),
            F.col("subject.species").alias("species"), F.col("institution").alias("institution"),
        ).alias("v"),
    )
    first = per_file.groupBy("subject_id").agg(F.min_by("v", "path").alias("v"))
    stored = subjects.select("subject_id").where(F.col("subject_id").isNotNull())
    return (first.join(stored, on="subject_id", how="left_anti")
            .select("subject_id", "v.age", "v.sex", "v.species", "v.institution"))


def sessions_insert(accepted: DataFrame, sessions: DataFrame) -> DataFrame:
    """New session rows: the lowest-path accepted file of each identifier wins."""
    per_file = accepted.select(
        F.col("identifier").alias("session_id"), "path",
        F.struct(
            subject_key().alias("subject_id"),
            F.col("session_start_time").alias("session_date"),
            F.col("path").alias("nwb_asset_path"),
        ).alias("v"),
    ).where(F.col("session_id").isNotNull())
    first = per_file.groupBy("session_id").agg(F.min_by("v", "path").alias("v"))
    stored = sessions.select("session_id").where(F.col("session_id").isNotNull())
    return (first.join(stored, on="session_id", how="left_anti")
            .select("session_id", "v.subject_id", "v.session_date", "v.nwb_asset_path"))


# DuckDB statement of the guard, shared by the SQL of the jobs built on it:
# d = discovered paths, p = pending paths, s = scanned files, l = loaded sessions,
# g = the decision per scanned file.
GUARD_CTE = """
d AS (SELECT DISTINCT path FROM asset_listing WHERE path IS NOT NULL AND suffix(path, '.nwb')),
p AS (SELECT path FROM d
      WHERE path NOT IN (SELECT nwb_asset_path FROM loaded_sessions WHERE nwb_asset_path IS NOT NULL)),
s AS (SELECT n.path, n.identifier, coalesce(len(n.units), 0) > 0 AS has_units
      FROM nwb_sessions n JOIN p ON n.path = p.path),
l AS (SELECT DISTINCT session_id FROM loaded_neurons
      WHERE session_id IN (SELECT session_id FROM loaded_sessions WHERE session_id IS NOT NULL)),
g AS (SELECT s.path, s.identifier AS session_id,
             s.identifier IS NOT NULL AND s.identifier NOT IN (SELECT session_id FROM l)
             AND NOT EXISTS (SELECT 1 FROM s s2 WHERE s2.identifier = s.identifier
                             AND s2.path < s.path AND s2.has_units) AS accepted
      FROM s),
a AS (SELECT n.* FROM nwb_sessions n JOIN g ON n.path = g.path WHERE g.accepted)
"""

SESSION_GUARD_SQL = f"WITH {GUARD_CTE} SELECT path, session_id, accepted FROM g"

SUBJECTS_INSERT_SQL = f"""
WITH {GUARD_CTE},
f AS (SELECT coalesce(subject.subject_id, 'None') AS subject_id, subject.age AS age, subject.sex AS sex,
             subject.species AS species, institution, path FROM a),
w AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY path) AS k FROM f)
SELECT subject_id, age, sex, species, institution FROM w
WHERE k = 1 AND subject_id NOT IN (SELECT subject_id FROM loaded_subjects WHERE subject_id IS NOT NULL)
"""

SESSIONS_INSERT_SQL = f"""
WITH {GUARD_CTE},
w AS (SELECT identifier AS session_id, coalesce(subject.subject_id, 'None') AS subject_id,
             session_start_time AS session_date, path AS nwb_asset_path,
             row_number() OVER (PARTITION BY identifier ORDER BY path) AS k FROM a WHERE identifier IS NOT NULL)
SELECT session_id, subject_id, session_date, nwb_asset_path FROM w
WHERE k = 1 AND session_id NOT IN (SELECT session_id FROM loaded_sessions WHERE session_id IS NOT NULL)
"""

NEURON_ID_LOOKUP_SQL = f"""
WITH {GUARD_CTE}
SELECT session_id, unit_index, neuron_id FROM loaded_neurons
WHERE session_id IN (SELECT session_id FROM g WHERE NOT accepted AND session_id IS NOT NULL)
"""
