"""Primary-key and foreign-key checks over the stored tables, as a violations table.

Parquet enforces no constraints, so this job reports what a database would
have refused: NULL keys, repeated keys and child rows whose parent is absent.
Each check is one grouped aggregate or one anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = {"subjects": "subject_id", "sessions": "session_id", "neurons": "neuron_id", "trials": "trial_id"}
FOREIGN_KEYS = [
    ("sessions", "subject_id", "subjects"),
    ("neurons", "session_id", "sessions"),
    ("trials", "session_id", "sessions"),
]


def _violations(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("string").alias("key"), F.col("n_rows").cast("long").alias("n_rows"))


def integrity_check(subjects: DataFrame, sessions: DataFrame, neurons: DataFrame,
                    trials: DataFrame) -> DataFrame:
    """table_name, rule ('pk_null', 'pk_duplicate', 'fk_missing'), key, n_rows."""
    tables = {"subjects": subjects, "sessions": sessions, "neurons": neurons, "trials": trials}
    parts = []
    for name, key in PRIMARY_KEYS.items():
        keys = tables[name].select(key)
        nulls = (keys.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_rows") > 0).withColumn(key, F.lit(None).cast("string")))
        parts.append(_violations(nulls, name, "pk_null", key))
        dups = (keys.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2))
        parts.append(_violations(dups, name, "pk_duplicate", key))
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)).where(
            F.col(column).isNotNull()).distinct()
        missing = (tables[child].select(column).where(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
                   .join(parent_keys, on=column, how="left_anti"))
        parts.append(_violations(missing, child, "fk_missing", column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INTEGRITY_CHECK_SQL = """
SELECT 'subjects' AS table_name, 'pk_null' AS rule, NULL::VARCHAR AS key, count(*) AS n_rows
  FROM loaded_subjects WHERE subject_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'sessions', 'pk_null', NULL, count(*) FROM loaded_sessions WHERE session_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'neurons', 'pk_null', NULL, count(*) FROM loaded_neurons WHERE neuron_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'trials', 'pk_null', NULL, count(*) FROM loaded_trials WHERE trial_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'subjects', 'pk_duplicate', subject_id, count(*) FROM loaded_subjects
  WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) >= 2
UNION ALL SELECT 'sessions', 'pk_duplicate', session_id, count(*) FROM loaded_sessions
  WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) >= 2
UNION ALL SELECT 'neurons', 'pk_duplicate', neuron_id::VARCHAR, count(*) FROM loaded_neurons
  WHERE neuron_id IS NOT NULL GROUP BY neuron_id HAVING count(*) >= 2
UNION ALL SELECT 'trials', 'pk_duplicate', trial_id::VARCHAR, count(*) FROM loaded_trials
  WHERE trial_id IS NOT NULL GROUP BY trial_id HAVING count(*) >= 2
UNION ALL SELECT 'sessions', 'fk_missing', subject_id, count(*) FROM loaded_sessions
  WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM loaded_subjects WHERE subject_id IS NOT NULL)
  GROUP BY subject_id
UNION ALL SELECT 'neurons', 'fk_missing', session_id, count(*) FROM loaded_neurons
  WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM loaded_sessions WHERE session_id IS NOT NULL)
  GROUP BY session_id
UNION ALL SELECT 'trials', 'fk_missing', session_id, count(*) FROM loaded_trials
  WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM loaded_sessions WHERE session_id IS NOT NULL)
  GROUP BY session_id
"""
