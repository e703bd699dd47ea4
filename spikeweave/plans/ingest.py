"""The incremental load: listing -> pending files -> guard -> derived rows -> appends.

Order of work for one batch:

1. Discover recording paths in the listing and drop those already recorded.
2. Semi-join the decoded documents to the pending paths and run the guard.
   The guard result (one narrow row per file) is checkpointed, so every
   later step sees the same decision even after tables change.
3. Derive neuron and trial rows with ids continuing from the stored maxima,
   and the per-file report; the report is checkpointed before any write.
4. Append subjects, neurons and trials, then sessions last: a sessions row
   is the record of a finished file.  The batch's files, decisions and ids are
   recorded before the first write.  A load that finds an unfinished batch
   first finishes exactly those files as recorded, skipping the rows that are
   stored, and then plans what is pending now.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.functions.joins import restrict_to
from spikeweave.operators.guard import (
    accepted_documents, session_guard, sessions_insert, subjects_insert,
)
from spikeweave.operators.ids import file_offsets, new_trials, stored_max, trial_ids
from spikeweave.operators.units import neuron_rows, trial_keys, trials_flatten, unit_keys
from spikeweave.operators.validation import session_validation
from spikeweave.schemas import NATURAL_KEYS, NEURONS, SESSIONS, SUBJECTS, TRIALS
from spikeweave.sources.archive import discover_assets, pending_assets, scan_sessions
from spikeweave.sources.store import Store

WRITE_ORDER = ("subjects", "neurons", "trials", "sessions")


class StopAfterWrite(RuntimeError):
    """Raised on purpose to simulate a load that stopped after one table write."""


@dataclass
class Batch:
    """Everything one load writes, planned from the state before the first write."""

    guard: DataFrame
    report: DataFrame
    rows: dict[str, DataFrame]
    quarantine: DataFrame
    batch_id: str
    plan: dict[str, DataFrame]

    def count_appends(self) -> dict[str, int]:
        """Rows each table will receive; call before writing (the counts read the planned state)."""
        totals = self.report.agg(F.sum("n_neurons"), F.sum("n_trials")).first()
        return {
            "subjects": self.rows["subjects"].count(),
            "neurons": int(totals[0] or 0),
            "trials": int(totals[1] or 0),
            "sessions": self.rows["sessions"].count(),
        }


def _without(rows: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    cond = [rows[k] == stored_keys[k] for k in keys]
    return rows.join(stored_keys, on=cond, how="left_anti")


def plan_batch(spark: SparkSession, listing: DataFrame, decoded: DataFrame, store: Store) -> Batch:
    """Plan one batch against the store's current state (steps 1-3).

    Decisions and ids are computed on narrow key projections (one row per
    file, unit or trial key); the wide rows with spike arrays are only read
    by the neuron append itself.
    """
    stored = store.tables(spark)
    discovered = discover_assets(listing)
    pending = pending_assets(discovered, stored["sessions"])
    scanned = scan_sessions(decoded, pending)

    guard = session_guard(scanned, stored["sessions"], stored["neurons"]).checkpoint(eager=True)
    accepted = accepted_documents(scanned, guard)

    batch_sessions = guard.where("accepted").select("session_id")
    ukeys = unit_keys(accepted)
    kept = new_trials(trial_keys(accepted), restrict_to(stored["trials"], batch_sessions, "session_id"))
    offsets = file_offsets(ukeys, kept)
    # Stored neurons of accepted sessions exist only after an interrupted load, so this
    # key set is normally empty; Spark picks the join by its size in bytes.
    partly_stored = restrict_to(stored["neurons"].select(*NATURAL_KEYS["neurons"]), batch_sessions, "session_id").distinct().checkpoint()
    new_units = _without(ukeys, partly_stored, NATURAL_KEYS["neurons"])

    recorded = (stored["sessions"].where(F.col("nwb_asset_path").isNotNull())
                .groupBy(F.col("nwb_asset_path").alias("path"))
                .agg(F.min("session_id").alias("recorded_session")))
    decoded_paths = (decoded.groupBy("path")
                     .agg(F.min("identifier").alias("decoded_session"), F.lit(True).alias("has_doc")))
    per_file_neurons = new_units.groupBy("path").agg(F.count(F.lit(1)).alias("n_neurons"))
    status = (F.when(F.col("recorded_session").isNotNull(), F.lit("recorded"))
              .when(F.col("has_doc").isNull(), F.lit("missing"))
              .when(F.col("accepted"), F.lit("loaded"))
              .otherwise(F.lit("skipped")))
    loaded = F.col("status") == "loaded"
    report = (
        discovered
        .join(recorded, on="path", how="left")
        .join(guard.select("path", F.col("session_id").alias("guard_session"), "accepted"), on="path", how="left")
        .join(decoded_paths, on="path", how="left")
        .join(per_file_neurons, on="path", how="left")
        .join(offsets.select("path", F.col("n_kept").alias("n_trials")), on="path", how="left")
        .withColumn("status", status)
        .select(
            "path", "status",
            F.when(F.col("status") == "recorded", F.col("recorded_session"))
             .when(F.col("status") == "missing", F.lit(None).cast("string"))
             .otherwise(F.coalesce("guard_session", "decoded_session")).alias("session_id"),
            F.when(loaded, F.coalesce("n_neurons", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_neurons"),
            F.when(loaded, F.coalesce("n_trials", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_trials"),
        )
    ).checkpoint(eager=True)

    neuron_ids = offsets.select("path", (F.col("n_units_offset") + stored_max(stored["neurons"], "neuron_id")).alias("base"))
    numbered = trial_ids(kept, offsets, stored_max(stored["trials"], "trial_id"))
    return Batch(guard=guard, report=report, rows=_derived_rows(accepted, stored, partly_stored, neuron_ids, numbered),
                 quarantine=session_validation(scanned), batch_id=uuid.uuid4().hex,
                 plan={"guard": guard, "neuron_ids": neuron_ids, "trial_ids": numbered, "report": report})


def _derived_rows(accepted: DataFrame, stored: dict[str, DataFrame], stored_units: DataFrame, neuron_ids: DataFrame,
                  numbered: DataFrame) -> dict[str, DataFrame]:
    """Rows for each stored table; neurons count on from their file's base, trials have their ids."""
    neurons_new = (_without(neuron_rows(accepted), stored_units, NATURAL_KEYS["neurons"])
                   .join(neuron_ids, on="path")
                   .withColumn("neuron_id", (F.col("base") + F.col("unit_index") + 1).cast("long")))
    return {
        "subjects": subjects_insert(accepted, stored["subjects"]).select(*SUBJECTS.names),
        "neurons": neurons_new.select(*NEURONS.names),
        "trials": trials_flatten(accepted).join(numbered, on=["path", "trial_position"]).select(*TRIALS.names),
        "sessions": sessions_insert(accepted, stored["sessions"]).select(*SESSIONS.names),
    }


def finish_batch(spark: SparkSession, decoded: DataFrame, store: Store, batch_id: str) -> DataFrame:
    """Store what a stopped batch still lacks, by its recorded decisions and ids; returns its report."""
    guard = store.read_plan(spark, batch_id, "guard")
    accepted = accepted_documents(scan_sessions(decoded, guard.select("path").distinct()), guard)
    stored = store.tables(spark)
    sessions = guard.where("accepted").select("session_id")
    units = restrict_to(stored["neurons"].select(*NATURAL_KEYS["neurons"]), sessions, "session_id").distinct()
    numbered = store.read_plan(spark, batch_id, "trial_ids").join(stored["trials"].select("trial_id"), "trial_id", "left_anti")
    rows = _derived_rows(accepted, stored, units, store.read_plan(spark, batch_id, "neuron_ids"), numbered)
    for name in WRITE_ORDER:
        store.append(name, rows[name], checked=True)
    store.record_batch(spark, batch_id, "finished")
    return store.read_plan(spark, batch_id, "report")


def write_batch(batch: Batch, store: Store, stop_after: str | None = None) -> None:
    """Append the batch in WRITE_ORDER between a start and a finish record.

    ``stop_after`` simulates a stop after one table's write, for recovery tests.
    """
    spark = batch.report.sparkSession
    store.record_plan(batch.batch_id, batch.plan)
    store.record_batch(spark, batch.batch_id, "started")
    for name in WRITE_ORDER:
        store.append(name, batch.rows[name], checked=True)
        if stop_after == name:
            raise StopAfterWrite(name)
    store.record_batch(spark, batch.batch_id, "finished")


def run_load(spark: SparkSession, listing: DataFrame, decoded: DataFrame, store: Store,
             stop_after: str | None = None, quarantine_path: str | None = None,
             counts: dict | None = None) -> Batch:
    """Plan and write one incremental batch; returns the batch with its report.

    A batch that was stopped is finished first, and its files are reported as
    loaded.  Pass a dict as ``counts`` to receive the number of rows that the
    new batch appends per table.
    """
    stopped = store.open_batch(spark)
    earlier = None if stopped is None else finish_batch(spark, decoded, store, stopped).where("status = 'loaded'")
    batch = plan_batch(spark, listing, decoded, store)
    if counts is not None:
        counts.update(batch.count_appends())
    if quarantine_path:
        batch.quarantine.write.mode("overwrite").parquet(quarantine_path)
    write_batch(batch, store, stop_after=stop_after)
    if earlier is not None:
        batch.report = batch.report.join(earlier.select("path"), "path", "left_anti").unionByName(earlier)
    return batch


def table_fingerprint(store: Store, spark: SparkSession) -> DataFrame:
    """table_name, n_rows, content_hash: an order-free hash of each stored table."""
    parts = []
    for name in WRITE_ORDER:
        df = store.read(spark, name)
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).cast("string").alias("content_hash"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_cte() -> str:
    from spikeweave.operators.guard import GUARD_CTE
    return GUARD_CTE + """,
un AS (SELECT path, identifier AS session_id, generate_subscripts(units, 1) - 1 AS position
       FROM a WHERE len(units) > 0),
nid AS (SELECT path, session_id, position,
               (SELECT coalesce(max(neuron_id), 0) FROM loaded_neurons)
                 + row_number() OVER (ORDER BY path, position) AS id FROM un),
nnew AS (SELECT * FROM nid WHERE NOT EXISTS (SELECT 1 FROM loaded_neurons x
         WHERE x.session_id = nid.session_id AND x.unit_index = nid.position)),
tr AS (SELECT path, identifier AS session_id, unnest(trials).id AS trial_index,
              generate_subscripts(trials, 1) - 1 AS position FROM a WHERE len(trials) > 0),
fresh AS (SELECT * FROM tr WHERE NOT EXISTS (SELECT 1 FROM loaded_trials x
          WHERE x.session_id IS NOT DISTINCT FROM tr.session_id AND x.trial_index IS NOT DISTINCT FROM tr.trial_index)),
kept AS (SELECT path, session_id, trial_index, position FROM
           (SELECT *, row_number() OVER (PARTITION BY session_id, trial_index ORDER BY path, position) AS k
            FROM fresh) WHERE k = 1),
tid AS (SELECT path, position, (SELECT coalesce(max(trial_id), 0) FROM loaded_trials)
                 + row_number() OVER (ORDER BY path, position) AS id FROM kept)"""


def _sql_surrogate_ids() -> str:
    return f"""WITH {_load_cte()}
SELECT 'neuron' AS kind, path, position::INTEGER AS position, id::BIGINT AS id FROM nid
UNION ALL SELECT 'trial', path, position::INTEGER, id::BIGINT FROM tid"""


def _sql_incremental_ingest() -> str:
    return f"""WITH {_load_cte()},
rec AS (SELECT nwb_asset_path AS path, min(session_id) AS rec_sid FROM loaded_sessions
        WHERE nwb_asset_path IS NOT NULL GROUP BY 1),
doc AS (SELECT path, min(identifier) AS doc_sid FROM nwb_sessions GROUP BY 1),
nc AS (SELECT path, count(*) AS c FROM nnew GROUP BY 1),
tc AS (SELECT path, count(*) AS c FROM kept GROUP BY 1),
r AS (SELECT d.path, rec.rec_sid, doc.path AS doc_path, doc.doc_sid, g.session_id AS g_sid, g.accepted,
             nc.c AS nn, tc.c AS tn,
             CASE WHEN rec.path IS NOT NULL THEN 'recorded' WHEN doc.path IS NULL THEN 'missing'
                  WHEN g.accepted THEN 'loaded' ELSE 'skipped' END AS status
      FROM d LEFT JOIN rec ON rec.path = d.path LEFT JOIN doc ON doc.path = d.path
      LEFT JOIN g ON g.path = d.path LEFT JOIN nc ON nc.path = d.path LEFT JOIN tc ON tc.path = d.path)
SELECT path, status,
       CASE WHEN status = 'recorded' THEN rec_sid WHEN status = 'missing' THEN NULL
            ELSE coalesce(g_sid, doc_sid) END AS session_id,
       (CASE WHEN status = 'loaded' THEN coalesce(nn, 0) ELSE 0 END)::BIGINT AS n_neurons,
       (CASE WHEN status = 'loaded' THEN coalesce(tn, 0) ELSE 0 END)::BIGINT AS n_trials
FROM r"""


def _sql_table_append() -> str:
    from spikeweave.operators.guard import SESSIONS_INSERT_SQL, SUBJECTS_INSERT_SQL
    return f"""WITH {_load_cte()}
SELECT 'subjects' AS table_name, (SELECT count(*) FROM ({SUBJECTS_INSERT_SQL})) AS n_appended
UNION ALL SELECT 'sessions', (SELECT count(*) FROM ({SESSIONS_INSERT_SQL}))
UNION ALL SELECT 'neurons', (SELECT count(*) FROM nnew)
UNION ALL SELECT 'trials', (SELECT count(*) FROM kept)"""


SURROGATE_IDS_SQL = _sql_surrogate_ids()
INCREMENTAL_INGEST_SQL = _sql_incremental_ingest()
TABLE_APPEND_SQL = _sql_table_append()
