"""Keeping the stored tables in line with the archive, where files disappear and change.

A stored session is stale when the archive no longer lists its file, or when
the file now decodes to other neurons or trials than are stored.  Stale sessions
are removed in one step and the incremental load then brings in what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.functions import element_count
from spikeweave.operators.units import neuron_rows, trials_flatten
from spikeweave.plans.ingest import run_load
from spikeweave.schemas import NEURONS, STORED, TRIALS
from spikeweave.sources.archive import discover_assets
from spikeweave.sources.store import Store

# What a new load may number or derive otherwise does not make a session stale.
COMPARED = {
    "neurons": [c for c in NEURONS.names if c not in ("neuron_id", "session_id", "mean_firing_rate")],
    "trials": [c for c in TRIALS.names if c not in ("trial_id", "session_id")],
}


def _row_digests(rows: DataFrame, name: str, sign: int) -> DataFrame:
    """path, session_id, digest of the compared columns, and ``sign``; spike arrays go no further than this."""
    text = F.to_json(F.struct(*COMPARED[name]))
    return rows.select("path", "session_id", F.sha2(F.concat(F.lit(f"{name}:"), text).cast("binary"), 256).alias("digest"),
                       F.lit(sign).alias("sign"))


def stale_sessions(listing: DataFrame, decoded: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """session_id of every stored session whose file is gone from the archive or has changed.

    Files without units never make a session stale, and neither do sessions
    without a recorded file.  Rows are compared without regard to their order.
    """
    recorded = (stored["sessions"].where("nwb_asset_path is not null")
                .select("session_id", F.col("nwb_asset_path").alias("path")).distinct())
    gone = recorded.join(discover_assets(listing), "path", "left_anti").select("session_id")
    now = (decoded.where(element_count("units", "SNR") > 0)
           .join(recorded.withColumnRenamed("session_id", "identifier"), ["path", "identifier"], "left_semi"))
    trials = trials_flatten(now)
    # Of trials with one label the first in the file is stored.
    first = trials.groupBy("path", "trial_index").agg(F.min("trial_position").alias("trial_position"))
    again = now.select("path", F.col("identifier").alias("session_id"))
    rows = [_row_digests(neuron_rows(now), "neurons", 1),
            _row_digests(trials.join(first.select("path", "trial_position"), ["path", "trial_position"], "left_semi"), "trials", 1)]
    rows += [_row_digests(stored[name].join(again, "session_id"), name, -1) for name in COMPARED]
    both = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    changed = both.groupBy("path", "session_id", "digest").agg(F.sum("sign").alias("n")).where("n != 0").select("session_id")
    return gone.unionByName(changed).where("session_id is not null").distinct()


def sync_archive(spark: SparkSession, listing: DataFrame, decoded: DataFrame, store: Store) -> DataFrame:
    """Withdraw stale sessions from ``store``, load what is new, and report every session stored before or after.

    Returns ``session_id``, ``action`` (kept, added, replaced or withdrawn),
    ``n_neurons`` and ``n_trials``, as stored afterwards.  A stop between the two
    steps leaves the stale sessions withdrawn; the next run loads them.
    """
    before = store.tables(spark)
    stale = stale_sessions(listing, decoded, before).checkpoint()
    store.remove_sessions(spark, stale)
    run_load(spark, listing, decoded, store)
    after = store.tables(spark)

    def ids(table: DataFrame, flag: str) -> DataFrame:
        return table.select("session_id").distinct().withColumn(flag, F.lit(True))

    def count(name: str) -> DataFrame:
        return after[name].groupBy("session_id").agg(F.count(F.lit(1)).alias(f"n_{name}"))

    action = (F.when(F.col("was").isNull(), "added").when(F.col("stale").isNull(), "kept")
              .when(F.col("now").isNull(), "withdrawn").otherwise("replaced"))
    return (ids(before["sessions"], "was").join(ids(after["sessions"], "now"), "session_id", "full")
            .join(ids(stale, "stale"), "session_id", "left")
            .join(count("neurons"), "session_id", "left").join(count("trials"), "session_id", "left")
            .select("session_id", action.alias("action"), F.coalesce("n_neurons", F.lit(0)).cast("long").alias("n_neurons"),
                    F.coalesce("n_trials", F.lit(0)).cast("long").alias("n_trials")))


def table_columns(spark: SparkSession, store: Store) -> DataFrame:
    """table_name, position, column_name, column_type and n_rows of the stored tables, as their files have them."""
    rows = []
    for name in STORED:
        table = spark.read.option("recursiveFileLookup", "true").parquet(*store.paths(spark, name))
        n = table.count()
        rows += [(name, i, column, kind, n) for i, (column, kind) in enumerate(table.dtypes)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, n_rows long")
