"""Surrogate neuron and trial ids that continue from the stored maxima.

Ids follow path order, then position in the file.  The running offset per
file is a distributed prefix sum: files are range-partitioned by path, each
range is summed, the (few) range totals are summed in order, and each file
adds the running sum inside its range.  No step holds all files in one task,
and ``monotonically_increasing_id`` (which depends on partitioning) is not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_offsets(df: DataFrame, order_col: str, size_cols: list[str], n_ranges: int | None = None) -> DataFrame:
    """Add ``<size>_offset`` for each size column: its sum over rows with a lower ``order_col``.

    ``order_col`` must be unique.  The range assignment is checkpointed so a
    recomputed task sees the same ranges.
    """
    spark = df.sparkSession
    n_ranges = n_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n_ranges, order_col)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in size_cols])
    # At most n_ranges rows: one per range, so ordering them in one task is bounded.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_b_{c}")
                                      for c in size_cols])
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(bases), on="_range")
    for c in size_cols:
        out = out.withColumn(f"{c}_offset",
                             (F.col(f"_b_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).cast("long"))
    return out.drop("_range", *[f"_b_{c}" for c in size_cols])


def stored_max(table: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar aggregate)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def file_offsets(unit_keys: DataFrame, kept_trial_keys: DataFrame) -> DataFrame:
    """Per accepted file: unit and kept-trial counts and their running offsets in path order.

    ``unit_keys`` has path and unit_index; ``kept_trial_keys`` has path and
    trial_position.  One narrow row per file, one distributed prefix sum.
    """
    units = unit_keys.groupBy("path").agg(F.count(F.lit(1)).alias("n_units"))
    trials = kept_trial_keys.groupBy("path").agg(F.count(F.lit(1)).alias("n_kept"))
    per_file = (units.join(trials, on="path", how="full")
                .select("path", F.coalesce("n_units", F.lit(0)).alias("n_units"),
                        F.coalesce("n_kept", F.lit(0)).alias("n_kept")))
    return prefix_offsets(per_file, "path", ["n_units", "n_kept"])


def neuron_ids(unit_keys: DataFrame, offsets: DataFrame, max_id: int) -> DataFrame:
    """path, unit_index, neuron_id for every unit: max + file offset + position + 1."""
    return (unit_keys.select("path", "unit_index").join(offsets.select("path", "n_units_offset"), on="path")
            .select("path", "unit_index",
                    (F.lit(max_id) + F.col("n_units_offset") + F.col("unit_index") + 1)
                    .cast("long").alias("neuron_id")))


def new_trials(trials: DataFrame, stored: DataFrame) -> DataFrame:
    """Trials of accepted files that will be appended.

    A trial is kept if its (session_id, trial_index) is not stored and no
    trial earlier in (path, position) order holds it.  ``min`` of a struct is
    a partial aggregate, so many copies of a key combine before the shuffle.
    """
    keys = ["session_id", "trial_index"]
    stored_keys = stored.select(*keys).distinct()
    cond = [trials[k].eqNullSafe(stored_keys[k]) for k in keys]
    fresh = trials.join(stored_keys, on=cond, how="left_anti")
    first = (fresh.groupBy(*keys)
             .agg(F.min(F.struct("path", "trial_position")).alias("first")))
    winners = first.select(F.col("first.path").alias("path"),
                           F.col("first.trial_position").alias("trial_position"))
    return fresh.join(winners, on=["path", "trial_position"], how="left_semi")


def trial_ids(kept_keys: DataFrame, offsets: DataFrame, max_id: int) -> DataFrame:
    """path, trial_position, trial_id for kept trials: max + file offset + rank inside the file."""
    in_file = F.row_number().over(Window.partitionBy("path").orderBy("trial_position"))
    return (kept_keys.select("path", "trial_position").join(offsets.select("path", "n_kept_offset"), on="path")
            .select("path", "trial_position",
                    (F.lit(max_id) + F.col("n_kept_offset") + in_file).cast("long").alias("trial_id")))


def surrogate_ids(unit_keys: DataFrame, kept_trial_keys: DataFrame, max_neuron: int, max_trial: int) -> DataFrame:
    """kind, path, position, id for every numbered unit and trial of a batch."""
    offsets = file_offsets(unit_keys, kept_trial_keys)
    n = neuron_ids(unit_keys, offsets, max_neuron).select(
        F.lit("neuron").alias("kind"), "path", F.col("unit_index").alias("position"),
        F.col("neuron_id").alias("id"))
    t = trial_ids(kept_trial_keys, offsets, max_trial).select(
        F.lit("trial").alias("kind"), "path", F.col("trial_position").alias("position"),
        F.col("trial_id").alias("id"))
    return n.unionByName(t)
