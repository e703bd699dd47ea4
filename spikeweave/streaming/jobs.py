"""Structured Streaming jobs: the continuous load and two always-current summaries.

All three read file sources with declared schemas and keep their progress
in a checkpoint folder, so a stopped query restarts where it left off.

The summaries keep their running state in Spark's state store (grouped
aggregation in update mode) and write each micro-batch's changed groups to
a change log partitioned by batch id.  A batch re-run after a failure
overwrites its own partition, so the log is exactly-once; the current
state is the latest change per group.  Counting distinct values is not a
streaming aggregate in Spark, so each summary groups by its key plus the
value to count and finishes with a small batch aggregate over the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spikeweave.plans.ingest import run_load
from spikeweave.schemas import ASSET_LISTING, NEURONS, RAW_SESSION
from spikeweave.sources.archive import RECORDING_SUFFIX
from spikeweave.sources.store import Store, exists, is_folder


FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of a Parquet table with a declared schema: a folder of part files, or a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A file stream watches a folder, so a single file is picked out of its own by name.
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk) unless a provider is already configured.

    The neuron-id de-duplication state grows with every neuron ever seen,
    which would not fit an executor's heap at full scale.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def change_log_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the batch's changed groups into partition batch_id=<id>."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_state(groups: DataFrame, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest change per key from the change log of ``groups`` (keys compare null-safely as groups).

    A stream without rows has written no log and gives an empty state.
    """
    spark = groups.sparkSession
    schema = StructType([*groups.schema.fields, StructField("batch_id", LongType())])
    log = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def region_firing_stream(spark: SparkSession, source: str, work: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-region neuron count and firing-rate statistics kept current over a neuron stream.

    Neuron rows delivered twice (same neuron_id) count once.  Returns the
    summary after the stream is drained.
    """
    use_disk_state_store(spark)
    rows = file_stream(spark, source, NEURONS, files_per_batch)
    groups = (rows.dropDuplicates(["neuron_id"])
              .groupBy("brain_region", "session_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count("mean_firing_rate").alias("n_rated"),
                   F.sum("mean_firing_rate").alias("s"), F.min("mean_firing_rate").alias("lo"),
                   F.max("mean_firing_rate").alias("hi")))
    log = f"{work}/changes"
    _drain(groups.writeStream.outputMode("update").foreachBatch(change_log_sink(log)), f"{work}/checkpoint")
    state = latest_state(groups, log, ["brain_region", "session_id"], ["n", "n_rated", "s", "lo", "hi"])
    return state.groupBy("brain_region").agg(
        F.sum("n").cast("long").alias("n_neurons"),
        F.count("session_id").alias("n_sessions"),
        (F.sum("s") / F.sum("n_rated")).alias("avg_firing_rate"),
        F.min("lo").alias("min_firing_rate"),
        F.max("hi").alias("max_firing_rate"))


def asset_watch_stream(spark: SparkSession, source: str, work: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each recording file's first and last sighting, listing count and distinct asset ids.

    No watermark is used: a late row with an older time still lowers first_seen.
    """
    use_disk_state_store(spark)
    rows = file_stream(spark, source, ASSET_LISTING, files_per_batch)
    groups = (rows.where(F.col("path").endswith(RECORDING_SUFFIX))
              .groupBy("path", "asset_id")
              .agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi"),
                   F.count(F.lit(1)).alias("n")))
    log = f"{work}/changes"
    _drain(groups.writeStream.outputMode("update").foreachBatch(change_log_sink(log)), f"{work}/checkpoint")
    state = latest_state(groups, log, ["path", "asset_id"], ["lo", "hi", "n"])
    return state.groupBy("path").agg(
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
        F.sum("n").cast("long").alias("n_listings"), F.count("asset_id").alias("n_asset_ids"))


def ingest_stream(spark: SparkSession, listing: DataFrame, source: str, store: Store, work: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load decoded session documents that arrive as a stream; returns the stored neurons.

    Micro-batches land in a staging table, each in a folder of its own that a
    repeated micro-batch overwrites.  Once the stream is drained, one load runs
    over all that has arrived, so which file wins a session does not depend on
    the order of arrival.  Files delivered twice, or loaded before, add nothing.
    """
    docs = file_stream(spark, source, RAW_SESSION, files_per_batch)
    staging = f"{work}/staging"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging}/arrival-{batch_id}")

    _drain(docs.writeStream.foreachBatch(land), f"{work}/checkpoint")
    if exists(spark, staging):
        arrived = spark.read.schema(RAW_SESSION).option("recursiveFileLookup", "true").parquet(staging)
        # One delivery per path, chosen by where it landed: documents stay where they are.
        place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        first = arrived.select("path", place.alias("place")).groupBy("path").agg(F.min("place").alias("place"))
        documents = arrived.withColumn("place", place).join(first.select("place"), "place", "left_semi").drop("place")
        run_load(spark, listing, documents, store)
    return store.read(spark, "neurons").select(
        "session_id", "unit_index", "neuron_id", "brain_region", "n_spikes", "mean_firing_rate")


STREAMING_REGION_FIRING_SQL = """
SELECT brain_region, count(*) AS n_neurons, count(DISTINCT session_id) AS n_sessions,
       avg(mean_firing_rate) AS avg_firing_rate, min(mean_firing_rate) AS min_firing_rate,
       max(mean_firing_rate) AS max_firing_rate
FROM (SELECT DISTINCT ON (neuron_id) * FROM loaded_neurons) GROUP BY brain_region
"""

STREAMING_ASSET_WATCH_SQL = """
SELECT path, min(modified_at) AS first_seen, max(modified_at) AS last_seen, count(*) AS n_listings,
       count(DISTINCT asset_id) AS n_asset_ids
FROM asset_listing WHERE suffix(path, '.nwb') GROUP BY path
"""
