"""The four stored tables: subjects, sessions, neurons, trials.

A stored table is a set of Parquet locations read together with a declared
schema: the table of an earlier load (read-only, possibly elsewhere) plus
one append folder per table under the store's own root.  Appending never
rewrites existing files, so a load never copies what is already stored.

Removing rows makes a new version of the store.  Its manifest lists the files
that all four tables keep; rewritten rows, and later appends, go to folders of
that version.  Readers use the newest version with a complete manifest, so all
tables change at once, and a stop before that leaves the version before it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.schemas import LOAD_STATE, MANIFEST, NATURAL_KEYS, STORED


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder (a table of part files) and not a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath)) if fs.exists(hpath) else []


def file_location(name: str) -> str:
    """A data file's location as readers take it; Spark names local files with one slash or three, and escapes blanks."""
    return re.sub("^file:/+", "/", unquote(name))


@dataclass(frozen=True)
class Store:
    """Locations of the four stored tables.

    ``base`` maps a table name to read-only Parquet locations; ``root`` is
    the folder this store appends to (``None`` for a read-only store).
    """

    base: dict[str, tuple[str, ...]] = field(default_factory=dict)
    root: str | None = None

    @classmethod
    def of_folder(cls, folder: str, prefix: str = "loaded_", root: str | None = None) -> "Store":
        """A store whose earlier tables are ``{folder}/{prefix}{name}.parquet``."""
        folder = folder.rstrip("/")
        base = {name: (f"{folder}/{prefix}{name}.parquet",) for name in STORED}
        return cls(base=base, root=root)

    def version(self, spark: SparkSession) -> str | None:
        """Name of the newest version with a complete manifest; none before the first removal."""
        if self.root is None:
            return None
        names = folder_names(spark, f"{self.root.rstrip('/')}/manifests")
        return next((v for v in reversed(names) if exists(spark, f"{self._manifest(v)}/_SUCCESS")), None)

    def _manifest(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/manifests/{version}"

    def appended_path(self, name: str, version: str | None) -> str:
        if self.root is None:
            raise ValueError("this store is read-only")
        root = self.root.rstrip("/")
        return f"{root}/{name}" if version is None else f"{root}/versions/{version}/{name}"

    def paths(self, spark: SparkSession, name: str) -> list[str]:
        """Existing locations of a table: the files of earlier loads or versions, and the append folder, if any."""
        version = self.version(spark)
        if version is None:
            paths = list(self.base.get(name, ()))
        else:
            kept = spark.read.schema(MANIFEST).parquet(self._manifest(version)).where(F.col("table_name") == name)
            paths = [r["location"] for r in kept.select("location").collect()]
        if self.root is not None and exists(spark, self.appended_path(name, version)):
            paths.append(self.appended_path(name, version))
        return paths

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The whole table, earlier load and appends, with its declared schema.

        The file listing is taken now, so a DataFrame read before an append
        keeps describing the table as it was.
        """
        paths = self.paths(spark, name)
        if not paths:
            return spark.createDataFrame([], STORED[name])
        return (spark.read.schema(STORED[name]).option("recursiveFileLookup", "true")
                .parquet(*paths))

    def _new_version(self, spark: SparkSession) -> str:
        """A name behind that of the present version, not used by any stopped attempt."""
        number = int((self.version(spark) or "0").split("-")[0]) + 1
        return f"{number:010d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, spark: SparkSession, version: str, kept: dict[str, list[str]]) -> None:
        """Make ``version`` the present one; its manifest counts once Spark marks it complete."""
        rows = [(name, location) for name, locations in kept.items() for location in locations]
        spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(self._manifest(version))

    def reset(self, spark: SparkSession) -> None:
        """Make all four tables empty, with their declared columns, whatever they held.

        Earlier files stay where they are, but no table lists them any more.
        """
        version = self._new_version(spark)
        for name, schema in STORED.items():
            spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{self.appended_path(name, version)}/empty")
        self._publish(spark, version, {})

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Replace all rows of one table; the other tables keep their files."""
        spark = rows.sparkSession
        version = self._new_version(spark)
        kept = {other: [file_location(x) for x in self.read(spark, other).inputFiles()] for other in STORED if other != name}
        rows.select(*STORED[name].names).write.parquet(f"{self.appended_path(name, version)}/rewritten")
        self._publish(spark, version, kept)

    def remove_sessions(self, spark: SparkSession, sessions: DataFrame) -> None:
        """Remove the given sessions with their neurons and trials, from all tables at once; subjects stay.

        Only files that hold a row of these sessions are written anew.
        """
        ids = sessions.select("session_id").where(F.col("session_id").isNotNull()).distinct()
        version, kept, changed = self._new_version(spark), {}, False
        for name in STORED:
            table = self.read(spark, name)
            kept[name] = {file_location(x) for x in table.inputFiles()}
            if name == "subjects":
                continue
            # One name per file that a removed row lies in.
            hit = {file_location(r["file"]) for r in table.select("session_id", F.col("_metadata.file_path").alias("file"))
                   .join(ids, "session_id", "left_semi").select("file").distinct().collect()}
            if hit:
                rest = spark.read.schema(STORED[name]).parquet(*sorted(hit))
                rest.join(ids, "session_id", "left_anti").select(*STORED[name].names).write.parquet(
                    f"{self.appended_path(name, version)}/kept")
                kept[name] -= hit
                changed = True
        if changed:
            self._publish(spark, version, {name: sorted(files) for name, files in kept.items()})

    def append(self, name: str, rows: DataFrame, checked: bool = False) -> None:
        """Append rows whose natural key is not stored yet, as one new batch folder.

        Keys compare null-safely, so re-running the same append after a stop
        adds nothing twice.  ``checked=True`` skips that test for rows already
        filtered against the stored keys (as the load does when it plans a
        batch).  One write per table per batch.
        """
        spark = rows.sparkSession
        new_rows = rows
        if not checked:
            keys = NATURAL_KEYS[name]
            stored_keys = self.read(spark, name).select(*keys).distinct()
            cond = [rows[k].eqNullSafe(stored_keys[k]) for k in keys]
            new_rows = rows.join(stored_keys, on=cond, how="left_anti")
        new_rows.select(*STORED[name].names).write.mode("append").parquet(
            f"{self.appended_path(name, self.version(spark))}/batch-{uuid.uuid4().hex}")

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: self.read(spark, name) for name in STORED}

    def open_batch(self, spark: SparkSession) -> str | None:
        """Id of the batch that was started but not finished, if any."""
        if self.root is None or not exists(spark, self.state_path()):
            return None
        state = spark.read.schema(LOAD_STATE).parquet(self.state_path())
        finished = state.where(F.col("status") == "finished").select("batch_id")
        started = state.where(F.col("status") == "started").join(finished, on="batch_id", how="left_anti")
        row = started.orderBy(F.desc("recorded_at")).first()
        return row and row["batch_id"]

    def record_plan(self, batch_id: str, plan: dict[str, DataFrame]) -> None:
        """Keep the decisions and ids of a batch, one small table each, before its first write."""
        for name, rows in plan.items():
            rows.write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/load_plans/{batch_id}/{name}")

    def read_plan(self, spark: SparkSession, batch_id: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/load_plans/{batch_id}/{name}")

    def record_batch(self, spark: SparkSession, batch_id: str, status: str) -> None:
        """Note that a batch has started (its plan is complete) or finished (all its rows are stored)."""
        (spark.createDataFrame([(batch_id, status)], "batch_id string, status string")
         .withColumn("recorded_at", F.current_timestamp())
         .select(*LOAD_STATE.names).coalesce(1)
         .write.mode("append").parquet(self.state_path()))

    def state_path(self) -> str:
        return f"{self.root.rstrip('/')}/load_state"
