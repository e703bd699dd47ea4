"""The archive listing and the decoded session documents.

Discovery and the skip of recorded files both run on the listing alone, so
no file is opened before it is known to be pending.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.schemas import ASSET_LISTING, RAW_SESSION

RECORDING_SUFFIX = ".nwb"


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """The archive listing (path, asset_id, size_bytes, modified_at)."""
    return spark.read.schema(ASSET_LISTING).parquet(path)


def read_decoded(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Decoded session documents, one row per recording file, Parquet or JSON."""
    return spark.read.schema(RAW_SESSION).format(fmt).load(path)


def discover_assets(listing: DataFrame) -> DataFrame:
    """Distinct listed paths ending in '.nwb' (case-sensitive, whole path)."""
    return (listing.select("path")
            .where(F.col("path").endswith(RECORDING_SUFFIX))
            .distinct())


def pending_assets(discovered: DataFrame, sessions: DataFrame) -> DataFrame:
    """Discovered paths not yet recorded as a stored session's file."""
    recorded = (sessions.select(F.col("nwb_asset_path").alias("path"))
                .where(F.col("path").isNotNull()))
    return discovered.join(recorded, on="path", how="left_anti")


def scan_sessions(decoded: DataFrame, pending: DataFrame) -> DataFrame:
    """The decoded documents of pending files; the semi-join keeps nested columns lazy."""
    return decoded.join(pending.select("path"), on="path", how="left_semi")


def decode_files(spark: SparkSession, pending: DataFrame, root: str,
                 decoder: Callable[[str, bytes], dict]) -> DataFrame:
    """Decode raw recording files with a caller's per-file decoder.

    ``pending`` holds archive paths relative to ``root``; each task reads its
    files' bytes and calls ``decoder(path, content)``, which returns one dict
    shaped like RAW_SESSION.  Files are read and decoded in parallel, never
    on the driver.
    """
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    prefix = base + "/"
    rel = F.expr(f"substring(path, locate('{prefix}', path) + {len(prefix)})")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{RECORDING_SUFFIX}").load(root)
             .withColumn("rel", rel)
             .join(pending.select(F.col("path").alias("rel")), on="rel", how="left_semi")
             .select(F.col("rel").alias("path"), "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [decoder(p, bytes(c)) for p, c in zip(batch["path"], batch["content"])]
            yield pd.DataFrame(rows, columns=RAW_SESSION.names)

    return files.mapInPandas(decode, RAW_SESSION)


ASSET_DISCOVERY_SQL = """
SELECT DISTINCT path FROM asset_listing WHERE path IS NOT NULL AND suffix(path, '.nwb')
"""

PENDING_ASSETS_SQL = """
SELECT DISTINCT path FROM asset_listing
WHERE path IS NOT NULL AND suffix(path, '.nwb')
  AND path NOT IN (SELECT nwb_asset_path FROM loaded_sessions WHERE nwb_asset_path IS NOT NULL)
"""

SESSION_SCAN_SQL = """
SELECT n.path, n.identifier, n.session_start_time, n.institution, n.subject.subject_id AS subject_id,
       coalesce(len(n.units), 0)::INTEGER AS n_units, coalesce(len(n.trials), 0)::INTEGER AS n_trials
FROM nwb_sessions n
WHERE n.path IN (SELECT path FROM asset_listing WHERE suffix(path, '.nwb'))
  AND n.path NOT IN (SELECT nwb_asset_path FROM loaded_sessions WHERE nwb_asset_path IS NOT NULL)
"""
