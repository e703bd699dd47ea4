"""Exact deduplication of a new batch of documents against a stored snapshot.

A snapshot never changes, so a static binary-fuse filter per bucket of its
digests answers "surely new" or "perhaps known" from about nine bits a text.
Only texts that are perhaps known meet the snapshot's exact digests.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .text import mix

KEYS_PER_FILTER = 50_000


def fuse_positions(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three cells in consecutive segments and an 8-bit fingerprint for every key."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    start = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    g = mix(h + np.uint64(1))
    mask = np.uint64(segment - 1)
    cells = np.stack([start, (start + np.uint64(segment)) ^ (g & mask),
                      (start + np.uint64(2 * segment)) ^ ((g >> np.uint64(20)) & mask)]).astype(np.int64)
    return cells, (g >> np.uint64(56)).astype(np.uint8)


def build_fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Seed, segment length, number of start segments and cells of a filter that holds ``keys``."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 0
    while True:
        cells, prints = fuse_positions(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(cells.ravel(), minlength=size)
        owner = np.bincount(cells.ravel(), weights=np.tile(np.arange(n), 3), minlength=size).astype(np.int64)
        peeled, single = [], np.flatnonzero(count == 1)
        while len(single):
            who, index = np.unique(owner[single], return_index=True)
            peeled.append((who, single[index]))
            touched = cells[:, who].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owner, touched, np.tile(who, 3))
            touched = np.unique(touched)
            single = touched[count[touched] == 1]
        if sum(len(who) for who, _ in peeled) == n:
            break
        seed += 1
    table = np.zeros(size, np.uint8)
    for who, cell in reversed(peeled):
        table[cell] = prints[who] ^ table[cells[0, who]] ^ table[cells[1, who]] ^ table[cells[2, who]] ^ table[cell]
    return seed, segment, segments, table.tobytes()


def fuse_contains(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """True for every key of the filter, and for about 1 in 256 others."""
    cells, prints = fuse_positions(keys, seed, segment, segments)
    table = np.frombuffer(table, np.uint8)
    return table[cells[0]] ^ table[cells[1]] ^ table[cells[2]] == prints


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().to_numpy(zero_copy_only=False).view(np.uint64)


def snapshot_filters(classes: DataFrame, n_buckets: int) -> DataFrame:
    """One filter row per bucket of the snapshot's digests."""
    def build(key, group):
        seed, segment, segments, table = build_fuse_filter(_keys(group.column("key")))
        return pa.table({"bucket": [key[0].as_py()], "seed": [seed], "segment": [segment], "segments": [segments],
                         "cells": [table]})
    return _bucketed(classes, n_buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment long, segments long, cells binary")


def _bucketed(classes: DataFrame, n_buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return classes.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(n_buckets)).cast("long"))


def screen(batch: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """``batch`` classes with ``known``: false when the snapshot surely lacks the digest."""
    columns = batch.columns

    def test(group, found):
        known = np.zeros(group.num_rows, bool)
        if found.num_rows and group.num_rows:
            f = found.to_pylist()[0]
            known = fuse_contains(_keys(group.column("key")), f["seed"], f["segment"], f["segments"], f["cells"])
        return group.select(columns).append_column("known", pa.array(known))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema) + ", known boolean"
    return _bucketed(batch, n_buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(test, schema)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 (hex) of every text with each run of ASCII white space as one space."""
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return docs.select("doc_id", F.sha2(plain.cast("binary"), 256).alias("digest"))


def dedup_batch(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Copies among the documents of ``snapshot`` and a new ``batch`` (doc_id, text each).

    Texts are equal when they are after each run of ASCII white space becomes
    one space; null counts as empty.  Returns, for every row of both,
    ``doc_id``, ``keep_id`` (smallest id with that text), ``group_size``,
    ``kept`` and ``digest``.  Digests are compared in full, all 256 bits.
    Rows without an id go when a copy has one.  Either side may be empty.
    """
    spark = batch.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    text_digests(batch).withColumn("stored", F.lit(False)).unionByName(
        text_digests(snapshot).withColumn("stored", F.lit(True))).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    # Copies within either side are grouped first, so no text meets the other side twice.
    per_side = rows.groupBy("stored", "digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    sides = {r["stored"]: r["n"] for r in rows.groupBy("stored").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_buckets = max(1, math.ceil(max([0, *sides.values()]) / KEYS_PER_FILTER))
    old, new = per_side.where("stored").drop("stored"), per_side.where("not stored").drop("stored")
    tested = screen(new, snapshot_filters(old, n_buckets), n_buckets).checkpoint()
    merged = (old.unionByName(tested.where("known").drop("known")).groupBy("digest")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .unionByName(tested.where("not known").drop("known")))
    return (rows.drop("stored").join(merged, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
