"""Near-duplicate documents by min-max hashing of word shingles.

Each hash function gives two signature values, its minimum and its maximum
over the document's shingles, so half as many evaluations fill the bands.
Documents that share a band are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .components import connected_components
from .filters import in_filter, slot_filter, slots
from .text import BASE, buffer, distinct, lower_table, mix, shingles, slices, space_words, span_hashes, spans

BANDS = 40
HASHES_PER_BAND = 3
BLOCK = 4096
# Text that a task hashes at once.
SLICE_BYTES = 1 << 19
# Bits of the sketch that rules out pairs without their full sets.
SKETCH_BITS = 1024
HUB_GROWTH = 16
# Shingles are ordered by how many fall into their slot; classes of set sizes are about 3 % wide.
SLOTS = 1 << 18
SIZE_CLASSES = 32


def shingle_sets(batch: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer than ``k`` words is one shingle."""
    data, offsets = buffer(batch.column("text"))
    data = lower_table()[data]
    starts, ends, rows = spans(data, offsets, space_words())
    words = span_hashes(data, starts, ends)
    for a, b in zip(rows[:-1], rows[1:]):
        yield distinct(shingles(words[a:b], min(k, b - a)) if b > a else words[:0])


def band_keys(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key per band from the minima and maxima under ``factors`` (odd multipliers)."""
    x = (items >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(factors), np.uint32)
    for i in range(0, len(x), BLOCK):
        y = factors[:, None] * x[None, i:i + BLOCK]
        np.minimum(low, y.min(axis=1), out=low)
        np.maximum(high, y.max(axis=1), out=high)
    pairs = mix((low.astype(np.uint64) << np.uint64(32)) | high).reshape(BANDS, HASHES_PER_BAND)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in pairs.T:
        keys = keys * np.uint64(BASE) + column
    return mix(keys)


def sketch(items: np.ndarray) -> bytes:
    """Bitmap with the bit of every shingle set."""
    bits = np.zeros(SKETCH_BITS, np.uint8)
    bits[items & np.uint64(SKETCH_BITS - 1)] = 1
    return np.packbits(bits).tobytes()


def set_digest(items: np.ndarray) -> bytes:
    """Names a shingle set: texts with equal sets count as one, whatever their ids."""
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _may_link(percent: int):
    """Arrow function: false for pairs of sets whose sketches and sizes rule a link out.

    Every bit that only one sketch has is a shingle that the other set lacks.
    """
    def run(n: pa.Array, sketch: pa.Array, m: pa.Array, other: pa.Array) -> pa.Array:
        n, m = n.to_numpy(), m.to_numpy()
        x, y = (buffer(c)[0].reshape(len(n), SKETCH_BITS // 8).view(np.uint64) for c in (sketch, other))
        common = np.minimum(n - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64),
                            m - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
        return pa.array(common * 100 >= (n + m - common) * percent)
    return F.arrow_udf(run, "boolean")


def _signatures(k: int):
    def run(batches):
        rng = np.random.default_rng(17)
        factors = rng.integers(0, 1 << 31, BANDS * HASHES_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in slices(batches, "text", SLICE_BYTES):
            sizes, digests, bands = [], [], []
            for items in shingle_sets(batch, k):
                sizes.append(len(items))
                digests.append(set_digest(items))
                bands.append(band_keys(items, factors).view(np.int64) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("print"), batch.column("set"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "print", "set", "n_shingles", "digest", "bands"])
    return run


def _sets(k: int):
    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = list(shingle_sets(batch, k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set"), pa.array([sketch(s) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set", "sketch", "items"])
    return run


def _possibly_in(rows: DataFrame, key: str):
    """Arrow function: false for keys (64-bit numbers) that ``rows`` surely lack."""
    bits = slot_filter(rows, F.xxhash64(key))

    def run(hashes: pa.Array) -> pa.Array:
        return pa.array(in_filter(bits, slots(hashes.to_numpy().view(np.uint64))))
    test = F.arrow_udf(run, "boolean")
    return lambda column: test(F.xxhash64(column))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Those of ``pairs`` (a, b, any others) whose full sets share ``percent`` of their union.

    The pairs are written to ``folder`` first: Spark then knows their size, and
    where they are few it moves them to the sets and not the sets to them.
    Sets without a pair stay where they are.
    """
    pairs.write.parquet(folder)
    pairs = pairs.sparkSession.read.parquet(folder)
    hubs = sets.where(_possibly_in(pairs, "a")("set")).join(pairs.select(F.col("a").alias("set")).distinct(), "set", "left_semi")
    others = sets.where(_possibly_in(pairs, "b")("set"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(others.select(F.col("set").alias("b"), F.col("items").alias("y")), "b")
            .join(hubs.select(F.col("set").alias("a"), F.col("items").alias("x")), "a")
            .where(common * 100 >= (F.size("x") + F.size("y") - common) * percent))


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        items = batch.column("items").flatten().to_numpy().view(np.uint64)
        total += np.bincount((items & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """Arrow function: the rarest shingles of a set, of which any set that it links with holds one.

    Sets of n and m shingles are linked when they share t = percent (n + m) /
    (100 + percent), so the first n - t + 1 of one, in an order common to all
    sets, meet the first m - t + 1 of the other.  ``low`` is the least m.
    """
    def run(items: pa.Array, low: pa.Array) -> pa.Array:
        out = []
        for row, least in zip(items, low.to_numpy()):
            x = row.values.to_numpy()
            n = len(x) - -(-percent * (len(x) + int(least)) // (100 + percent)) + 1
            order = np.lexsort((x, counts[x.view(np.uint64) & np.uint64(SLOTS - 1)]))
            out.append(x[order[:max(n, 1)]])
        return pa.array(out, pa.list_(pa.int64()))
    return F.arrow_udf(run, "array<long>")


def _by_rare_shingles(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``live`` with one bucket per rare shingle instead of its band buckets.

    Any two members of a band bucket that are linked meet in a new bucket.
    Near copies whose own changes are too many for a link have mostly rare
    shingles of their own there, and so meet few others.
    """
    live = live.withColumn("size", F.floor(F.log("n") * SIZE_CLASSES))
    sizes = live.groupBy("band", "size").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    low = (sizes.join(sizes.select("band", F.col("least").alias("from"), F.col("most").alias("to")), "band")
           .where(F.col("to") * 100 >= F.col("least") * percent).groupBy("band", "size")
           .agg(F.min(F.greatest("from", F.floor(F.col("least") * percent / 100))).alias("low")))
    members = live.join(low, ["band", "size"]).groupBy("set").agg(
        F.min("n").alias("n"), F.min("component").alias("component"), F.min("low").alias("low"))
    members = members.join(sets.select("set", "items"), "set").checkpoint()
    counts = np.zeros(SLOTS, np.int64)
    # At most SLOTS rows of two numbers, whatever the number of members.
    found = members.select("items").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    rare = members.select(F.explode(_rarest(counts, percent)("items", "low")).alias("band"), "set", "n", "component")
    mixed = rare.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return rare.join(mixed.select("band"), "band")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``k``-word shingles (words
    parted by white space, A-Z lower-cased) share at least ``percent`` of
    their union.  ``component_id`` is the smallest id that links lead to, and
    only that document is ``kept``.  Texts without words, null texts and rows
    without an id are linked with nothing and kept.  Ids may have any type that has an order.  Rows that repeat an id
    share its component.  Extra columns are ignored; no rows give no rows.

    Equal sets count once.  In every band bucket one member, the hub, is
    compared with all members outside its component and then leaves; this
    goes on, with more hubs each time, until a bucket holds one component.  So
    no link between bucket members is missed, yet a bucket of near copies
    costs about one comparison per member and not one per pair.  After the
    first hubs, what is still mixed is parted by its rarest shingles, and sketches
    rule out most pairs of different components before any full set is fetched.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-dedup")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("print"))
    texts.withColumn("set", F.monotonically_increasing_id()) \
        .mapInArrow(_signatures(k), f"doc_id {kind}, print long, set long, n_shingles long, digest binary, bands array<long>") \
        .write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    # Equal sets go by the number of one row that has the smallest id among them.
    full = signed.where("n_shingles > 0 and doc_id is not null")
    full.groupBy("digest").agg(F.min(F.struct("doc_id", "set", "print")).alias("least")) \
        .select("digest", F.col("least.doc_id").alias("first"), "least.set", "least.print").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    buckets = full.join(classes.select("set"), "set", "left_semi").select("set", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    # Most bands have one member, so ids and sizes join only what is left.
    (buckets.join(shared, "band")
     .join(full.select("set", F.col("doc_id").alias("component"), F.col("n_shingles").alias("n")), "set").write.parquet(f"{folder}/buckets"))
    live = spark.read.parquet(f"{folder}/buckets")
    compared = classes.join(live.select("set").distinct(), "set", "left_semi").withColumnRenamed("first", "doc_id")
    # One id may have several texts, and one text several rows.
    texts.where(_possibly_in(live, "component")("doc_id")).dropDuplicates(["doc_id", "print"]) \
        .join(compared.drop("digest"), ["doc_id", "print"]).mapInArrow(_sets(k), "set long, sketch binary, items array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sketches = sets.select("set", "sketch")
    labels, hubs_per_bucket = None, 1
    while True:
        mixed = live.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")) \
            .where("a < b").select("band")
        live = live.join(mixed, "band").checkpoint()
        if live.isEmpty():
            break
        if hubs_per_bucket == HUB_GROWTH:
            live = _by_rare_shingles(live, sets, percent).checkpoint()
        part = F.pmod(F.xxhash64("set"), F.lit(hubs_per_bucket))
        hubs = live.groupBy("band", part.alias("part")).agg(F.min(F.struct("set", "n", "component")).alias("hub")) \
            .select("band", "hub.*")
        met = hubs.join(sketches, "set").select("band", F.struct("set", "n", "component", "sketch").alias("hub"))
        pairs = (live.join(sketches, "set").join(met, "band").where(F.col("component") != F.col("hub.component"))
                 .where(F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent)
                 .where(_may_link(percent)("n", "sketch", "hub.n", "hub.sketch"))
                 .select(F.col("hub.set").alias("a"), F.col("set").alias("b"),
                         F.col("hub.component").alias("ca"), F.col("component").alias("cb")).distinct())
        links = _linked(pairs, sets, percent, f"{folder}/pairs{hubs_per_bucket}").select(
            F.col("ca").alias("a"), F.col("cb").alias("b"))
        merged = connected_components(links).toDF("old", "new")

        def relabel(rows: DataFrame) -> DataFrame:
            return (rows.join(merged, rows.component == merged.old, "left")
                    .withColumn("component", F.coalesce("new", "component")).drop("old", "new"))

        fresh = merged.toDF("doc_id", "component")
        if labels is not None:
            fresh = relabel(labels).unionByName(fresh.join(labels, "doc_id", "left_anti"))
        labels = fresh.checkpoint()
        live = relabel(live.join(hubs.select("band", "set"), ["band", "set"], "left_anti"))
        hubs_per_bucket *= HUB_GROWTH
    member = classes
    if labels is not None:
        member = (classes.join(labels, classes["first"] == labels.doc_id, "left")
                  .select("digest", F.coalesce("component", "first").alias("first")))
    found = signed.join(member, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
