"""Benchmark decontamination by winnowed word fingerprints.

In every window of ``SPAN`` words the smallest hash of ``GRAM`` consecutive
words is kept as a fingerprint.  Equal windows keep the same one, so any
passage of ``SPAN`` words or more that a document shares with a benchmark item
has a common fingerprint, though only about two words in seven carry one.
Hits are then extended word by word on both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import buffer, letter_words, lower_table, mix, shingles, slices, span_hashes, spans

SPAN = 10
GRAM = 5
SIDE = SPAN - GRAM
# Text that a task cuts into words at once.
SLICE_BYTES = 1 << 19
# Bits of the screen that documents' fingerprints pass before they are shuffled (4 MB).
SCREEN_BITS = 25
SALTS = 16
HITS = "row_id string, n_words long, size int, hash long, at int, words array<long>"


def winnow(words: np.ndarray, row_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of every full window that lies in one row."""
    n = len(words) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = shingles(words, GRAM)
    best, at = grams[:n].copy(), np.arange(n)
    for j in range(1, SIDE + 1):
        lower = grams[j:j + n] <= best
        best[lower] = grams[j:j + n][lower]
        at[lower] = np.flatnonzero(lower) + j
    at = np.unique(at[row_of[:n] == row_of[SPAN - 1:]])
    return at, grams[at]


def _fingerprints(id_column: str, short_sizes: list[int], screen=None):
    """Arrow function giving one row per text, and one per fingerprint that passes ``screen``.

    Without a screen the texts are benchmark items: one of fewer than
    ``SPAN`` words is a single window, hashed whole.
    """
    def run(batches):
        bits = None if screen is None else screen.value
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = buffer(batch.column("text"))
            data = lower_table()[data]
            starts, ends, rows = spans(data, offsets, letter_words())
            words, lengths = span_hashes(data, starts, ends), np.diff(rows)
            row_of = np.repeat(np.arange(len(lengths)), lengths)
            ids, found = batch.column(id_column), []
            at, hashes = winnow(words, row_of)
            if bits is not None:
                keep = _passes(bits, hashes)
                at, hashes = at[keep], hashes[keep]
            near = at[:, None] + np.arange(-SIDE, SPAN)
            inside = (near >= rows[row_of[at]][:, None]) & (near < rows[row_of[at] + 1][:, None])
            context = np.where(inside, words[np.clip(near, 0, max(len(words) - 1, 0))],
                               np.uint64(bits is None)) if len(at) else np.zeros((0, SPAN + SIDE), np.uint64)
            found.append((SPAN, at, hashes, context))
            for size in short_sizes:
                hashes = mix(shingles(words, size) + np.uint64(size))
                n = len(hashes)
                whole = row_of[:n] == row_of[size - 1:] if n else np.zeros(0, bool)
                if bits is None and n:
                    whole &= lengths[row_of[:n]] == size
                at = np.flatnonzero(whole)
                if bits is not None:
                    at = at[_passes(bits, hashes[at])]
                context = np.zeros((len(at), SPAN + SIDE), np.uint64)
                if len(at):
                    context[:, :size] = words[at[:, None] + np.arange(size)]
                found.append((size, at, hashes[at], context))
            if bits is not None:
                n = len(lengths)
                spread = mix(np.arange(n, dtype=np.uint64) + np.uint64(len(data)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths, pa.int64()), pa.array(np.zeros(n, np.int32)),
                     pa.array(spread.view(np.int64)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))],
                    names=["row_id", "n_words", "size", "hash", "at", "words"])
            for size, at, hashes, context in found:
                n, width = len(at), SPAN + SIDE
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)),
                                                 pa.array(context.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row_of[at])), pa.nulls(n, pa.int64()), pa.array(np.full(n, size, np.int32)),
                     pa.array(hashes.view(np.int64)), pa.array((at - rows[row_of[at]]).astype(np.int32)), lists],
                    names=["row_id", "n_words", "size", "hash", "at", "words"])
    return run


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - SCREEN_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _screen(prints: DataFrame):
    """Bitmap of the fingerprints' leading bits, at most ``2 ** SCREEN_BITS`` bits however many there are."""
    bit = F.shiftrightunsigned("hash", 64 - SCREEN_BITS) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(1 << (SCREEN_BITS - 3), np.uint8)
    for part in parts:
        piece = np.frombuffer(part["bits"], np.uint8)
        bits[(part["part"] - 1) * len(piece):part["part"] * len(piece)] = piece
    return prints.sparkSession.sparkContext.broadcast(bits)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlap of every document of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased.  A window is ``SPAN`` consecutive words of an item, or the
    whole item if it has fewer; document words inside any occurrence of a
    window are hit.  Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``,
    the ids (as text, sorted) of items with windows that occur.  Null and
    empty texts have no words.  Items without an id hit words but are not
    listed.  Documents that repeat an id are reported once, with the longest
    text's count of words and all hits.  An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    prints = items.mapInArrow(_fingerprints("item_id", list(range(1, SPAN))), HITS).select(
        "size", "hash", F.col("row_id").alias("item_id"), F.col("words").alias("item_words"),
        F.explode(F.array(*[F.lit(i) for i in range(SALTS)])).alias("salt"))
    short = sorted(r["size"] for r in prints.where(F.col("size") < SPAN).select("size").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_fingerprints("doc_id", short, _screen(prints)), HITS)
    # A passage that very many documents share is dealt over several tasks by the salt.
    salted = found.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS)).cast("int"))
    same = F.zip_with("words", "item_words", lambda x, y: x == y)
    run = lambda flags: F.coalesce(F.nullif(F.array_position(flags, False), F.lit(0)) - 1, F.lit(SIDE)).cast("int")
    joined = (salted.join(prints, ["size", "hash", "salt"], "left").withColumn("same", same)
              .withColumn("left", run(F.reverse(F.slice("same", 1, SIDE))))
              .withColumn("right", run(F.slice("same", SPAN + 1, SIDE))))
    core = F.forall(F.slice("same", SIDE + 1, GRAM), lambda x: x)
    span = F.when((F.col("size") == SPAN) & core & (F.col("left") + F.col("right") >= SIDE),
                  F.struct((F.col("at") - F.col("left")).alias("a"), (F.col("at") + GRAM + F.col("right")).alias("b"))) \
        .when((F.col("size") < SPAN) & F.forall("same", lambda x: x),
              F.struct(F.col("at").alias("a"), (F.col("at") + F.col("size")).alias("b")))
    merged = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, v: F.struct(F.greatest(s["end"], v["b"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), v["b"] - F.greatest(s["end"], v["a"]))).alias("n")))
    return (joined.select("row_id", "n_words", span.alias("span"), "item_id")
            .groupBy("row_id").agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                                   F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id"))).alias("items"))
            .select(F.col("row_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words",
                    merged["n"].alias("n_hit"), F.array_sort("items").alias("items")))
