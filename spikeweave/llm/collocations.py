"""Phrases whose words keep company more than chance would have it, counted in a HAT-trie.

The trie's inner nodes are words so common that one container could not hold
what follows them; below the first other word, a hash container counts the
word sequences.  All tasks share these inner nodes, so each can spill whole
subtrees as sorted runs, and the runs of a subtree are merged in one place.  No
subtree but those of single sequences holds more than a fixed share of the corpus.
Pairs are counted first; longer sequences stop where a pair is too rare for them.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .filters import in_filter, slot_filter, slots
from .text import BASE, buffer, lower_table, mix, slices, span_hashes, spans

# Bytes that end a piece of text: . , ; : ! ? and line breaks.  Phrases don't cross them.
PIECE_ENDS = (10, 11, 12, 13, 33, 44, 46, 58, 59, 63)
INNER_SHARE = 1024
PART_BYTES = 4 << 20
# What a task holds at once: text of a slice with five words for each word, and counted sequences.
SLICE_BYTES = 1 << 20
HELD_SEQUENCES = 200_000


def text_words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids of all words, their first and last bytes, the number of the piece they lie in, the row, and the bytes."""
    data, offsets = buffer(batch.column("text"))
    data = lower_table()[data]
    ends_piece = np.zeros(256, bool)
    ends_piece[list(PIECE_ENDS)] = True
    inside = ~ends_piece
    inside[[9, 32]] = False
    starts, ends, rows = spans(data, offsets, inside)
    row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
    langs = batch.column("lang_hash").to_numpy().view(np.uint64)
    ids = mix(span_hashes(data, starts, ends) + langs[row] * np.uint64(BASE))
    # 0 marks the end of a shorter sequence.
    ids[ids == 0] = 1
    piece = np.cumsum(ends_piece[data])[starts] + row if len(starts) else starts
    return ids, starts, ends, piece, row, data


def _count_words(batches):
    for batch in slices(batches, "text", SLICE_BYTES):
        ids, starts, ends, _, row, data = text_words(batch)
        found, first, counts = np.unique(ids, return_index=True, return_counts=True)
        words = pa.array([data[a:b].tobytes() for a, b in zip(starts[first], ends[first])], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(row[first])), words,
                                          pa.array(counts)], ["id", "lang", "word", "n"])


def sequences(ids: np.ndarray, linked: np.ndarray, longest: int) -> np.ndarray:
    """For every word the ``longest`` words from it on, 0 behind the first that isn't ``linked`` to the next."""
    out = np.zeros((len(ids), longest), np.uint64)
    goes_on = np.ones(len(ids), bool)
    for k in range(min(longest, len(ids))):
        n = len(ids) - k
        goes_on = goes_on[:n] & linked[k - 1:-1] if k else goes_on
        out[:n, k] = np.where(goes_on, ids[k:], 0)
    return out


def leading(rows: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Number of inner nodes that each sequence passes before its first other word."""
    is_inner = inner[np.minimum(np.searchsorted(inner, rows), len(inner) - 1)] == rows if len(inner) else np.zeros(rows.shape, bool)
    return np.logical_and.accumulate(is_inner, axis=1).sum(axis=1)


class PhraseTrie:
    """Counts of word sequences, in one hash container per subtree that is merged on its own."""

    def __init__(self, inner: np.ndarray, parts: int, shortest: int, longest: int):
        self.inner, self.parts, self.shortest, self.longest = inner, parts, shortest, longest
        self.containers: dict[int, Counter] = {}
        self.held = 0

    def add(self, rows: np.ndarray) -> None:
        """Count sequences of at least ``shortest`` words (rows padded with 0)."""
        lengths, passed = (rows > 0).sum(axis=1), leading(rows, self.inner)
        # Phrases of inner words only are counted in their own nodes, not with what follows them.
        for k in range(self.shortest, self.longest + 1):
            own = rows[np.minimum(lengths, passed) >= k]
            own[:, k:] = 0
            self._route(own, np.full(len(own), k))
        below = (lengths >= self.shortest) & (passed < lengths)
        self._route(rows[below], passed[below] + 1)

    def _route(self, rows: np.ndarray, depth: np.ndarray) -> None:
        """Send each sequence to the container that its first ``depth`` words name."""
        name = np.zeros(len(rows), np.uint64)
        for k in range(self.longest):
            name = np.where(k < depth, mix(name * np.uint64(BASE) + rows[:, k]), name)
        part = (name % np.uint64(self.parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        keys = rows[order].view(f"V{8 * self.longest}").ravel().tolist()
        used, edges = np.unique(part[order], return_index=True)
        for p, a, b in zip(used.tolist(), edges.tolist(), [*edges[1:].tolist(), len(keys)]):
            container = self.containers.setdefault(p, Counter())
            before = len(container)
            container.update(keys[a:b])
            self.held += len(container) - before

    def spill(self, keep: int = 0):
        """Sorted runs of the largest subtrees, until at most ``keep`` sequences are held."""
        for part in sorted(self.containers, key=lambda p: -len(self.containers[p])):
            if self.held <= keep:
                return
            container = self.containers.pop(part)
            self.held -= len(container)
            rows = np.frombuffer(b"".join(container), np.uint64).reshape(-1, self.longest)
            order = np.lexsort(rows.T[::-1])
            counts = np.fromiter(container.values(), np.int64, len(container))
            # Column by column: sorted first words repeat, and so compress.
            yield {"part": part, "words": rows[order].T.tobytes(), "counts": counts[order].tobytes()}


RUN = pa.schema([("part", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first >> np.uint64(24) ^ second


def _count_sequences(words: np.ndarray, pairs: np.ndarray | None, inner: np.ndarray, parts: int, shortest: int, longest: int):
    """Runs of the sequences whose words, and pairs of words if given, are in the filters."""
    def run(batches):
        trie = PhraseTrie(inner, parts, shortest, longest)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, _, _, piece, _, _ = text_words(batch)
            common, linked = in_filter(words, slots(ids)), np.zeros(len(ids), bool)
            linked[:-1] = common[:-1] & common[1:] & (piece[:-1] == piece[1:])
            if pairs is not None:
                linked[:-1] &= in_filter(pairs, slots(pair_key(ids[:-1], ids[1:])))
            rows = sequences(ids, linked, longest)
            trie.add(rows[rows[:, shortest - 1] > 0])
            if trie.held > HELD_SEQUENCES:
                yield from pa.Table.from_pylist(list(trie.spill(HELD_SEQUENCES // 2)), RUN).to_batches()
        yield from pa.Table.from_pylist(list(trie.spill()), RUN).to_batches()
    return run


def merge_runs(rows: np.ndarray, counts: np.ndarray, inner: np.ndarray, shortest: int, min_count: int):
    """Phrases of a subtree that occur ``min_count`` times or more: (their words, counts) per length from ``shortest``."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    lengths, passed = (rows > 0).sum(axis=1), leading(rows, inner)
    fresh = np.zeros(len(rows), bool)
    fresh[:1] = True
    for k in range(1, rows.shape[1] + 1):
        fresh[1:] |= rows[1:, k - 1] != rows[:-1, k - 1]
        here = (lengths >= k) & ((passed < k) | (lengths == k))
        first = np.flatnonzero(fresh)
        total = np.add.reduceat(np.where(here, counts, 0), first)
        if k >= shortest:
            often = total >= min_count
            yield rows[first[often], :k], total[often]


def _merge(inner: np.ndarray, shortest: int, longest: int, min_count: int):
    def run(table):
        rows = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64).reshape(longest, -1).T for x in table.column("words")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts")])
        words, totals = [], []
        for phrases, n in merge_runs(rows, counts, inner, shortest, min_count):
            words += phrases.view(np.int64).tolist()
            totals += n.tolist()
        return pa.table({"words": pa.array(words, pa.list_(pa.int64())), "a": pa.array(totals, pa.int64())})
    return run


def mine_collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by how much their parts attract each other.

    Words are parted by spaces and tabs, A-Z lower-cased; pieces end at
    ``.,;:!?`` and line breaks.  A phrase is 2 to ``longest`` words of a piece
    with at least ``min_count`` occurrences (``a``).  Cut in two parts with
    ``l`` and ``r`` occurrences, it scores ``1000 a n / (l r)``, rounded down,
    where ``n`` counts all words of the language; its lowest-scoring cut counts,
    the earliest of equals.  A phrase goes if a longer one around it has
    ``covered`` percent of its occurrences.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to more
    occurrences, then to the lower text.  A missing language is ``und``;
    null texts have no words, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.col("text").cast("binary").alias("text"))
    (texts.mapInArrow(_count_words, "id long, lang string, word binary, n long")
     .groupBy("id").agg(F.min("lang").alias("lang"), F.min("word").cast("string").alias("word"), F.sum("n").alias("n"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    total, size = words.agg(F.sum("n"), F.sum(F.col("n") * (F.octet_length("word") + 1))).first()
    often = words.where(F.col("n") >= min_count)
    # Fewer than INNER_SHARE words have such a share of all words.
    inner = np.array([r["id"] for r in often.where(F.col("n") * INNER_SHARE > (total or 0)).select("id").collect()], np.int64)
    inner = np.sort(inner.view(np.uint64))
    parts = math.ceil(((size or 0) + 1) / PART_BYTES)

    def count(pairs: np.ndarray | None, shortest: int, longest: int, name: str) -> DataFrame:
        (texts.mapInArrow(_count_sequences(common, pairs, inner, parts, shortest, longest), "part long, words binary, counts binary")
         .groupBy("part").applyInArrow(_merge(inner, shortest, longest, min_count), "words array<long>, a long")
         .write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    common = slot_filter(often, F.col("id"))
    phrases = count(None, 2, 2, "pairs")
    if longest > 2:
        # No phrase is more frequent than a pair in it.
        pair = F.shiftrightunsigned(F.col("words")[0], 24).bitwiseXOR(F.col("words")[1])
        phrases = phrases.unionByName(count(slot_filter(phrases, pair), 3, longest, "phrases"))

    counts = phrases.unionByName(often.select(F.array("id").alias("words"), F.col("n").alias("a")))
    longer = (phrases.where(F.size("words") > 2)
              .select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
              .groupBy("words").agg(F.max("a").alias("longer")))
    own = (phrases.join(longer, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
           .withColumn("first", F.col("words")[0])
           .join(often.select(F.col("id").alias("first"), "lang"), "first")
           .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    cuts = own.select("lang", "words", "a", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for name, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words))")):
        cuts = cuts.withColumn("part", F.expr(part)).join(counts.select(F.col("words").alias("part"), F.col("a").alias(name)), "part").drop("part")
    # Products of four counts pass 64 bits.
    score = F.expr("1000 * cast(a as decimal(19, 0)) * n div (cast(l as decimal(19, 0)) * r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spelt = (scored.select("words", F.posexplode("words").alias("at", "id")).join(often.select("id", "word"), "id")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("text"))
             .select("words", F.array_join("text.word", " ").alias("phrase")))
    ranked = scored.join(spelt, "words").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return (ranked.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)").cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
