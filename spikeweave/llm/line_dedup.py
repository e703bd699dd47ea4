"""Removal of repeated runs of sentences, by a suffix array over the documents' sentence sequences.

A sentence ends at a line break or at an end mark with white space behind it,
so passages are found inside long lines too.  A suffix starts at every
sentence and counts as far as its shortest runs of enough words reach.
Suffixes are sorted by their first sentence, then by the whole run, then by
their place in the corpus, so those that start with the same run are an
interval of the suffix array.  Its first member is the original and the later
ones are copies.  An interval may span many tasks, however often a run occurs.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .filters import in_filter, slot_filter, slots
from .text import BASE, INVERSE_BASE, distinct, mix, powers, slices

MIN_WORDS = 25
DOC = ["doc_id", "text_hash"]
# Text whose sentences a task holds at once.
SLICE_BYTES = 1 << 19
# Sentences that go are marked in blocks of this many bits.
BLOCK = 64
# A line break; an end mark, closing quotes or brackets, and white space; or a full-width end mark.
# All start with one set of bytes, which the search skips to.
SENTENCE_END = re.compile(rb"""[\n.!?\xe3\xef](?:(?<=\n)|(?<=[.!?])(?:["')\]]|\xe2\x80[\x99\x9d]|\xc2\xbb)*\s+"""
                          rb"""|(?<=\xe3)\x80\x82\s*|(?<=\xef)\xbc[\x81\x9f]\s*)""")


def sentences(text: bytes) -> list[bytes]:
    """The sentences of a text or line, each with the white space behind it; blank lines have none."""
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]
    return [x for a, b in pairwise(cuts) if (x := text[a:b]) and not x.isspace()]


def shortest_runs(words: np.ndarray, low: np.ndarray, high: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentences and lengths of the shortest runs of ``min_words`` words from and to each sentence.

    A sentence's text reaches from sentence ``low`` to before ``high``.
    """
    total = np.cumsum(np.append(0, words))
    here = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    onward, back = ends <= high, starts >= low
    runs = np.concatenate([here[onward] << 32 | (ends - here)[onward], starts[back] << 32 | (here + 1 - starts)[back]])
    runs = distinct(runs)
    return runs >> 32, runs & 0xFFFFFFFF


def run_hashes(sentences: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit hash of the sentence hashes of every run; equal runs have equal hashes."""
    n = len(sentences)
    total = np.cumsum(np.append(np.uint64(0), sentences * powers(BASE, n)), dtype=np.uint64)
    return mix((total[first + size] - total[first]) * powers(INVERSE_BASE, n)[first] + size.astype(np.uint64))


def _suffixes(min_words: int):
    """Suffixes of every text: hashes of their first sentence and of a run, and the run's first sentence and length."""
    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            kept, edges = [], [0]
            for text in batch.column("text"):
                kept += [x.strip() for x in sentences(text.as_buffer().to_pybytes())]
                edges.append(len(kept))
            words = np.array([len(x.split()) for x in kept], np.int64)
            keys = np.frombuffer(b"".join(hashlib.blake2b(x, digest_size=8).digest() for x in kept), np.uint64)
            edges = np.array(edges)
            row = np.repeat(np.arange(batch.num_rows), np.diff(edges))
            first, size = shortest_runs(words, edges[row], edges[row + 1], min_words)
            row = row[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(run_hashes(keys, first, size).view(np.int64)),
                 *(batch.column(c).take(pa.array(row)) for c in DOC),
                 pa.array((first - edges[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                names=["sentence", "run", *DOC, "i", "size"])
    return run


def _marks(rows: pa.Table, start: np.ndarray, end: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Blocks of sentences that the runs from ``start`` to before ``end`` touch: their rows, numbers and bits."""
    low = start // BLOCK
    count = np.maximum((end - 1) // BLOCK - low + 1, 0) * (start < end)
    at = np.repeat(np.arange(len(start)), count)
    block = low[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    above = ones << np.maximum(start[at] - block * BLOCK, 0).astype(np.uint64)
    below = ones >> np.maximum((block + 1) * BLOCK - end[at], 0).astype(np.uint64)
    return rows.take(pa.array(at)), block.astype(np.int32), (above & below).view(np.int64)


def _copies(batches):
    """Marks of all later copies, from sorted suffixes.

    An interval may have begun in an earlier task.  What the first document of
    a task loses in that case comes with the task's number, and so does the
    run, without a document, that a task ends with.
    """
    task, opening, carry = TaskContext.get().partitionId(), True, None

    def marked(rows: pa.Table, start: np.ndarray, end: np.ndarray, number: int | None) -> pa.RecordBatch:
        rows, block, bits = _marks(rows, start, end)
        ids, texts, *hashes = (rows.column(c).combine_chunks() for c in (*DOC, "sentence", "run"))
        if number is None:
            hashes = [pa.nulls(len(block), pa.int64())] * 2
        return pa.RecordBatch.from_arrays(
            [ids, texts, *hashes, pa.array(block), pa.array(bits), pa.array([number] * len(block), pa.int32())],
            names=[*DOC, "sentence", "run", "block", "bits", "task"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # Row 0 is the first member of the interval that the last batch ended in.
        rows = pa.Table.from_batches([batch.slice(0, 1) if carry is None else carry, batch]).combine_chunks()
        sentence, run, text, i, size = (rows.column(c).to_numpy() for c in ("sentence", "run", "text_hash", "i", "size"))
        fresh = np.append(True, (sentence[1:] != sentence[:-1]) | (run[1:] != run[:-1]))
        original = np.maximum.accumulate(np.where(fresh, np.arange(len(i)), 0))
        ids = rows.column("doc_id")
        same = (text == text[original]) & pc.equal(ids, ids.take(pa.array(original))).to_numpy()
        # A run that overlaps its own original starts behind it.
        start, end = np.where(same, np.maximum(i, i[original] + size), i), i + size
        later = np.flatnonzero(~same | (i > i[original]))
        yield marked(rows.take(pa.array(later)), start[later], end[later], None)
        if opening:
            own = np.flatnonzero((original == 0) & same)
            yield marked(rows.take(pa.array(own)), i[own], end[own], task)
            opening = not fresh[1:].any() and bool(same[-1])
        carry = rows.slice(int(original[-1]), 1).to_batches()[0]
    if carry is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, carry.column("doc_id").type), pa.nulls(1, pa.int64()), carry.column("sentence"), carry.column("run"),
             pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.array([task], pa.int32())],
            names=[*DOC, "sentence", "run", "block", "bits", "task"])


def repeated_sentences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Sentences of ``docs`` (doc_id, text) that lie in a later copy of a run of at least ``min_words`` words.

    Returns ``doc_id``, ``text_hash`` and ``gone``, bits in blocks of 64 that
    mark the sentences by their numbers in the text.  Sentences are equal
    when they are after trimming.  The earliest run, by doc_id and sentence,
    stays.
    """
    spark = docs.sparkSession
    folder, id_type = new_run_dir(spark, "line-dedup"), docs.schema["doc_id"].dataType.simpleString()
    (docs.where("doc_id is not null and text is not null")
     .select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(_suffixes(min_words), f"sentence long, run long, doc_id {id_type}, text_hash long, i int, size int")
     .write.parquet(f"{folder}/suffixes"))
    order = ["sentence", "run", *DOC]
    # All runs of one document in an interval are in one task.
    (spark.read.parquet(f"{folder}/suffixes").repartitionByRange(*order).sortWithinPartitions(*order, "i")
     .mapInArrow(_copies, f"doc_id {id_type}, text_hash long, sentence long, run long, block int, bits long, task int")
     .write.parquet(f"{folder}/copies"))
    copies = spark.read.parquet(f"{folder}/copies")
    ends = copies.where("doc_id is null").select("sentence", "run", F.col("task").alias("earlier"))
    opening = copies.where("doc_id is not null and task is not null")
    begun = opening.join(F.broadcast(ends), (opening.sentence == ends.sentence) & (opening.run == ends.run) & (ends.earlier < opening.task),
                         "left_semi")
    (copies.where("task is null").unionByName(begun).groupBy(*DOC, "block").agg(F.bit_or("bits").alias("bits"))
     .groupBy(*DOC).agg(F.collect_list(F.struct("block", "bits")).alias("gone")).write.parquet(f"{folder}/removed"))
    return spark.read.parquet(f"{folder}/removed")


def _left_over(line: bytes, parts: list[bytes], gone: list[bool]) -> bytes:
    """The sentences of a line that stay, with the white space between them and the line's own ending."""
    left = b"".join(x for x, out in zip(parts, gone) if not out)
    return left.rstrip() + line[len(line.rstrip()):] if gone[-1] else left


def _marked(gone: pa.Scalar) -> list[bool]:
    """Whether each sentence goes, up to the last block that has any."""
    block, bits = (gone.values.field(c).to_numpy() for c in ("block", "bits"))
    out = np.zeros(block.max() + 1, np.int64)
    out[block] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool).tolist()


def _without_sentences():
    """Arrow function: a text less the given sentences (null if it stays whole), and the numbers of lines removed and kept."""
    def run(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, marks in zip(texts, gone):
            lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else []
            if not marks.is_valid:
                rows.append((None, 0, sum(1 for x in lines if x and not x.isspace())))
                continue
            left, at, filled, marks = [], 0, 0, _marked(marks)
            for line in lines:
                parts = sentences(line)
                filled += bool(parts)
                out = marks[at:at + len(parts)]
                out += [False] * (len(parts) - len(out))
                at += len(parts)
                if not any(out):
                    left.append(line)
                elif not all(out):
                    left.append(_left_over(line, parts, out))
            removed = len(lines) - len(left)
            rows.append((b"\n".join(left), removed, filled - removed))
        text, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.binary()), pa.array(removed, pa.int32()), pa.array(kept, pa.int32())],
                                          ["text", "removed", "kept"])
    # Called nondeterministic so that a later filter is not pushed down as a second call.
    return F.arrow_udf(run, "text binary, removed int, kept int").asNondeterministic()


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, any others) without later copies of repeated runs of sentences.

    Returns one row per row: ``doc``, a struct of all its columns with the text
    left over, ``lines_removed`` and ``lines_left`` (blank lines not counted; a
    line that keeps some of its sentences is left).
    Runs of fewer than ``min_words`` words stay wherever they are.  Rows without
    an id or text stay as they are; rows equal in id and text are one document.
    """
    removed = repeated_sentences(docs, min_words).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    text = F.col("doc.text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).withColumn("text_hash", F.xxhash64(text))
    # Only texts that may lose something travel to what they lose, and they are not sorted for it.
    bits = slot_filter(removed, F.col("hash"))
    shorter = F.arrow_udf(lambda hashes: pa.array(in_filter(bits, slots(hashes.to_numpy().view(np.uint64)))), "boolean")("text_hash")
    found = (rows.where(shorter).join(removed.hint("shuffle_hash"), (F.col("doc.doc_id") == F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
             .select("doc", "gone").unionByName(rows.where(~shorter).select(
                 "doc", F.lit(None).cast(removed.schema["gone"].dataType).alias("gone"))))
    left = _without_sentences()(text.cast("binary"), "gone")
    out = found.select("doc", left.alias("left"))
    shorter = F.coalesce(F.col("left.text").cast("string"), text)
    return out.select(F.col("doc").withField("text", shorter).alias("doc"), F.col("left.removed").alias("lines_removed"),
                      F.col("left.kept").alias("lines_left"))
