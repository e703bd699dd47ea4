"""Packing of token sequences by lexical retrieval: texts that share words share a training sequence.

A document's full windows are sequences of their own.  What is left of each
document, its passage, goes into an inverted index, one shard of passages at a
time.  A seed passage asks the index for its best unused neighbours by BM25,
and these fill its window in order of score; the last one is cut to fit and
the rest of it stays in the index.  Document frequencies and lengths are those
of all passages, not of a shard.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .text import buffer, slices

WINDOW = 1024
END_ID = 0
SHARD_PASSAGES = 2048
K1, B = 1.2, 0.75
COMMON_SHARE = 16
# How the byte-level vocabulary parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_ranks(folder: str) -> dict[bytes, int]:
    """Byte strings of the byte-level vocabulary in ``folder`` with their ids, in order of merging."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


def _tokenize(ranks: dict[bytes, int]):
    def run(batches):
        encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        for batch in slices(batches, "text"):
            data, offsets = buffer(batch.column("text"))
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                ids = encoding.encode_to_numpy(data[a:b].tobytes().decode("utf-8", "replace"), allowed_special="all")
                rows.append(np.append(ids, END_ID).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])
    return run


def _document_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, offsets = buffer(batch.column("ids"))
    for a, b in zip(offsets, offsets[1:]):
        yield data[a:b].view(np.uint16)


def _passage_counts(n_ids: int, window: int):
    """Per task: in how many passages each id occurs; row -1 has their number, row -2 their tokens."""
    def run(batches):
        found, passages, tokens = np.zeros(n_ids, np.int64), 0, 0
        for batch in batches:
            for ids in _document_ids(batch):
                passage = ids[len(ids) - len(ids) % window:]
                found[np.unique(passage)] += 1
                passages, tokens = passages + bool(len(passage)), tokens + len(passage)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])), pa.array(np.append(found[used], [passages, tokens]))],
                                         ["id", "n"])
    return run


class PassageIndex:
    """Inverted BM25 index over the passages of one shard."""

    def __init__(self, passages: list[np.ndarray], idf: np.ndarray, mean_length: float):
        sizes = np.array([len(p) for p in passages])
        keys = np.concatenate(passages).astype(np.int64) * len(passages) + np.repeat(np.arange(len(passages)), sizes)
        keys, counts = np.unique(keys, return_counts=True)
        passage, terms = keys % len(passages), keys // len(passages)
        weight = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[passage] / mean_length))
        terms, first, found = np.unique(terms, return_index=True, return_counts=True)
        # Per id: the passages that hold it, and its weight in each.
        self.postings = dict(zip(terms.tolist(), zip(np.split(passage, first[1:]), np.split(weight, first[1:]))))
        # The long postings lists are summed for all passages at once, by a matrix product.
        common = terms[found * COMMON_SHARE > len(passages)].tolist()
        dense = np.zeros((len(common), len(passages)), np.float32)
        for row, term in zip(dense, common):
            holders, weights = self.postings.pop(term)
            row[holders] = weights
        self.common = (dense > 0).astype(np.float32).T @ dense
        self.passages = passages

    def scores(self, query: int) -> np.ndarray:
        """BM25 score of every passage for the distinct ids of passage ``query``."""
        found = [self.postings[t] for t in set(self.passages[query].tolist()) if t in self.postings]
        if not found:
            return self.common[query]
        passages, weights = (np.concatenate(x) for x in zip(*found))
        return self.common[query] + np.bincount(passages, weights=weights, minlength=len(self.passages))


def fill_windows(passages: list[np.ndarray], idf: np.ndarray, mean_length: float,
                 window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (passage, start, length) that hold every passage once; only the last may be short.

    Seeds are taken longest first.  Equal scores go to the earlier passage.
    """
    index = PassageIndex(passages, idf, mean_length)
    left = np.array([len(p) for p in passages])
    start = np.zeros(len(passages), np.int64)
    for seed in np.argsort(-left, kind="stable"):
        if not left[seed]:
            continue
        sequence, room = [(int(seed), int(start[seed]), int(left[seed]))], window - int(left[seed])
        left[seed] = 0
        if room and left.any():
            scores = np.where(left > 0, index.scores(seed), -1.0)
            while room and (near := int(scores.argmax()), scores[near] >= 0)[1]:
                taken = min(room, int(left[near]))
                sequence.append((near, int(start[near]), taken))
                start[near] += taken
                left[near] -= taken
                scores[near], room = -1.0, room - taken
        yield sequence


def _pack(idf: np.ndarray, mean_length: float, window: int):
    def run(batches):
        made = TaskContext.get().partitionId() << 33
        columns = ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        rows, waiting = [], []

        def add(doc, start, ids, doc_tokens, offset):
            rows.append((doc, start, ids.astype("<u4").tobytes(), doc_tokens, made, offset))

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays([r[0] for r in rows]), *(pa.array(c) for c in list(zip(*rows))[1:])], ["doc_id", *columns[1:]])
            rows.clear()
            return out

        def fill(last):
            """Pack the waiting passages; a short last sequence waits on for more passages."""
            nonlocal made, waiting
            left = []
            for sequence in fill_windows([w[2] for w in waiting], idf, mean_length, window):
                if not last and sum(length for *_, length in sequence) < window:
                    left = [(waiting[i][0], waiting[i][1] + at, waiting[i][2][at:at + length], waiting[i][3]) for i, at, length in sequence]
                    break
                offset = 0
                for i, at, length in sequence:
                    doc, start, ids, doc_tokens = waiting[i]
                    add(doc, start + at, ids[at:at + length], doc_tokens, offset)
                    offset += length
                made += 1
            waiting = left

        for batch in batches:
            for i, ids in enumerate(_document_ids(batch)):
                doc, full = batch.column("doc_id").slice(i, 1), len(ids) - len(ids) % window
                for start in range(0, full, window):
                    add(doc, start, ids[start:start + window], len(ids), 0)
                    made += 1
                if full < len(ids):
                    waiting.append((doc, full, ids[full:].copy(), len(ids)))
                if len(waiting) == SHARD_PASSAGES:
                    fill(last=False)
                if len(rows) >= SHARD_PASSAGES:
                    yield flush()
        if waiting:
            fill(last=True)
        if rows:
            yield flush()
    return run


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], window: int = WINDOW) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) in training sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``ids`` (unsigned 32-bit little-endian numbers), ``doc_tokens``
    (with the end mark that follows every document), ``sequence_id`` and
    ``offset`` in the sequence.  Every token is in exactly one piece.  Only the
    last sequence of a task may be short.  A null text is empty and has the end
    mark only; repeated rows and missing ids are packed like any others, other
    columns are ignored, and no rows give no pieces.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = f"{new_run_dir(spark, 'packing')}/ids"
    # Written once: the index needs the frequencies in all passages before it packs the first.
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(_tokenize(ranks), f"doc_id {id_type}, ids binary").write.option("compression", "zstd").parquet(path))
    tokens = spark.read.parquet(path)
    n_ids = len(ranks) + 1
    # At most one row per id of the vocabulary.
    found = {r["id"]: r["n"] for r in tokens.select("ids").mapInArrow(_passage_counts(n_ids, window), "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).collect()}
    passages, total = found.pop(-1, 0), found.pop(-2, 0)
    frequency = np.zeros(n_ids)
    frequency[list(found)] = list(found.values())
    idf = np.log1p((passages - frequency + 0.5) / (frequency + 0.5))
    return tokens.mapInArrow(
        _pack(idf, max(total, 1) / max(passages, 1), window),
        f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
