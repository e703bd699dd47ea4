"""Encoding of texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation is found by the Viterbi algorithm, in bulk: the distinct
words of equal length advance together through NumPy arrays.  Hashes of their
substrings are looked up among the sorted hashes of all pieces, and the best
score at each position keeps a pointer to where its last piece starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import buffer, slices, span_hashes

SPACE, NEWLINE = 32, 10
CELLS = 1 << 20
# Text that a task encodes at once.
SLICE_BYTES = 1 << 19
STEP = 0x9E3779B97F4A7C15
SCREEN_BITS = 21
SCREEN_SHIFT = np.uint64(64 - SCREEN_BITS)


@dataclass
class PieceTable:
    """Sorted hashes of all pieces with their ids and scores, the byte pieces, and the bytes of every id.

    ``begins`` is a screen by a hash's leading bits: 1 if a piece may begin
    with the substring, 3 if it may be one.
    """

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    begins: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of substrings made one byte longer."""
    return (hashes + letters.astype(np.uint64) + np.uint64(1)) * np.uint64(STEP) ^ (hashes >> np.uint64(29))


def piece_table(pieces: list[bytes], scores: np.ndarray, ids: np.ndarray, byte_ids: np.ndarray, size: int) -> PieceTable:
    """Table of ``pieces`` (a space is the word mark) under ``ids``; every single byte has a piece of its own."""
    if any(b" " in p.lstrip(b" ") for p in pieces):
        raise ValueError("a piece holds a space behind other characters; words can't be encoded one by one")
    keys = np.zeros(len(pieces), np.uint64)
    begins = np.zeros(1 << SCREEN_BITS, np.uint8)
    lengths = np.array([len(p) for p in pieces])
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        letters = np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8).reshape(len(rows), n)
        for column in letters.T:
            keys[rows] = extend(keys[rows], column)
            begins[keys[rows] >> SCREEN_SHIFT] |= 1
    begins[keys >> SCREEN_SHIFT] |= 2
    order = np.argsort(keys)
    spelled = [b""] * size
    for i, b in enumerate(byte_ids):
        spelled[b] = bytes([i])
    for i, p in zip(ids, pieces):
        spelled[i] = p
    return PieceTable(keys[order], ids[order].astype(np.int32), scores[order], byte_ids.astype(np.int32),
                      float(scores.min()) - 10, begins, np.frombuffer(b"".join(spelled), np.uint8),
                      np.cumsum([0, *map(len, spelled)]))


def load_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece vocabulary with byte fallback.

    A unigram model has log probabilities as scores.  A merge-based one has
    ranks; by Zipf's law the piece of rank r then scores -ln(r + 2).
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    ids = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 + np.minimum(-scores, n))
    byte_ids = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
    return piece_table([model.id_to_piece(i).replace("▁", " ").encode() for i in ids], scores, np.array(ids), byte_ids, n)


def best_pieces(words: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids and numbers of pieces of words of equal length (one row of bytes each).

    Of equally good segmentations the one with the longer last piece wins.
    """
    n, length = words.shape
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    back, piece = np.zeros((length + 1, n), np.int32), np.zeros((length + 1, n), np.int32)
    letters = np.ascontiguousarray(words.T)
    for i in range(length):
        single = best[i] + table.byte_score
        better = single > best[i + 1]
        best[i + 1][better], back[i + 1][better] = single[better], i
        piece[i + 1][better] = table.byte_ids[letters[i][better]]
        rows, hashes = np.arange(n), np.zeros(n, np.uint64)
        for j in range(i + 1, length + 1):
            hashes = extend(hashes, letters[j - 1][rows])
            kind = table.begins[hashes >> SCREEN_SHIFT]
            going = kind > 0
            rows, hashes, kind = rows[going], hashes[going], kind[going]
            if not len(rows):
                break
            whole = np.flatnonzero(kind > 1)
            at = np.minimum(np.searchsorted(table.keys, hashes[whole]), len(table.keys) - 1)
            found = table.keys[at] == hashes[whole]
            at, to = at[found], rows[whole[found]]
            score = best[i][to] + table.scores[at]
            better = score > best[j][to]
            at, to = at[better], to[better]
            best[j][to], back[j][to], piece[j][to] = score[better], i, table.ids[at]
    columns, at, all_rows = [], np.full(n, length), np.arange(n)
    while at.any():
        columns.append(np.where(at > 0, piece[at, all_rows], -1))
        at = np.where(at > 0, back[at, all_rows], 0)
    ids = np.stack(columns[::-1], axis=1)
    return ids[ids >= 0], (ids >= 0).sum(axis=1)


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def encode(column: pa.Array, table: PieceTable) -> pa.Array:
    """Lists of piece ids of UTF-8 texts; a space in front marks the first word. Null texts give null."""
    data, offsets = buffer(column)
    data = np.insert(data, offsets[:-1], SPACE)
    offsets = offsets + np.arange(len(offsets))
    # No piece reaches across the start of a run of spaces or a line break, so those part the text.
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == SPACE) & (data[:-1] != SPACE)) | (data[1:] == NEWLINE) | (data[:-1] == NEWLINE)
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    starts, ends = starts[:-1], starts[1:]
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lengths = ends[first] - starts[first]
    order = np.argsort(lengths, kind="stable")
    counts, ids, a = np.zeros(len(first), np.int64), [], 0
    while a < len(order):
        length = int(lengths[order[a]])
        b = min(int(np.searchsorted(lengths[order], length, side="right")), a + max(1, CELLS // length))
        rows = order[a:b]
        found, counts[rows] = best_pieces(data[starts[first[rows]][:, None] + np.arange(length)], table)
        ids.append(found)
        a = b
    begin = np.zeros(len(first), np.int64)
    begin[order] = np.cumsum(counts[order]) - counts[order]
    flat = np.concatenate([np.zeros(0, np.int32), *ids])[_gather(begin[which], counts[which])]
    ends = np.cumsum(np.append(0, counts[which]))[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.astype(np.int32)),
                                    mask=column.is_null() if column.null_count else None)


def decode(column: pa.Array, table: PieceTable) -> pa.Array:
    """UTF-8 texts (binary) of lists of piece ids; null lists give null."""
    ids, edges = column.flatten().to_numpy(), np.cumsum(np.append(0, column.value_lengths().fill_null(0).to_numpy()))
    begin, sizes = table.offsets[ids], table.offsets[ids + 1] - table.offsets[ids]
    data = table.data[_gather(begin, sizes)]
    ends = np.cumsum(np.append(0, sizes))[edges]
    # The space that marks a text's first word isn't part of it.
    data = np.delete(data, ends[:-1][np.diff(ends) > 0])
    ends = ends - np.cumsum(np.append(0, np.diff(ends) > 0))
    out = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return pa.array([None if bad else x for x, bad in zip(out.to_pylist(), column.is_null().to_pylist())],
                    pa.binary()) if column.null_count else out


def encode_texts(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id``, ``pieces`` (ids), ``n_pieces`` and ``exact`` for every row of ``docs`` (doc_id, text).

    ``exact`` says that decoding gives the very text back.  An empty text is
    the mark of a first word alone.  A null text has null pieces, none of them
    counted, and is exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(table))

    def run(batches):
        table = PieceTable(**shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            pieces = encode(texts, table)
            same = [a == b for a, b in zip(decode(pieces, table).to_pylist(), texts.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pieces, pieces.value_lengths().fill_null(0).cast(pa.int64()), pa.array(same, pa.bool_())],
                names=["doc_id", "pieces", "n_pieces", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, pieces array<int>, n_pieces long, exact boolean")


def decode_texts(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded`` (doc_id, pieces); null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(table))

    def run(batches):
        table = PieceTable(**shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), decode(batch.column("pieces"), table).cast(pa.binary())],
                                             names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text binary").withColumn(
        "text", F.col("text").cast("string"))
