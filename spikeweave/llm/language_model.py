"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts, learnt from the training texts, predicts each byte
from the ``ORDER`` bytes before it.  A byte not yet seen there escapes to the
next shorter context, whose estimate leaves out the symbols ruled out on the
way.  The trie is a table of counted byte strings: branches that end in the
same two bytes are priced together, and every block of texts gets only the
prices of the strings that occur in it.  Strings travel as sorted, compressed
runs, one for each block and part of the trie, and prices return in their order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .text import buffer, distinct, lower_table, mix, places, space_words, span_hashes, spans

ORDER = 5
BLOCK_BYTES = 12 << 20
# Blocks whose runs are merged at once, and the least number of parts that the trie has.
FAN = PARTS = 64
SPACE, START, END = 32, 0xFE, 0xFF
END_WORD = 0x5851F42D4C957F2D
STRINGS, WORDS = 0, 1
RUNS = "part int, block long, keys binary, n binary, known long, total long"


def byte_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
                 order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text with its context, packed into one number, and the texts' offsets among them.

    A text is its words with one space between them, then an end mark; start
    marks fill the first contexts.
    """
    n = len(rows) - 1
    sizes = ends - starts
    # Each word is followed by one byte: a space, or the end mark behind a text's last word.
    lengths = np.bincount(np.repeat(np.arange(n), np.diff(rows)), weights=sizes + 1, minlength=n).astype(np.int64)
    lengths = np.maximum(lengths, 1) + order
    edges = np.cumsum(np.append(0, lengths))
    stream = np.full(edges[-1], SPACE, np.uint8)
    text_of = np.repeat(np.arange(n), np.diff(rows))
    before = np.cumsum(sizes + 1) - sizes - 1
    shift = before - np.append(before, 0)[rows[:-1]][text_of]
    to = edges[:-1][text_of] + order + shift
    run = np.cumsum(sizes) - sizes
    index = np.arange(sizes.sum())
    stream[index + np.repeat(to - run, sizes)] = np.minimum(data[index + np.repeat(starts - run, sizes)], START - 1)
    stream[edges[1:] - 1] = END
    for i in range(order):
        stream[edges[:-1] + i] = START
    keys = np.zeros(len(stream), np.uint64)
    for i in range(order + 1):
        keys[i:] |= stream[:len(stream) - i].astype(np.uint64) << np.uint64(8 * i)
    inside = np.ones(len(stream), bool)
    for i in range(order):
        inside[edges[:-1] + i] = False
    return keys[inside], edges - order * np.arange(n + 1)


def text_keys(column: pa.Array, order: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Keys and text offsets of the byte strings and of the words, A-Z lower-cased, end marks included.

    The strings' bytes are swapped, so that sorting puts strings with the same last bytes together.
    """
    data, offsets = buffer(column)
    data = lower_table()[data]
    starts, ends, rows = spans(data, offsets, space_words())
    words = np.insert(span_hashes(data, starts, ends), rows[1:], np.uint64(END_WORD))
    strings, edges = byte_strings(data, starts, ends, rows, order)
    return {STRINGS: (strings.byteswap(), edges), WORDS: (words, rows + np.arange(len(rows)))}


def pack(values: np.ndarray) -> bytes:
    """Values of eight or four bytes, compressed; bytes of the same place stand together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def by_part(keys: np.ndarray, kind: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts sorted keys of one kind part by part, and the part of each key in that order.

    Strings with the same two bytes before the last share a part.  Words
    have parts of their own, behind those of the strings.
    """
    ending = keys if kind == WORDS else (keys.byteswap() >> np.uint64(8)) & np.uint64(0xFFFF)
    part = (mix(ending) % np.uint64(parts)).astype(np.int32) + kind * parts
    order = np.argsort(part, kind="stable")
    return order, part[order]


def _run(part: int, block: int, keys: np.ndarray, n: np.ndarray) -> dict:
    return {"part": part, "block": block, "keys": pack_keys(keys), "n": pack(n), "known": int((n > 0).sum()), "total": int(n.sum())}


RUN_TYPES = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("n", pa.binary()),
                       ("known", pa.int64()), ("total", pa.int64())])


def _count_block(order: int, parts: int):
    """One run for every part of the trie: the block's strings or words with their training counts."""
    def run(key, group):
        table = group.combine_chunks()
        train = table.column("train").to_numpy(zero_copy_only=False)
        rows = []
        for kind, (found, edges) in text_keys(_chunk(table, "text"), order).items():
            keys = distinct(found)
            n = np.zeros(len(keys), np.int64)
            learnt, counts = np.unique(found[np.repeat(train, np.diff(edges))], return_counts=True)
            n[np.searchsorted(keys, learnt)] = counts
            where, part = by_part(keys, kind, parts)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            rows += [_run(int(part[a]), key[0].as_py(), keys[where[a:b]], n[where[a:b]]) for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_pylist(rows, RUN_TYPES)
    return run


def _merge_runs(key, group):
    """The runs of one part in up to ``FAN`` blocks as one run."""
    keys = np.concatenate([unpack_keys(k) for k in group.column("keys").to_pylist()])
    keys, which = np.unique(keys, return_inverse=True)
    n = np.concatenate([unpack(n, np.int64) for n in group.column("n").to_pylist()])
    n = np.bincount(which, weights=n, minlength=len(keys)).astype(np.int64)
    return pa.Table.from_pylist([_run(key[0].as_py(), key[1].as_py(), keys, n)], RUN_TYPES)


def _pair_counts(batches):
    """Training counts of two-byte strings."""
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for keys, n in zip(batch.column("keys"), batch.column("n")):
            pair = (unpack_keys(keys.as_py()).byteswap() & np.uint64(0xFFFF)).astype(np.int64)
            total += np.bincount(pair, weights=unpack(n.as_py(), np.int64), minlength=1 << 16).astype(np.int64)
    pairs = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])


def _chunk(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def string_prices(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """log10 probability of the last byte of each string, given the bytes before it.

    ``keys`` hold all strings that share the two bytes before the last with one
    of them, and ``counts`` their training counts (0: only to be priced).  ``pairs`` has the counts
    of all two-byte strings.  Escapes are estimated by the number of
    different symbols seen in the context, as in method C.
    """
    price = np.zeros(len(keys))
    open_, barred_n, barred_kinds = np.ones(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
    singles = pairs.sum(axis=0)

    def level(k):
        """Count of each string's last k + 1 bytes."""
        if k == 1:
            return pairs[(keys >> np.uint64(8)).astype(np.int64) & 255, keys.astype(np.int64) & 255]
        if k == 0:
            return singles[keys.astype(np.int64) & 255]
        _, which = np.unique(keys & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        return np.bincount(which, weights=counts)[which]

    seen = level(order)
    for k in range(order, -1, -1):
        lower = level(k - 1) if k else None
        if k >= 2:
            strings, first, which = np.unique(keys & np.uint64((1 << 8 * (k + 1)) - 1), return_index=True, return_inverse=True)
            _, context = np.unique(strings >> np.uint64(8), return_inverse=True)
            n, known = seen[first], seen[first] > 0
            total = np.bincount(context, weights=n)[context][which]
            kinds = np.bincount(context, weights=known)[context][which]
            below = np.bincount(context, weights=lower[first] * known)[context][which]
        elif k == 1:
            before = (keys >> np.uint64(8)).astype(np.int64) & 255
            total, kinds = pairs.sum(axis=1)[before], (pairs > 0).sum(axis=1)[before]
            below = ((pairs > 0) @ singles)[before]
        else:
            total, kinds, below = singles.sum(), (singles > 0).sum(), 0
        left, fresh = total - barred_n, kinds - barred_kinds
        share = np.maximum(left + fresh, 1)
        hit = open_ & (seen > 0)
        price[hit] += np.log10(seen[hit] / share[hit])
        open_ &= ~hit
        escape = open_ & (left > 0)
        price[escape] += np.log10(fresh[escape] / share[escape])
        seen = lower
        barred_n, barred_kinds = below, kinds
    price[open_] -= math.log10(max(256 - (singles > 0).sum(), 1))
    return price


def score_texts(docs: DataFrame, train: str = "train", order: int = ORDER) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text, and boolean ``train``: learn from it).

    Returns ``doc_id``, ``train``, ``n_tokens`` (words and one end mark),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (words on their own, counts plus one) and ``score`` (the byte model).
    Both take A-Z as lower case and any white space as one space.  Null texts
    are empty and have the end mark only.  Without training texts all bytes
    are equally likely.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    parts = PARTS * math.ceil(math.sqrt(blocks / FAN))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    texts.groupBy("block").applyInArrow(_count_block(order, parts), RUNS).write.parquet(f"{folder}/runs0")
    # Runs are merged in rounds, so that no task holds a part's runs of all blocks.
    levels = [spark.read.parquet(f"{folder}/runs0")]
    while len(levels) == 1 or blocks > 1:
        levels[-1].withColumn("block", F.floor(F.col("block") / FAN)).groupBy("part", "block") \
            .applyInArrow(_merge_runs, RUNS).write.parquet(f"{folder}/runs{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/runs{len(levels)}"))
        blocks = math.ceil(blocks / FAN)
    trie = levels.pop()
    n_all, n_kinds = (v or 0 for v in trie.where(F.col("part") >= parts).agg(F.sum("total"), F.sum("known")).first())
    # At most 65,536 two-byte strings.
    pairs = np.zeros(1 << 16, np.int64)
    for r in (trie.where(F.col("part") < parts).select("keys", "n").mapInArrow(_pair_counts, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        pairs[r["pair"]] = r["n"]
    shared = spark.sparkContext.broadcast(pairs.reshape(256, 256))
    value_type = lambda part: np.float32 if part < parts else np.int64

    def price(batches):
        for batch in batches:
            for r in batch.to_pylist():
                values = r["n"]
                if r["part"] < parts:
                    prices = string_prices(unpack_keys(r["keys"]).byteswap(), unpack(r["n"], np.int64), shared.value, order)
                    values = pack(prices.astype(np.float32))
                yield pa.RecordBatch.from_pydict({"part": pa.array([r["part"]], pa.int32()), "block": [r["block"]],
                                                  "keys": [r["keys"]], "prices": [values]})

    def hand_down(runs, priced):
        """Prices of a merged run for each of the runs it was made from."""
        kind = value_type(priced.column("part")[0].as_py())
        keys, values = unpack_keys(priced.column("keys")[0].as_py()), unpack(priced.column("prices")[0].as_py(), kind)
        own = [pack(values[np.searchsorted(keys, unpack_keys(k.as_py()))]) for k in runs.column("keys")]
        return runs.select(["part", "block", "keys"]).append_column("prices", pa.array(own, pa.binary()))

    priced = trie.select("part", "block", "keys", "n").mapInArrow(price, "part int, block long, keys binary, prices binary")
    for runs in reversed(levels):
        above = runs.select("part", "block", "keys", F.floor(F.col("block") / FAN).alias("above"))
        priced = above.groupBy("part", "above").cogroup(priced.withColumn("above", F.col("block")).groupBy("part", "above")) \
            .applyInArrow(hand_down, "part int, block long, keys binary, prices binary")

    def score(group, priced):
        table = group.combine_chunks()
        runs, sums = dict(zip(priced.column("part").to_pylist(), priced.column("prices").to_pylist())), {}
        for kind, (found, edges) in text_keys(_chunk(table, "text"), order).items():
            keys = distinct(found)
            where, part = by_part(keys, kind, parts)
            values = np.empty(len(keys), value_type(kind * parts))
            values[where] = np.concatenate([unpack(runs[p], values.dtype) for p in np.unique(part).tolist()])
            sums[kind] = values[places(keys, found)], edges
        strings, edges = sums[STRINGS]
        counts, at = sums[WORDS]
        base = np.log10((counts + 1) / (n_all + n_kinds + 1))
        return pa.table({
            "doc_id": table.column("doc_id"), "train": table.column("train"), "n_tokens": np.diff(at),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), at[:-1]),
            "train_tokens": np.full(len(table), n_all, np.int64),
            "base_score": np.add.reduceat(base, at[:-1]), "score": np.add.reduceat(strings.astype(np.float64), edges[:-1])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(priced.select("part", "block", "prices").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
