"""Fill-in-the-middle training texts: a document's middle part moves to its end, behind marks.

Where a document may be cut is decided by units: a run of ASCII letters, or any
other single character.  A wavelet matrix over the character classes of many
texts at once counts units and characters up to any byte; a search on those
counts finds the two cuts, so no text is split into its units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import buffer, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of UTF-8 bytes.  The upper bit marks a byte that starts a unit.
INSIDE_CHARACTER, INSIDE_WORD, WORD_START, OTHER = 0, 1, 2, 3


class WaveletMatrix:
    """Rank queries on a sequence of small numbers, for many positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        first, ends = np.zeros(1, np.int64), np.asarray(ends, np.int64)
        for bit, words, before, zeros in self.levels:
            one = symbol >> bit & 1
            first, ends = (self._step(x, words, before, zeros, one) for x in (first, ends))
        return ends - first

    @staticmethod
    def _step(at: np.ndarray, words: np.ndarray, before: np.ndarray, zeros: int, one: int) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        return zeros + ones if one else at - ones


def character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of the texts; a word does not go on from one text to the next."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    starts = offsets[:-1]
    inside[starts[starts < len(data)]] = False
    classes = np.where(letter, np.where(inside, INSIDE_WORD, WORD_START), OTHER).astype(np.uint8)
    classes[data & 0xC0 == 0x80] = INSIDE_CHARACTER
    return classes


def cut_points(column: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Per text: its units ``n`` and the bytes and characters before two cuts.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` units,
    the smaller one before the larger.
    """
    data, offsets = buffer(column)
    matrix = WaveletMatrix(character_classes(data, offsets), 2)

    def units(ends):
        return matrix.rank(WORD_START, ends) + matrix.rank(OTHER, ends)

    def characters(ends):
        return units(ends) + matrix.rank(INSIDE_WORD, ends)

    start, end = offsets[:-1], offsets[1:]
    n = units(end) - units(start)
    x, y = first % (n + 1), second % (n + 1)
    fields = {"n": n}
    for name, wanted in (("a", np.minimum(x, y)), ("b", np.maximum(x, y))):
        # The last position with ``wanted`` units before it.
        target, low, high = units(start) + wanted, start.copy(), end.copy()
        while (low < high).any():
            middle = np.minimum((low + high) // 2, np.maximum(end - 1, 0))
            go_on = (low < high) & (units(middle + 1) <= target)
            stop = (low < high) & ~go_on
            low, high = np.where(go_on, middle + 1, low), np.where(stop, middle, high)
        fields[name] = low - start
        fields[f"{name}_chars"] = characters(low) - characters(start)
    return pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], names=list(fields))


CUTS = "struct<n: long, a: long, a_chars: long, b: long, b_chars: long>"


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([text, first, second], ["text", "first", "second"])
    parts = [cut_points(x.column("text"), x.column("first").to_numpy(), x.column("second").to_numpy())
             for x in slices(iter([batch]), "text")]
    return pa.concat_arrays(parts) if parts else cut_points(text, first.to_numpy(), second.to_numpy())


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) as training texts that ask for a missing middle.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``percent`` of the documents are cut in
    three.  Form ``psm`` is prefix, suffix, middle; ``suffix_first_percent`` of
    them have form ``spm``, suffix, prefix, middle.  The others are ``plain``:
    their text as it is, and no character counts.  Empty texts, and texts that
    hold one of the marks, are always plain; a null text is empty.  The cuts
    and forms follow from ``seed`` and the id, so repeated rows are treated
    alike; a missing id counts as an empty one.  Other columns are ignored.
    """
    def number(i: int) -> Column:
        return F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (number(2) % 100 >= percent), "plain")
            .when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    # Called nondeterministic so that each text is cut once, however often its cuts are used.
    cuts = F.arrow_udf(_cuts, CUTS).asNondeterministic()
    cut = (docs.select("doc_id", text.alias("text"), key.alias("key"))
           .select("doc_id", form.alias("form"), F.col("text").cast("binary").alias("text"), number(0).alias("h1"), number(1).alias("h2"))
           .select("doc_id", "form", "text", cuts("text", "h1", "h2").alias("cut")))

    def part(start: Column | int, stop: Column) -> Column:
        return F.substring("text", F.lit(start) + 1, stop - start)

    def mark(x: str) -> Column:
        return F.lit(x).cast("binary")

    a, b = F.col("cut.a").cast("int"), F.col("cut.b").cast("int")
    prefix, middle, suffix = part(0, a), part(a, b), part(b, F.octet_length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(mark(PREFIX), prefix, mark(SUFFIX), suffix, mark(MIDDLE), middle))
              .otherwise(F.concat(mark(SUFFIX), suffix, mark(PREFIX), prefix, mark(MIDDLE), middle)))
    cut_up = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(cut_up, F.col("cut.a_chars")).alias("prefix_chars"),
                      F.when(cut_up, F.col("cut.b_chars") - F.col("cut.a_chars")).alias("middle_chars"),
                      output.cast("string").alias("output"))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The document's own text again, from its training text and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(start: str, stop: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(stop), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
