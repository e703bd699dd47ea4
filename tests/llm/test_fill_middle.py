"""Fill-in-the-middle texts against a plain version, with odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from spikeweave.llm.fill_middle import WaveletMatrix, fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, n int, form string, cut string"


def plain_version(doc_id, text):
    """Form, counts and output, by splitting the text into its units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_counting():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, size, dtype=np.uint8)
        matrix, ends = WaveletMatrix(symbols, 3), np.arange(size + 1)
        for symbol in range(8):
            assert matrix.rank(symbol, ends).tolist() == [int((symbols[:i] == symbol).sum()) for i in ends]


def test_equals_plain_version_and_restores_the_text(spark):
    texts = ["one two  three", "a", "é", "Größe: 12 µm, 日本語 text.", "", None, "has <S> inside", "<", "x<", "<P", "S>M>", "\n\n", "𝒳y" * 50,
             "word" * 100_000, "a b" * 60_000, " lead", "trail "]
    rows = [(i, texts[i % len(texts)], 1, "x", None) for i in range(300)] + [(None, "no id", 1, "", ""), (5, texts[5], 1, "", "")]
    out = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("again", restored_text("output", "form")).collect()
    key = lambda r: repr(r)
    got = sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in out), key=key)
    assert got == sorted(((i, *plain_version(i, text)) for i, text, *_ in rows), key=key)
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}
    assert sorted(r["again"] for r in out) == sorted(text or "" for _, text, *_ in rows)


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
