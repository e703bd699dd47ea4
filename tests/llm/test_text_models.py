"""Token counts, subwords, toxicity and language-model scores against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spikeweave.llm import language_model, pieces, token_counts, toxicity
from spikeweave.llm.text import distinct, places

DOCS = "doc_id long, text string, score string"


def test_token_counts_equal_greedy_longest_match():
    rng = random.Random(1)
    draw = lambda n: ["".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    for _ in range(1500):
        initial, inner = draw(rng.randint(0, 8)), draw(rng.randint(0, 8))
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        at = total = 0
        while at < len(word):
            fitting = [len(p) for p in (inner if at else initial) if word.startswith(p, at)]
            if not fitting:
                total = token_counts.UNKNOWN + 1
                break
            at, total = at + max(fitting), total + 1
        assert token_counts.build_automaton(initial, inner).count(word) == total, (initial, inner, word)


def test_token_counts_of_odd_texts(spark):
    automaton = token_counts.build_automaton(["un", "a", "."], ["do", "b"])
    rows = [(1, "undo a.", ""), (2, None, ""), (3, "", ""), (None, "undo zz", ""), (1, "undo a.", ""), (5, "a" + "b" * 100_000, "")]
    got = token_counts.count_tokens(spark.createDataFrame(rows, DOCS), automaton).collect()
    assert [tuple(r)[1:] for r in got] == [(3, 4, 0), (0, 0, 0), (0, 0, 0), (2, 3, 1), (3, 4, 0), (1, 100_001, 0)]


def test_pieces_have_the_best_score():
    rng = random.Random(2)
    for _ in range(150):
        names = {"".join(rng.choice("ab ") for _ in range(rng.randint(1, 4))).encode() for _ in range(8)}
        names = sorted(n for n in names if b" " not in n.lstrip(b" "))
        if not names:
            continue
        scores = np.array([-5 * rng.random() for _ in names])
        table = pieces.piece_table(names, scores, np.arange(256, 256 + len(names)), np.arange(256), 256 + len(names))
        texts = ["".join(rng.choice("ab \n") for _ in range(rng.randint(0, 9))) for _ in range(6)]
        encoded = pieces.encode(pa.array(texts), table)
        assert [t.decode() for t in pieces.decode(encoded, table).to_pylist()] == texts
        for text, ids in zip(texts, encoded.to_pylist()):
            text, best = b" " + text.encode(), [0.0]
            for end in range(1, len(text) + 1):
                best.append(max([best[end - 1] + table.byte_score] +
                                [best[i] + s for i in range(end) for n, s in zip(names, scores) if text[i:end] == n]))
            assert math.isclose(sum(table.byte_score if i < 256 else scores[i - 256] for i in ids), best[-1])


def test_pieces_round_trip_of_odd_texts(spark):
    table = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["  Two  words\r\n▁mark", "", " ", None, "日本語 😀 <0x0A>", "no" * 20_000, "\x00\t"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    encoded = pieces.encode_texts(docs, table)
    assert all(r["exact"] for r in encoded.collect())
    assert {r["doc_id"]: r["text"] for r in pieces.decode_texts(encoded, table).collect()} == dict(enumerate(texts))


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand in for insults.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(5))
    common = [word() for _ in range(200)]
    rows = []
    for i in range(600):
        words = [rng.choice(common) for _ in range(40)]
        if i % 4 == 0:
            words[7] = rng.choice(["grobzix", "zwackpf"]) + rng.choice(["", "a", "en"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] + ("",) for r in rows] + [(700, None, ""), (701, "", "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(900, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == toxic for i, _, toxic in rows[400:])
    assert got[700] == got[701] < 0.5
    assert toxicity.fit(docs, labels.limit(0)).intercept == 0


@pytest.mark.parametrize("block_bytes, fan", [(language_model.BLOCK_BYTES, language_model.FAN), (400, 2)])
def test_language_model_equals_plain_version(spark, monkeypatch, block_bytes, fan):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "FAN", fan)
    monkeypatch.setattr(language_model, "PARTS", 4)
    order, rng = 3, random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 30))), i % 3 > 0) for i in range(40)]
    rows += [(50, None, False), (51, " \n ", True), (52, "New  WORDS\x0b", False), (None, "a", None), rows[4]]
    texts = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, t, _ in rows]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t) + ["\n"] for t in texts]
    streams = [b"\xfe" * order + " ".join(w[:-1]).encode() + b"\xff" for w in words]
    counts, seen = Counter(), defaultdict(Counter)
    for (_, _, train), own, stream in zip(rows, words, streams):
        if train:
            counts.update(own)
            for i in range(order, len(stream)):
                for k in range(order + 1):
                    seen[stream[i - k:i]][stream[i]] += 1
    total = sum(counts.values())

    def log_probability(context: bytes, symbol: int) -> float:
        barred, price = set(), 0.0
        for k in range(order, -1, -1):
            open_ = {s: n for s, n in seen[context[order - k:]].items() if s not in barred}
            share = sum(open_.values()) + len(open_)
            if symbol in open_:
                return price + math.log10(open_[symbol] / share)
            price += math.log10(len(open_) / share) if open_ else 0
            barred |= set(open_)
        return price - math.log10(256 - len(barred))

    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").withColumn("block", F.lit("x"))
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, order=order).collect()}
    for (i, *_), own, stream in zip(rows, words, streams):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        score = sum(log_probability(stream[n - order:n], stream[n]) for n in range(order, len(stream)))
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert (r["base_score"], r["score"]) == (pytest.approx(base), pytest.approx(score))
    assert language_model.score_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 200_000])
def test_keys_and_their_places_equal_numpy(n):
    values = np.random.default_rng(n).integers(0, 1 + n // 4, n).astype(np.uint64) << np.uint64(16)
    keys = distinct(values)
    assert (keys == np.unique(values)).all()
    assert (places(keys, values) == np.searchsorted(keys, values)).all()


def test_language_model_tells_texts_apart_by_five_bytes(spark):
    # Made-up words: only the fifth byte before the last one tells which byte follows.
    rows = [(i, "xabcdy" if i % 2 else "zabcdw", True) for i in range(20)] + [(20, "xabcdy", False), (21, "xabcdw", False)]
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert got[20] > got[21] + 0.5
