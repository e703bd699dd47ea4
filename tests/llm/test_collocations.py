"""Mined phrases against a plain count of all phrases, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from spikeweave.llm import collocations
from spikeweave.llm.collocations import mine_collocations

SCHEMA = "lang string, text string, n int, word string, rank int"


def plain_version(rows, min_count, top):
    """Every phrase of every language, counted one by one."""
    found = {}
    for lang, text, *_ in rows:
        own = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        n, scored = sum(c for p, c in f.items() if len(p) == 1), []
        covered = Counter()
        for p, c in f.items():
            if len(p) > 2 and c >= min_count:
                for part in (p[:-1], p[1:]):
                    covered[part] = max(covered[part], c)
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and covered[p] < a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows(seed: int, n: int = 300) -> list[tuple]:
    """Texts of few words, some of them very common, with a set phrase in a third of all places."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice(["Common pair", "common pair", "a b c d e f", "x", "Éa", "éa", "z" * rng.randint(1, 9), "the the", "日本"])
            text += rng.choice([" "] * 12 + ["\t", ". ", ",", "\n", "\r\n", "\x0b"])
        rows.append((rng.choice(["en", "fr", None, "und"]), text, 1, "x", 0))
    return rows + [("en", None, 1, "", 0), ("de", "", 1, "", 0), ("en", " \t", 1, "", 0), ("en", "w" * 200_000, 1, "", 0)] + rows[:9]


@pytest.mark.parametrize("share, held", [(1024, 400_000), (9, 50)])
def test_equals_a_plain_count(spark, monkeypatch, share, held):
    monkeypatch.setattr(collocations, "INNER_SHARE", share)
    monkeypatch.setattr(collocations, "HELD_SEQUENCES", held)
    monkeypatch.setattr(collocations, "PART_BYTES", 1 << 14)
    rows = made_up_rows(share)
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), min_count=20, top=40).collect()
    assert sorted(map(tuple, got)) == plain_version(rows, 20, 40)


def test_runs_of_common_words_are_counted_once():
    trie = collocations.PhraseTrie(np.array([1, 2], np.uint64), 3, 2, 4)
    trie.add(np.array([[1, 2, 1, 2], [1, 2, 7, 0], [1, 2, 0, 0]], np.uint64))
    found = Counter()
    for run in trie.spill():
        rows = np.frombuffer(run["words"], np.uint64).reshape(4, -1).T
        for phrases, n in collocations.merge_runs(rows, np.frombuffer(run["counts"], np.int64), trie.inner, 2, 1):
            found.update(dict(zip(map(tuple, phrases.tolist()), n.tolist())))
    assert found == {(1, 2): 3, (1, 2, 1): 1, (1, 2, 1, 2): 1, (1, 2, 7): 1}


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
