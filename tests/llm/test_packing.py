"""Packed sequences hold every token once, and neighbours are those that plain BM25 finds."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spikeweave.llm.packing import WINDOW, fill_windows, load_ranks, pack_documents

SCHEMA = "doc_id string, text string, ids int, start string"


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.environ["TOKENIZER_DIR"])


def test_every_token_lies_in_one_piece(spark, ranks):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["spike", "über", "日本", "l'eau", "12", "...", "x\n"]) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    texts += ["", None, "w" * 30_000, "a b " * 20_000, "ends <|endoftext|> here", " \n\t "]
    rows = [(f"d{i}", t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, ""), ("d0", texts[0], 1, "")]
    out = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), ranks).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((i, *own.encode(t or "", add_special_tokens=False).ids, 0) for i, t, *_ in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        documents[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    got = Counter()
    for i, pieces in documents.items():
        copies = want[next(k for k in want if k[0] == i)]
        joined = [ids for _, ids, _ in sorted(pieces)]
        if copies == 1:
            assert [s for s, *_ in sorted(pieces)] == np.cumsum([0, *map(len, joined)])[:-1].tolist()
            got[(i, *sum(joined, []))] += 1
            assert {n for *_, n in pieces} == {sum(map(len, joined))}
        else:
            assert sum(map(len, joined)) == copies * pieces[0][2]
    assert got == Counter({k: n for k, n in want.items() if n == 1})
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
    lengths = [sum(n for _, n in p) for p in sequences.values()]
    assert max(lengths) <= WINDOW and sum(n < WINDOW for n in lengths) <= 2


def test_neighbours_are_those_of_plain_bm25():
    rng = np.random.default_rng(2)
    passages = [rng.integers(0, 40, rng.integers(5, 60)).astype(np.uint16) for _ in range(40)]
    idf, mean = rng.random(40), 30.0
    used = set()
    for sequence in fill_windows(passages, idf, mean, 64):
        seed, near = sequence[0][0], [i for i, *_ in sequence[1:]]

        def score(i):
            tf = Counter(passages[i].tolist())
            return sum(idf[t] * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(passages[i]) / mean)) for t in set(passages[seed].tolist()))

        free = sorted((i for i in range(40) if i not in used and i != seed), key=lambda i: (-round(score(i), 9), i))
        assert near == free[:len(near)]
        used.add(seed)
        for i, start, length in sequence:
            if start + length == len(passages[i]):
                used.add(i)
    assert used == set(range(40))


def test_no_rows(spark, ranks):
    assert pack_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0
