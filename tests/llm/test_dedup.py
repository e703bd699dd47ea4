"""Near, line and exact deduplication and decontamination against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spikeweave.llm import decontaminate
from spikeweave.llm.decontaminate import contamination
from spikeweave.llm.exact_dedup import build_fuse_filter, dedup_batch, fuse_contains
from spikeweave.llm.filters import slot_filter
from spikeweave.llm.line_dedup import dedup_lines
from spikeweave.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles int, gone string"


def made_up_texts(seed: int, n: int = 60) -> list[str]:
    """Lines of made-up words; later texts repeat or edit earlier ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3)))
    texts = []
    for i in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(" ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 9))))
    return texts


def odd_rows(texts: list[str]) -> list[tuple]:
    rows = [(i * 3, t, 7, "x") for i, t in enumerate(texts)]
    rows += [(1001, None, None, None), (1002, "", 1, ""), (1003, " \n\t ", 1, ""), (1004, "One", 1, ""), (1005, "one ", 1, ""),
             (1006, "w" * 300_000, 1, ""), (None, texts[0], 1, ""), rows[3]]
    return rows


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_rows(made_up_texts(1))
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), k=2).collect()}
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    least = {i: i for i in sets if i is not None}
    linked = [(a, b) for a in least for b in least if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in least:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    assert {i: r["component_id"] for i, r in got.items() if i is not None} == least
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert got[None]["kept"] and got[None]["component_id"] is None


def test_near_copies_of_all_texts_under_one_id(spark):
    text = lambda letter, last: " ".join([f"{letter}{i}" for i in range(40)] + [last])
    rows = [(1, text(x, "end")) for x in "abcd"] + [(i, text(x, "other")) for i, x in enumerate("abcd", 2)] + [(9, text("e", "end"))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), k=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 9}


def test_near_copies_with_text_ids(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [("doc-b", words), ("doc-a", words + " end"), ("doc-c", "other words"), ("doc-a", words + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id string, text string"), k=2).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [("doc-a", "doc-a"), ("doc-a", "doc-a"), ("doc-b", "doc-a"), ("doc-c", "doc-c")]


def test_copies_changed_more_and_more_equal_brute_force(spark):
    """One text in 250 versions, from hardly changed to too changed for a link, of several lengths."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(250):
        words = base[:rng.choice((120, 118, 105))]
        for j in rng.sample(range(len(words)), rng.randrange(14)):
            words[j] = f"x{rng.randrange(400)}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, k=2).collect()}
    assert 10 < len(set(component)) < 200
    assert got == dict(enumerate(component))


def test_slot_filter_takes_no_job_per_partition(spark):
    jobs = []
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for n in (2, 60):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.sparkContext.setJobGroup(f"filter-{n}", "slot filter")
            bits = slot_filter(spark.range(0, 1 << 24, 4099), F.col("id"))
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"filter-{n}")))
            assert np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist() == list(range(0, 1 << 24, 4099))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert 0 < jobs[0] == jobs[1]


def test_contamination_holds_little_of_a_large_batch():
    # Made-up texts of numbers, 6 MB in all.
    texts = [" ".join(map(str, range(i, i + 300))).encode() for i in range(0, 900_000, 300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(map(str, range(len(texts)))), "text": texts})
    screen = SimpleNamespace(value=np.zeros(1 << (decontaminate.SCREEN_BITS - 3), np.uint8))
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in decontaminate._fingerprints("doc_id", [], screen)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 24 << 20


def test_contamination_equals_brute_force(spark):
    texts = made_up_texts(2)
    rows = odd_rows(texts)
    items = [(1, texts[0]), (2, texts[5] + " zz " + texts[9]), (10, "a b"), (11, "A B"), (12, None), (13, "..."), (None, "one")]
    got = {r["doc_id"]: r for r in contamination(spark.createDataFrame(rows, SCHEMA),
                                                 spark.createDataFrame(items, "item_id long, text string")).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    for doc, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (got[doc]["n_words"], got[doc]["n_hit"]) == (len(own), len(hit)), doc
        assert got[doc]["items"] == sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("least", [3, 12])
def test_line_dedup_equals_brute_force(spark, least):
    rows = odd_rows(made_up_texts(3))
    out = dedup_lines(spark.createDataFrame(rows, SCHEMA), least).select("doc.*", "lines_removed").collect()
    assert len(out) == len(rows) and out[0].__fields__[:4] == ["doc_id", "text", "n_shingles", "gone"]
    got = {r["doc_id"]: r["text"] for r in out}
    docs = {i: [(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for i, t, *_ in rows if i is not None and t}
    first, runs = {}, []
    for i in sorted(docs):
        for a in range(len(docs[i])):
            for b in range(a + 1, len(docs[i]) + 1):
                run = tuple(x for _, x in docs[i][a:b])
                if sum(len(x.split()) for x in run) >= least:
                    runs.append((i, a, b, first.setdefault(run, (i, a))))
    gone = {i: set() for i in docs}
    for i, a, b, (j, c) in runs:
        if (j, c) < (i, a):
            gone[i].update(docs[i][n][0] for n in range(max(a, c + b - a) if i == j else a, b))
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        want = "\n".join(x for n, x in enumerate(lines) if n not in gone.get(i, ()))
        assert got[i] == (text if not text else want), i


def test_sentence_runs_equal_brute_force(spark):
    """Lines of several sentences: what is left of them equals a plain search for earlier runs."""
    rng = random.Random(11)
    stock = [" ".join(rng.choice("abcdef") for _ in range(rng.randint(1, 5))) + end for end in ('. ', '! ', '?" ', ".  ") for _ in range(4)]
    rows = [(i, "\n".join("".join(rng.choice(stock) for _ in range(rng.randint(1, 6))).strip() for _ in range(rng.randint(1, 4)))) for i in range(60)]
    least, first, gone, parts = 9, {}, {}, {}
    for i, text in rows:
        parts[i] = [x for line in text.split("\n") for x in re.findall(r"""[^.!?]*[.!?]["']?\s*""", line)]
        own = [x.strip() for x in parts[i]]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= least:
                    j, c = first.setdefault(tuple(own[a:b]), (i, a))
                    if (j, c) < (i, a):
                        gone.setdefault(i, set()).update(range(max(a, c + b - a) if i == j else a, b))
    got = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), least).select("doc.*").collect()}
    plain = lambda x: " ".join(x.split())
    assert {i: plain(t) for i, t in got.items()} == {
        i: plain(" ".join(x for n, x in enumerate(parts[i]) if n not in gone.get(i, ()))) for i, _ in rows}


def test_passages_inside_longer_lines_go(spark):
    # Made-up sentences; the passage has 30 words and stands between others on one line.
    passage = " ".join(f"{' '.join(f'{w}{i}' for i in range(10))}{end}" for w, end in (("a", "."), ("b", '!"'), ("c", "?")))
    rows = [(1, f"First of all. {passage} So it ends."), (2, f"Another start.  {passage} Another end.\r\nNext line."),
            (3, f"{passage}\nOnly this."), (4, f"Before it. {passage}\r\n"), (5, "Too short. a0 a1 a2 a3 a4 a5 a6 a7 a8 a9.")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc.*", "lines_removed", "lines_left").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, rows[0][1], 0, 1), (2, "Another start.  Another end.\r\nNext line.", 0, 2), (3, "Only this.", 1, 1), (4, "Before it.\r\n", 0, 1),
        (5, rows[4][1], 0, 1)]


def test_copies_of_one_passage_are_found_by_many_tasks(spark):
    """Where one run has most suffixes, tasks share its copies and find what a single task finds."""
    rng = random.Random(3)
    rows = [(i, "go on. " * rng.randint(0, 9) + rng.choice(("", f"stop{i}. ")) + "go on. " * rng.randint(5, 30)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    found = []
    try:
        for tasks in ("1", "40"):
            for k, v in (settings | {"spark.sql.shuffle.partitions": tasks}).items():
                spark.conf.set(k, v)
            found.append(sorted(tuple(r) for r in dedup_lines(docs, 9).select("doc.*", "lines_removed", "lines_left").collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found[0] == found[1]
    assert sum(text != old for (_, text, *_), (_, old) in zip(found[0], rows)) > 70


def test_long_runs_take_no_more_passes_than_short_ones(spark):
    """Runs of 64 one-word sentences are found in as many jobs as runs of one sentence."""
    jobs = []
    for mark in ("", "."):
        text = " ".join(f"w{i}{mark}" for i in range(64))
        group = f"passes-{len(jobs)}"
        spark.sparkContext.setJobGroup(group, "line dedup")
        docs = spark.createDataFrame([(1, text), (2, f"Start. {text} End.")], "doc_id long, text string")
        dedup_lines(docs, 64).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2


def test_exact_dedup_equals_grouping(spark):
    rows = [r for r in odd_rows(["b  a", "b a", "b\n\ta", "c", "B a", "c", ""]) if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for batch, snapshot in ((df.where("doc_id % 2 = 0"), df.where("doc_id % 2 = 1")), (df, df.limit(0)), (df.limit(0), df)):
        for r in dedup_batch(batch, snapshot).collect():
            text = next(t for i, t, *_ in rows if i == r["doc_id"])
            same = [i for i, t, *_ in rows if plain(t) == plain(text)]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
            assert r["digest"] == hashlib.sha256(plain(text).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20_000])
def test_fuse_filter_holds_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n + 50_000).astype(np.uint64)
    table = build_fuse_filter(keys[:n])
    assert fuse_contains(keys[:n], *table).all()
    assert fuse_contains(keys[n:], *table).mean() < 0.01


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == dedup_lines(none).count() == dedup_batch(none, none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).count() == 0
    assert contamination(spark.createDataFrame([(1, "a b", 1, "")], SCHEMA), items).first()["n_hit"] == 0
