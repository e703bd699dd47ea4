"""URL filtering by rules and, where none fits, by the words of host and path.

Hosts join words without spaces ("freebets").  A unigram Viterbi search splits
them into the words that pages use most, and a multinomial naive Bayes model,
trained on the urls that the rules decide, judges all others by those words.
It learns nothing from the part of a url that made a rule fit, or it would only
repeat the rules.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

LONGEST_WORD = 20
TOKEN_BITS = 18
SALTS = 16
LETTERS = re.compile(rb"[a-z]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an absolute url; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path start, to verdict) that fits, and its verdict; else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def without_markup(page: bytes) -> bytes:
    """``page`` with tags, scripts and styles as spaces, in one pass; what is never closed stays."""
    ends = {b"<script": b"</script>", b"<style": b"</style>"}
    last = {start: page.rfind(end) for start, end in ends.items()}
    parts, at, final = [], 0, page.rfind(b">")
    while at <= final:
        start = page.find(b"<", at, final)
        if start < 0:
            break
        parts.append(page[at:start])
        end = b">"
        for name in ends:
            if last[name] > start and page.startswith(name, start):
                end = ends[name]
        at = page.find(end, start) + len(end)
    return b" ".join([*parts, page[at:]])


def _count_words(batches):
    """Words of HTML pages outside markup, counted per task."""
    counts = Counter()
    rows = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
    for batch in batches:
        for page in batch.column("html"):
            if page.is_valid:
                counts.update(LETTERS.findall(without_markup(page.as_buffer().to_pybytes()).lower()))
        if len(counts) > 500_000:
            yield rows()
            counts.clear()
    yield rows()


def split_words(run: str, counts: dict[str, int], total: int) -> list[str]:
    """Likeliest split of a run of letters into words with these counts; unknown words cost more by length."""
    best = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = run[start:end]
            price = math.log(counts[word] / total) if word in counts else -math.log(total + 1) - 2.3 * len(word)
            options.append((best[start][0] + price, start))
        best.append(max(options))
    words, end = [], len(run)
    while end:
        words.append(run[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host`` and its ``words`` for every row of ``hosts`` (host), given ``words`` (word, n)."""
    total = max(words.agg(F.sum("n")).first()[0] or 1, 1)
    runs = hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("run"))
    start = F.explode(F.sequence(F.lit(1), F.length("run")))
    parts = runs.select("host", "run", start.alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("run") - F.col("start") + 1))
    parts = parts.select("host", F.explode(F.transform(sizes, lambda n: F.substr("run", F.col("start"), n))).alias("word")).distinct()
    known = parts.join(words, "word").groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def run(batches):
        for batch in batches:
            split = []
            for host, known in zip(batch.column("host").to_pylist(), batch.column("known").to_pylist()):
                counts = {k["word"]: k["n"] for k in known or ()}
                split.append([w for r in re.findall("[a-z]+", host) for w in split_words(r, counts, total)])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(split, pa.list_(pa.string()))], names=["host", "words"])

    return hosts.join(known, "host", "left").mapInArrow(run, "host string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    else null), ``verdict`` (``allow`` or ``block``: the rule's, else the
    model's), ``score`` (the model's log odds for ``block``) and ``words`` (of
    the host).  A rule fits its host and all subdomains if the path starts
    with the rule's.  Null pages give no words.  If the rules block nothing or
    allow nothing, the model has no evidence and allows.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "url-filter")
    host, path = url_parts(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", rule.alias("rule"), verdict.alias("ruled")).write.parquet(f"{folder}/urls")
    urls = spark.read.parquet(f"{folder}/urls")
    pages.select(F.col("html").cast("binary").alias("html")).mapInArrow(_count_words, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    # What is left of a ruled url beside its rule.
    domain = F.length(F.substring_index("rule", "/", 1))
    ruled = urls.where("ruled is not null").select(
        "ruled", F.substr("host", F.lit(1), F.length("host") - domain).alias("host"),
        F.substr("path", F.length("rule") - domain + 1).alias("path"))
    segment_hosts(urls.select("host").union(ruled.select("host")).distinct(), spark.read.parquet(f"{folder}/words")).write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")
    # Numbers in paths are one token; buckets bound the model whatever the urls hold.
    path_tokens = F.regexp_extract_all(F.regexp_replace(F.translate("path", UPPER, LOWER), "[0-9]+", "0"),
                                       F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))
    bucket = lambda token: F.pmod(F.xxhash64(token), F.lit(1 << TOKEN_BITS)).cast("int")
    seen = (ruled.groupBy("host", "ruled").agg(F.count(F.lit(1)).alias("n")).join(hosts, "host")
            .select("ruled", "n", F.explode("words").alias("token"))
            .unionByName(ruled.select("ruled", F.lit(1).cast("long").alias("n"), F.explode(path_tokens).alias("token"))))
    counts = np.ones((2, 1 << TOKEN_BITS))
    for r in seen.groupBy("ruled", bucket("token").alias("bucket")).agg(F.sum("n").alias("n")).collect():
        counts[int(r["ruled"] == "block"), r["bucket"]] += r["n"]
    prior = {r["ruled"]: r["n"] for r in ruled.groupBy("ruled").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = np.log(counts / counts.sum(axis=1, keepdims=True))
    known = prior.get("allow") and prior.get("block")
    start = math.log(prior["block"] / prior["allow"]) if known else -1.0
    shared = spark.sparkContext.broadcast(odds[1] - odds[0] if known else np.zeros(1 << TOKEN_BITS))

    def score(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            values = np.append(0, np.cumsum(shared.value[tokens.flatten().to_numpy()]))
            edges = np.cumsum(np.append(0, tokens.value_lengths().fill_null(0).to_numpy()))
            columns = {n: batch.column(n) for n in ("page_id", "host", "path", "rule", "ruled", "words")}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(start + np.diff(values[edges]))})

    # Hosts with very many pages are dealt over several tasks by the salt.
    salted = hosts.withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    found = urls.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"])
    kind = pages.schema["page_id"].dataType.simpleString()
    scored = found.select("page_id", "host", "path", "rule", "ruled", "words",
                          F.transform(F.concat("words", path_tokens), bucket).alias("tokens")).mapInArrow(
        score, f"page_id {kind}, host string, path string, rule string, ruled string, words array<string>, score double")
    judged = F.coalesce("ruled", F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow")))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score", "words")
