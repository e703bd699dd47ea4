"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is a feature whose value is scaled by its naive Bayes log-count
ratio between toxic and clean training texts, so that a logistic regression
over them starts from the evidence of single n-grams.  A text's features count
the distinct words that hold an n-gram, which makes its score a sum over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (4, 5)
BITS = 18
MAX_ROWS = 5_000
LEAST_RATIO = 0.7
MEMO_WORDS = 100_000


@dataclass
class ToxicityModel:
    """Weight per n-gram bucket (``2 ** BITS`` of them) and the intercept."""

    weights: np.ndarray
    intercept: float


def word_grams(word: bytes) -> list[int]:
    """Buckets of the n-grams of one word with a space on either side."""
    padded = f" {word.decode('utf-8', 'replace').lower()} "
    mask = (1 << BITS) - 1
    return [crc32(padded[i:i + n].encode()) & mask for n in SIZES for i in range(max(len(padded) - n + 1, 1))]


def _features(batches):
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            words = set(text.as_buffer().to_pybytes().lower().split()) if text.is_valid else ()
            rows.append(np.array([g for w in words for g in word_grams(w)], np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.int32()))],
                                         names=["toxic", "grams"])


def fit_weights(toxic: np.ndarray, rows: np.ndarray, grams: np.ndarray, steps: int = 60,
                penalty: float = 1e-3) -> ToxicityModel:
    """Fit on labels (0 or 1) and (row, n-gram) occurrences; needs no particular class balance."""
    size, n = 1 << BITS, len(toxic)
    is_toxic = toxic[rows] == 1
    p = 1 + np.bincount(grams[is_toxic], minlength=size)
    q = 1 + np.bincount(grams[~is_toxic], minlength=size)
    ratio = np.log((p / p.sum()) / (q / q.sum()))
    # N-grams about as common in both classes carry no evidence.
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    rows, grams = rows[ratio[grams] != 0], grams[ratio[grams] != 0]
    weight, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights=(weight * ratio)[grams], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.bincount(grams, weights=error[rows], minlength=size) * ratio / n + penalty * weight
        slope = np.append(slope, error.mean())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weight -= move[:-1]
        bias -= move[-1]
    return ToxicityModel((weight * ratio).astype(np.float32), float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``max_rows`` texts are used, up to half of either class, in an
    order that depends on the ids alone.  Null labels are ignored.  Without
    both classes every text gets the share of toxic labels (one half if none).
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        share = totals.get(1, 0) / max(sum(totals.values()), 1) if totals else 0.5
        share = min(max(share, 0.01), 0.99)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    pick = lambda c: labels.where(F.col("toxic") == c).orderBy(*order).limit(max_rows // 2)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
    found = texts.select("toxic", "text").mapInArrow(_features, "toxic int, grams array<int>").toArrow()
    toxic = found.column("toxic").to_numpy()
    lists = found.column("grams").combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    rows = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    model = fit_weights(toxic, rows, lists.flatten().to_numpy())
    taken = {c: min(n, max_rows // 2) / n for c, n in totals.items()}
    model.intercept += float(np.log(taken[0] / taken[1]))
    return model


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, 0 to 1; the higher, the likelier toxic.

    Null and empty texts have the score of a text without words.
    """
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(**shared.value)

        class Weights(dict):
            def __missing__(self, word):
                value = float(model.weights[word_grams(word)].sum())
                if len(self) >= MEMO_WORDS:
                    self.clear()
                if len(word) <= 40:
                    self[word] = value
                return value

        weight = Weights().__getitem__
        for texts in columns:
            margins = np.array([sum(map(weight, set(t.as_buffer().to_pybytes().lower().split()))) if t.is_valid else 0.0
                                for t in texts])
            yield pa.array(1 / (1 + np.exp(-np.clip(margins + model.intercept, -700, 700))), pa.float64())

    return F.arrow_udf(run, "double")(text.cast("binary"))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", score_column(F.col("text"), model).alias("score"))
