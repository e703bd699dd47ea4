"""Stimulus catalogue search: cosine neighbours, query-vector search, caption embeddings.

Embeddings are compared in double precision.  Stimuli and the catalogue are cut
into blocks of bounded size; every pair of blocks is one group, scored on the
executors with one matrix product, and a window merges the top-k lists.  The
approximate version first sends each stimulus to the cell of its nearest pivot
and compares it with the members of the nearest few cells only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, IDF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikeweave.plans.coding import WORD
from spikeweave.plans.spikes import windowed_spike_counts

NEIGHBOURS = 5
SEARCH_TOP = 10
QUERY_CATEGORY = 1
BLOCK_ROWS = 2048
PROBES = 12
# A stimulus's neighbours spread over about 0.7 sqrt(cells) cells; twice that leaves room for wider groups.
PROBE_GROWTH = 1.5


def _dvec(c: str = "embedding") -> F.Column:
    return F.transform(c, lambda x: x.cast("double"))


def _norm(v: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))


def common_length(catalog: DataFrame) -> int:
    """The most frequent embedding length among non-null, non-empty embeddings (ties: shorter)."""
    row = (catalog.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("d"))
           .count().orderBy(F.desc("count"), F.asc("d")).first())
    return int(row["d"]) if row else 0


def usable_stimuli(catalog: DataFrame) -> DataFrame:
    """image_file, vec (double), norm: non-null, non-zero embeddings of the common length.

    A repeated image_file keeps its row with the lowest category_id.
    """
    d = common_length(catalog)
    rows = (catalog.where(F.col("image_file").isNotNull() & (F.size("embedding") == d))
            .select("image_file", "category_id", _dvec().alias("vec"))
            .withColumn("norm", _norm(F.col("vec")))
            .where(F.col("norm") > 0))
    first = F.row_number().over(Window.partitionBy("image_file").orderBy(F.asc_nulls_last("category_id")))
    return rows.withColumn("_k", first).where(F.col("_k") == 1).select("image_file", "vec", "norm")


def _score_blocks(k: int):
    """A cogrouped function: top-k of each query stimulus in one block of members (itself excluded)."""
    def score(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"image_file": [], "neighbour_file": [], "similarity": []})
        members = members.sort_values("image_file")
        files, names = queries["image_file"].to_numpy(), members["image_file"].to_numpy()
        sims = np.stack(queries["vec"].to_numpy()) @ np.stack(members["vec"].to_numpy()).T
        sims /= queries["norm"].to_numpy()[:, None] * members["norm"].to_numpy()[None, :]
        own = pd.Index(names).get_indexer(files)
        sims[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
        kept = min(k, len(names))
        cut = np.partition(sims, len(names) - kept, axis=1)[:, len(names) - kept, None]
        above, level = sims > cut, sims == cut
        level &= np.cumsum(level, axis=1) <= kept - above.sum(axis=1, keepdims=True)
        row, column = np.nonzero((above | level) & np.isfinite(sims))
        return pd.DataFrame({"image_file": files[row], "neighbour_file": names[column], "similarity": sims[row, column]})

    return score


def _score_cells(queries: DataFrame, members: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top-k ``members`` of each query within every cell (cell, image_file, vec, norm on both sides).

    A cell of any size is cut into blocks of about ``block_rows``, and each pair of blocks is a group of its own.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))

    sizes = blocks(queries, "nq").join(blocks(members, "nm"), "cell")

    def dealt(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return rows.join(sizes, "cell").select(
            F.pmod(F.xxhash64("image_file"), F.col(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_other) - 1)).alias(other),
            *[F.col(c).alias(c) for c in ("cell", "image_file", "vec", "norm")])

    keys = ["cell", "q", "m"]
    return (dealt(queries, "q", "nq", "m", "nm").groupBy(*keys)
            .cogroup(dealt(members, "m", "nm", "q", "nq").groupBy(*keys))
            .applyInPandas(_score_blocks(k), "image_file string, neighbour_file string, similarity double"))


def _top_ranked(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("image_file").orderBy(F.desc("similarity"), F.asc("neighbour_file"))
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("image_file", F.col("rank").cast("int").alias("rank"), "neighbour_file", "similarity"))


def stimulus_neighbours(catalog: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k most similar other stimuli of every catalogue stimulus (exact)."""
    stimuli = usable_stimuli(catalog).withColumn("cell", F.lit(0))
    return _top_ranked(_score_cells(stimuli, stimuli, k), k)


def _nearest_cells(pivots: np.ndarray, probes: int):
    """A mapInPandas function: adds the numbers of the ``probes`` nearest pivots, nearest first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(np.stack(batch["vec"].to_numpy()) @ pivots.T), axis=1, kind="stable")[:, :probes]
                yield batch.assign(cells=list(near.astype(np.int64)))

    return run


def probed_cells(pivots: int, least: int = PROBES) -> int:
    """How many of the nearest cells to search: more in larger catalogues, where neighbours lie in more cells."""
    return max(least, math.ceil(PROBE_GROWTH * math.sqrt(pivots)))


def approx_stimulus_neighbours(catalog: DataFrame, k: int = NEIGHBOURS, probes: int = PROBES) -> DataFrame:
    """Approximate k nearest stimuli: true cosine on the members of the nearest cells.

    About sqrt(n) stimuli, taken by hash, are the pivots.  Every stimulus is a
    member of its nearest pivot's cell and is compared with all members of
    its nearest cells: at least ``probes``, and more as the pivots grow in
    number.  Each pivot lies in its own cell, so k others
    are always found where they exist.  Of stimuli with equal embeddings the
    first k + 1 by name are members: no more of them can be among the top k.
    """
    stimuli = usable_stimuli(catalog).checkpoint(eager=True)
    n = stimuli.count()
    if n == 0:
        return stimulus_neighbours(catalog, k)
    drawn = stimuli.orderBy(F.xxhash64("image_file"), "image_file").limit(math.isqrt(n) + 1).select("vec", "norm").collect()
    pivots = np.unique(np.array([r["vec"] for r in drawn]) / np.array([[r["norm"]] for r in drawn]), axis=0)
    celled = stimuli.mapInPandas(_nearest_cells(pivots, probed_cells(len(pivots), max(probes, k + 1))),
                                 "image_file string, vec array<double>, norm double, cells array<long>").checkpoint()
    copy = F.row_number().over(Window.partitionBy("vec").orderBy("image_file"))
    members = (celled.withColumn("copy", copy).where(F.col("copy") <= k + 1)
               .select(F.col("cells")[0].alias("cell"), "image_file", "vec", "norm"))
    queries = celled.select(F.explode("cells").alias("cell"), "image_file", "vec", "norm")
    return _top_ranked(_score_cells(queries, members, k), k)


def query_vector(catalog: DataFrame, category_id: int = QUERY_CATEGORY) -> list[float]:
    """Element-wise mean (double) of one category's embeddings of the common length."""
    d = common_length(catalog)
    rows = (catalog.where((F.col("category_id") == category_id) & (F.size("embedding") == d))
            .select(F.posexplode(_dvec()).alias("i", "x"))
            .groupBy("i").agg(F.avg("x").alias("m")).orderBy("i").collect())
    return [float(r["m"]) for r in rows]


def stimulus_search_neurons(catalog: DataFrame, neurons: DataFrame, trials: DataFrame,
                            top: int = SEARCH_TOP, category_id: int = QUERY_CATEGORY) -> DataFrame:
    """The ``top`` stimuli most similar to a category's mean vector, and who fired while they showed.

    One row per (trial of a top stimulus, neuron of its session) with at
    least one spike in the stimulus window.  The top list is a fixed-size
    table, so broadcasting it is bounded by ``top``.  A category without
    embeddings, or whose mean is zero, points nowhere and finds nothing.
    """
    q = query_vector(catalog, category_id)
    stimuli = usable_stimuli(catalog)
    if not any(q):
        q, stimuli = [1.0], stimuli.limit(0)
    qv = F.array(*[F.lit(x) for x in q])
    qn = math.sqrt(sum(x * x for x in q))
    dot = F.aggregate(F.zip_with("vec", qv, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    scored = stimuli.select("image_file", (dot / (F.col("norm") * F.lit(qn))).alias("similarity"))
    best = scored.orderBy(F.desc("similarity"), F.asc("image_file")).limit(top)
    return _neurons_during(best, neurons, trials)


def _neurons_during(best: DataFrame, neurons: DataFrame, trials: DataFrame) -> DataFrame:
    """Spikes of every neuron that fired while a stimulus of the short list ``best`` was shown."""
    shown = trials.join(F.broadcast(best.withColumnRenamed("image_file", "external_image_file")),
                        on="external_image_file")
    pairs = windowed_spike_counts(neurons, shown, "stim_on_time", "stim_off_time",
                                  ["external_image_file", "similarity"])
    return pairs.where(F.col("n_spikes") >= 1).select(
        F.col("external_image_file").alias("image_file"), "similarity", "trial_id", "neuron_id", "n_spikes")


def _caption_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select("image_file", "category_id", "caption", F.coalesce("caption", F.lit("")).alias("_text"))


def _caption_model(rows: DataFrame) -> PipelineModel:
    """TF-IDF over the captions' exact words: every word has a place of its own in the vectors."""
    words = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=WORD, gaps=False, toLowercase=True)
    # The vocabulary is as long as the vectors that follow.
    known = sorted(r["w"] for r in words.transform(rows).select(F.explode("_tokens").alias("w")).distinct().collect())
    counts = CountVectorizerModel.from_vocabulary(known or [""], inputCol="_tokens", outputCol="_tf")
    return Pipeline(stages=[words, counts, IDF(inputCol="_tf", outputCol="_tfidf"),
                            Normalizer(inputCol="_tfidf", outputCol="_vec", p=2.0)]).fit(rows)


def stimulus_caption_embedding(catalog: DataFrame) -> DataFrame:
    """TF-IDF caption vectors (one value per known word, L2-normalised) so stimuli can be searched by words.

    Words are runs of letters and digits in lower case; a missing caption gives an
    all-zero vector.  The IDF weights are fitted on the catalogue with Spark ML.
    """
    rows = _caption_rows(catalog)
    return _caption_model(rows).transform(rows).select(
        "image_file", "category_id", "caption", F.size("_tokens").alias("n_tokens"),
        vector_to_array("_vec").alias("embedding"))


def search_captions(catalog: DataFrame, words: str, top: int = SEARCH_TOP) -> DataFrame:
    """The ``top`` stimuli whose captions best match ``words`` (cosine of TF-IDF vectors).

    The query text goes through the same words and weights as the captions;
    stimuli sharing no word with it score 0 and are left out.
    """
    rows = _caption_rows(catalog)
    model = _caption_model(rows)
    spark = catalog.sparkSession
    query = model.transform(spark.createDataFrame([(words,)], "_text string")).select(
        vector_to_array("_vec").alias("q")).first()["q"]
    qv = F.array(*[F.lit(float(x)) for x in query])
    embedded = model.transform(rows).select("image_file", "caption", vector_to_array("_vec").alias("v"))
    dot = F.aggregate(F.zip_with("v", qv, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    return (embedded.select("image_file", "caption", dot.alias("score")).where(F.col("score") > 0)
            .orderBy(F.desc("score"), F.asc("image_file")).limit(top))


def word_search_neurons(catalog: DataFrame, neurons: DataFrame, trials: DataFrame, words: str,
                        top: int = SEARCH_TOP) -> DataFrame:
    """The neurons that fired while the ``top`` stimuli whose captions best match ``words`` were shown.

    One row per trial and neuron with at least one spike in the stimulus
    window; ``similarity`` is the caption's match with the words.
    """
    best = search_captions(catalog.where("image_file IS NOT NULL"), words, top)
    best = best.groupBy("image_file").agg(F.max("score").alias("similarity"))
    return _neurons_during(best, neurons, trials)


# DuckDB statement of the usable catalogue: common length, non-zero, first row per image_file.
USABLE_CTE = """
cl AS (SELECT len(embedding) AS d FROM stimulus_catalog WHERE len(embedding) > 0
       GROUP BY 1 ORDER BY count(*) DESC, d ASC LIMIT 1),
v0 AS (SELECT image_file, category_id, embedding::DOUBLE[] AS vec,
              sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm
       FROM stimulus_catalog WHERE image_file IS NOT NULL AND len(embedding) = (SELECT d FROM cl)),
v AS (SELECT image_file, vec, norm FROM
        (SELECT *, row_number() OVER (PARTITION BY image_file ORDER BY category_id NULLS LAST) AS k
         FROM v0 WHERE norm > 0) WHERE k = 1)
"""

STIMULUS_NEIGHBOURS_SQL = f"""
WITH {USABLE_CTE},
p AS (SELECT a.image_file, b.image_file AS neighbour_file,
             list_dot_product(a.vec, b.vec) / (a.norm * b.norm) AS similarity
      FROM v a JOIN v b ON a.image_file <> b.image_file),
r AS (SELECT *, row_number() OVER (PARTITION BY image_file ORDER BY similarity DESC, neighbour_file) AS rank FROM p)
SELECT image_file, rank::INTEGER AS rank, neighbour_file, similarity FROM r WHERE rank <= 5
"""

STIMULUS_SEARCH_NEURONS_SQL = f"""
WITH {USABLE_CTE},
e AS (SELECT unnest(embedding::DOUBLE[]) AS x, generate_subscripts(embedding, 1) AS i FROM stimulus_catalog
      WHERE category_id = 1 AND len(embedding) = (SELECT d FROM cl)),
q AS (SELECT list(m ORDER BY i) AS q FROM (SELECT i, avg(x) AS m FROM e GROUP BY i)),
s AS (SELECT image_file, list_dot_product(vec, (SELECT q FROM q))
             / (norm * sqrt(list_dot_product((SELECT q FROM q), (SELECT q FROM q)))) AS similarity FROM v),
top AS (SELECT * FROM s ORDER BY similarity DESC, image_file LIMIT 10),
c AS (SELECT top.image_file, top.similarity, t.trial_id, n.neuron_id,
             coalesce(len(list_filter(n.spike_times, lambda x: x >= t.stim_on_time AND x < t.stim_off_time)), 0)
               AS n_spikes
      FROM top JOIN loaded_trials t ON t.external_image_file = top.image_file
      JOIN loaded_neurons n ON n.session_id = t.session_id)
SELECT image_file, similarity, trial_id, neuron_id, n_spikes::BIGINT AS n_spikes FROM c WHERE n_spikes >= 1
"""
