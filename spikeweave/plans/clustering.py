"""k-means screening of neurons by firing rate and sorting quality (Lloyd's algorithm).

Features are (log10 rate, log10 SNR, log10 isolation distance) for neurons
where all three are positive and finite.  Each iteration assigns every
neuron to its nearest centroid with a column expression (the k centroids are
k x 3 literals) and recomputes centroids with one grouped aggregate, so only
k rows reach the driver per iteration.  Iteration stops at a fixed point:
the assignment no longer changes.  Clusters are numbered by ascending first
centroid coordinate and distance ties go to the lower number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = 4
MAX_ITERATIONS = 10_000
FEATURES = ("f_rate", "f_snr", "f_iso")


def neuron_features(neurons: DataFrame) -> DataFrame:
    """neuron_id and the three log10 features; neurons with any non-positive or non-finite value are left out."""
    def ok(c: str) -> F.Column:
        x = F.col(c)
        return x.isNotNull() & ~F.isnan(x) & (x > 0) & (x != F.lit(float("inf")))
    return (neurons.where(ok("mean_firing_rate") & ok("snr") & ok("isolation_dist"))
            .select("neuron_id", F.log10("mean_firing_rate").alias("f_rate"),
                    F.log10("snr").alias("f_snr"), F.log10("isolation_dist").alias("f_iso")))


def _assign(points: DataFrame, centroids: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest centroid per point; ties go to the lower index."""
    dists = []
    for c in centroids:
        d = F.lit(0.0)
        for name, v in zip(FEATURES, c):
            d = d + (F.col(name) - F.lit(float(v))) * (F.col(name) - F.lit(float(v)))
        dists.append(d)
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return points.withColumn("cluster", best.cast("int"))


def _centroids(assigned: DataFrame) -> tuple[dict[int, tuple[float, float, float]], dict[int, int]]:
    """Mean features of each cluster, and an exact sum over its members that changes with them."""
    members = F.sum(F.xxhash64("neuron_id", *FEATURES).cast("decimal(38, 0)")).alias("members")
    rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES], members).collect()
    return {r["cluster"]: tuple(float(r[f]) for f in FEATURES) for r in rows}, {r["cluster"]: int(r["members"]) for r in rows}


def _initial(points: DataFrame, k: int) -> list[tuple[float, float, float]]:
    """Spread seeds along the first feature: the points nearest k evenly spaced quantiles."""
    qs = [(i + 0.5) / k for i in range(k)]
    cuts = points.agg(F.percentile_approx("f_rate", qs, 10_000).alias("q")).first()["q"]
    seeds = []
    for cut in cuts:
        row = (points.orderBy(F.abs(F.col("f_rate") - F.lit(float(cut))), "neuron_id")
               .select(*FEATURES).first())
        seeds.append(tuple(float(row[f]) for f in FEATURES))
    return seeds


def kmeans_fixed_point(points: DataFrame, k: int = K, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """neuron_id, cluster for a Lloyd fixed point with k non-empty clusters (or all 0).

    Ends when no neuron changes its cluster; averages may differ in their last
    bits from pass to pass, since Spark adds in any order.  Raises an error
    rather than return clusters that still change after ``max_iter`` steps.
    """
    points = points.checkpoint(eager=True)
    distinct = points.select(*FEATURES).distinct().limit(k).count()
    if distinct < k:
        return points.select("neuron_id", F.lit(0).alias("cluster"))
    centroids, before = sorted(_initial(points, k)), None
    for _ in range(max_iter):
        assigned = _assign(points, centroids)
        found, members = _centroids(assigned)
        if members == before:
            return assigned.select("neuron_id", "cluster")
        if len(found) < k:
            far = _farthest(assigned, centroids)
            for i in range(k):
                if i not in found:
                    found[i] = far
        # Numbered by their centroids, so a cluster keeps its number once the centroids keep their order.
        centroids, before = sorted(found[i] for i in range(k)), members
    raise RuntimeError(f"k-means found no fixed point in {max_iter} iterations")


def _farthest(assigned: DataFrame, centroids: list[tuple[float, float, float]]) -> tuple[float, float, float]:
    """The point farthest from its own centroid, used to re-seed an empty cluster."""
    own = F.lit(0.0)
    for i, c in enumerate(centroids):
        d = sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(FEATURES, c)), F.lit(0.0))
        own = F.when(F.col("cluster") == i, d).otherwise(own)
    row = assigned.orderBy(F.desc(own), "neuron_id").select(*FEATURES).first()
    return tuple(float(row[f]) for f in FEATURES)


def neuron_feature_clusters(neurons: DataFrame, k: int = K) -> DataFrame:
    """Four clusters of neurons by (log rate, log SNR, log isolation distance)."""
    return kmeans_fixed_point(neuron_features(neurons), k)
