"""Approximate jobs checked against exact answers computed by brute force on the driver-side test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from spikeweave import jobs
from spikeweave.plans.clustering import FEATURES, neuron_features
from spikeweave.plans.stimuli import approx_stimulus_neighbours, probed_cells, stimulus_neighbours, word_search_neurons


def _rank_ok(values, got, q, slack):
    vs = sorted(values)
    target = math.ceil(q * len(vs))
    ranks = [i + 1 for i, v in enumerate(vs) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_region_rate_quantiles_within_rank_bound(spark, odd_dir):
    rates = defaultdict(list)
    for r in jobs.stored(spark, odd_dir)["neurons"].select("brain_region", "mean_firing_rate").collect():
        if r[1] is not None:
            rates[r[0]].append(r[1])
    got = jobs.approx_region_rate_quantiles(spark, odd_dir).collect()
    assert {r["brain_region"] for r in got} == set(rates)
    for r in got:
        vals = rates[r["brain_region"]]
        assert r["n_rated"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals))


def test_spike_time_quartiles_within_rank_bound(spark, odd_dir):
    spikes = defaultdict(list)
    for r in jobs.stored(spark, odd_dir)["neurons"].select("brain_region", "spike_times").collect():
        spikes[r[0]].extend(r[1] or [])
    for r in jobs.approx_spike_time_quantiles(spark, odd_dir).collect():
        vals = spikes[r["brain_region"]]
        assert r["total_spikes"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals))


def test_distinct_stimuli_within_five_percent(spark, sf_small):
    t = jobs.stored(spark, sf_small)
    regions = defaultdict(set)
    for r in t["neurons"].select("brain_region", "session_id").collect():
        if r[0] is not None:
            regions[r[0]].add(r[1])
    trials = defaultdict(list)
    for r in t["trials"].select("session_id", "trial_id", "external_image_file").collect():
        trials[r[0]].append((r[1], r[2]))
    for r in jobs.approx_distinct_stimuli(spark, sf_small).collect():
        linked = [x for s in regions[r["brain_region"]] for x in trials.get(s, [])]
        assert r["n_linked_trials"] == len({tid for tid, _ in linked})
        exact = len({img for _, img in linked if img is not None})
        assert abs(r["approx_distinct_images"] - exact) <= 0.05 * exact


def test_approx_neighbours_recall(spark, sf_small):
    exact = defaultdict(list)
    for r in jobs.stimulus_neighbours(spark, sf_small).collect():
        exact[r["image_file"]].append((r["rank"], r["neighbour_file"], r["similarity"]))
    got = jobs.approx_stimulus_neighbours(spark, sf_small).collect()
    by_image = defaultdict(list)
    for r in got:
        by_image[r["image_file"]].append(r)
    assert set(by_image) == set(exact)
    hits = 0
    for image, rows in by_image.items():
        assert sorted(r["rank"] for r in rows) == list(range(1, len(exact[image]) + 1))
        assert all(r["neighbour_file"] != image for r in rows)
        fifth = min(s for _, _, s in exact[image])
        top = {n for _, n, _ in exact[image]}
        hits += sum(1 for r in rows if r["neighbour_file"] in top or r["similarity"] >= fifth - 1e-12)
    assert hits >= 0.9 * len(got)


def _clustered(spark, n: int, spread: float = 0.5):
    rng = np.random.default_rng(3)
    vecs = rng.standard_normal((8, 32))[rng.integers(0, 8, n)] + spread * rng.standard_normal((n, 32))
    rows = pd.DataFrame({"image_file": [f"i{i:06d}" for i in range(n)], "category_id": 1, "embedding": vecs.tolist()})
    return spark.createDataFrame(rows, "image_file string, category_id int, embedding array<double>")


def test_neighbours_of_a_larger_catalogue(spark):
    catalog = _clustered(spark, 5000)
    exact = {(r["image_file"], r["neighbour_file"]) for r in stimulus_neighbours(catalog).collect()}
    found = {(r["image_file"], r["neighbour_file"]) for r in approx_stimulus_neighbours(catalog).collect()}
    assert len(exact) == len(found) == 25_000
    assert len(exact & found) >= 0.9 * len(found)


@pytest.mark.parametrize("n", [50_000, 300_000])
def test_enough_cells_are_searched_in_large_catalogues(n):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 32)) * 0.14
    vecs = (centres[rng.integers(0, 8, n)] + 0.108 * rng.standard_normal((n, 32))).astype(np.float32)
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    pivots = vecs[:math.isqrt(n) + 1]
    cell = np.concatenate([np.argmax(part @ pivots.T, axis=1) for part in np.array_split(vecs, 10)])
    found = 0
    for i in range(0, n, n // 200):
        sims = vecs @ vecs[i]
        sims[i] = -np.inf
        near = np.argsort(-(pivots @ vecs[i]))[:probed_cells(len(pivots))]
        found += np.isin(cell[np.argpartition(-sims, 5)[:5]], near).sum()
    assert found >= 0.9 * 5 * len(range(0, n, n // 200))


def test_many_equal_embeddings_keep_all_their_neighbours(spark):
    rows = [(f"i{i:04d}", 1, [1.0, 0.0]) for i in range(3000)] + [("other", 1, [0.0, 1.0])]
    got = approx_stimulus_neighbours(spark.createDataFrame(rows, "image_file string, category_id int, embedding array<double>"))
    names = defaultdict(list)
    for r in got.orderBy("rank").collect():
        names[r["image_file"]].append(r["neighbour_file"])
    assert len(names) == 3001
    assert names["i2999"] == names["other"] == [f"i{i:04d}" for i in range(5)]
    assert names["i0002"] == ["i0000", "i0001", "i0003", "i0004", "i0005"]


def test_words_lead_to_the_neurons_that_fired(spark):
    catalog = spark.createDataFrame([("a.jpg", 1, "a small cat"), ("b.jpg", 1, "a red car")],
                                    "image_file string, category_id int, caption string")
    neurons = spark.createDataFrame([(1, "s", "CA1", [1.5, 1.6]), (2, "s", "CA1", [3.5]), (3, "t", "CA1", [1.5])],
                                    "neuron_id long, session_id string, brain_region string, spike_times array<double>")
    trials = spark.createDataFrame([(10, 0, "s", 1.0, 2.0, "a.jpg"), (11, 1, "s", 3.0, 4.0, "b.jpg")],
                                   "trial_id long, trial_index int, session_id string, stim_on_time double, stim_off_time double, "
                                   "external_image_file string")
    rows = word_search_neurons(catalog, neurons, trials, "CAT").collect()
    assert [(r["image_file"], r["trial_id"], r["neuron_id"], r["n_spikes"]) for r in rows] == [("a.jpg", 10, 1, 2)]


def test_kmeans_result_is_a_fixed_point(spark, odd_dir):
    neurons = jobs.stored(spark, odd_dir)["neurons"]
    feats = {r["neuron_id"]: np.array([r[f] for f in FEATURES]) for r in neuron_features(neurons).collect()}
    got = {r["neuron_id"]: r["cluster"] for r in jobs.neuron_feature_clusters(spark, odd_dir).collect()}
    assert set(got) == set(feats)
    clusters = sorted(set(got.values()))
    assert clusters == [0, 1, 2, 3]
    cents = [np.mean([feats[n] for n, c in got.items() if c == k], axis=0) for k in clusters]
    assert [c[0] for c in cents] == sorted(c[0] for c in cents)
    for n, c in got.items():
        d = [float(np.sum((feats[n] - m) ** 2)) for m in cents]
        assert d[c] <= min(d) + 1e-9


def test_caption_embedding_shape(spark, sf_small):
    rows = jobs.stimulus_caption_embedding(spark, sf_small).collect()
    assert len(rows) == 480
    dims = {len(r["embedding"]) for r in rows}
    assert len(dims) == 1
    for r in rows:
        norm = math.sqrt(sum(x * x for x in r["embedding"]))
        assert (r["n_tokens"] == 0 and norm == 0) or abs(norm - 1.0) < 1e-9 or r["caption"] is None


def test_caption_search_finds_matching_words(spark, sf_small):
    from spikeweave.plans.stimuli import search_captions
    catalog = jobs.catalog(spark, sf_small)
    word = next(r["caption"].split()[1] for r in catalog.where("caption IS NOT NULL").limit(1).collect())
    hits = search_captions(catalog, word, top=5).collect()
    assert hits and all(word.lower() in h["caption"].lower() for h in hits)
    assert [h["score"] for h in hits] == sorted((h["score"] for h in hits), reverse=True)


def test_words_are_never_taken_for_each_other(spark):
    from spikeweave.plans.stimuli import search_captions
    words = [f"{a}{b}ü" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"] * 2
    rows = [(f"{i}.jpg", 1, f"{w} {i}") for i, w in enumerate(words)] + [("none.jpg", 1, None)]
    catalog = spark.createDataFrame(rows, "image_file string, category_id int, caption string")
    assert {r["image_file"] for r in search_captions(catalog, "BCÜ").collect()} == {f"{i}.jpg" for i, w in enumerate(words) if w == "bcü"}
    assert not search_captions(catalog, "bc").collect()
    assert not search_captions(catalog.where("caption is null"), "bc").collect()


def test_search_without_a_direction_finds_nothing(spark, sf_small):
    t, catalog = jobs.stored(spark, sf_small), jobs.catalog(spark, sf_small)
    from spikeweave.plans.stimuli import stimulus_search_neurons
    for odd in (catalog.where("category_id != 1"), catalog.withColumn("embedding", expr("transform(embedding, x -> float(0))"))):
        assert not stimulus_search_neurons(odd, t["neurons"], t["trials"]).collect()


def test_region_with_null_spikes_only(spark):
    from spikeweave.plans.relational import region_spike_distribution
    neurons = spark.createDataFrame([(1, "CA1", [None, None])], "neuron_id long, brain_region string, spike_times array<double>")
    assert [tuple(r) for r in region_spike_distribution(neurons).collect()] == [("CA1", 2, 1, None, None, None)]
