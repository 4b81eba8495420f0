"""Near-duplicate pairs against all-pairs Jaccard, and the learned outputs
against held-out error and their stated ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from frames import data_dir
from strata.operators.similarity import shingles, similar_pairs, words
from strata.plans.analytics import learning
from strata.tables import Catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_summaries(spark, scale):
    root = data_dir(scale)
    got = {(r.game_id_a, r.game_id_b): r.jaccard
           for r in learning.near_duplicate_summaries(spark, root).collect()}
    want = brute.near_duplicates(root)
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    for pair, j in got.items():
        assert abs(j - want[pair]) < 1e-12


def test_similar_pairs_built_rows(spark):
    """Copies, near copies, a short text, a NULL text and an unrelated text."""
    base = " ".join(f"w{i}" for i in range(40))
    near = base + " extra tail"
    texts = [(1, base), (2, base.upper()), (3, near), (4, "too short text"), (5, None),
             (6, " ".join(f"x{i}" for i in range(40))), (7, "  " + base + "\t"), (8, near)]
    docs = spark.createDataFrame(texts, "id bigint, summary string")
    docs = docs.select("id", words(F.col("summary")).alias("w")).select(
        "id", shingles(F.col("w")).alias("shingles"))
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_pairs(docs, 0.8).collect()}
    sets = {i: brute.shingle_set(t) for i, t in texts}
    want = {}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                j = brute.jaccard(sets[a], sets[b])
                if j >= 0.8:
                    want[(a, b)] = j
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_texts_are_taken_apart_once(spark):
    taken = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def shingled(i):
        taken.add(1)
        return [f"s{i // 2}-{j}" for j in range(9)]

    docs = spark.range(20).select("id", shingled("id").alias("shingles"))
    assert {(r.id_a, r.id_b) for r in similar_pairs(docs, 0.8).collect()} == {(i, i + 1) for i in range(0, 20, 2)}
    assert taken.value == 20


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_rating_regression_beats_mean(spark, scale):
    games = Catalog(spark, data_dir(scale)).current("games")
    model, metrics = learning.fit_rating_model(games)
    assert metrics["holdout_rmse"] <= 0.90 * metrics["baseline_rmse"], metrics
    pred = learning.predict_ratings(model, games)
    stats = pred.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("game_id").alias("ids"),
                     F.min("predicted_total_rating").alias("lo"),
                     F.max("predicted_total_rating").alias("hi"),
                     F.count("predicted_total_rating").alias("filled")).first()
    assert stats.n == stats.ids == games.count() == stats.filled
    assert 0.0 <= stats.lo and stats.hi <= 100.0


def test_feature_clusters_cover_every_game(spark):
    root = data_dir("sf0.01")
    games = Catalog(spark, root).current("games")
    out = learning.game_feature_clusters(spark, root)
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("game_id").alias("ids"),
                    F.countDistinct("cluster_id").alias("k")).first()
    assert stats.n == stats.ids == games.count()
    assert 2 <= stats.k <= learning.CLUSTERS
    sizes = out.groupBy("cluster_id", "cluster_size").count()
    assert sizes.where(F.col("count") != F.col("cluster_size")).count() == 0


def test_popularity_forecast_follows_a_linear_trend(spark):
    """A series rising by 7 a week is continued exactly; a one-week series is carried flat."""
    day = 86400
    monday = 1704672000  # 2024-01-08 00:00 UTC, a Monday
    rows = [(1, 1, monday + w * 7 * day, float(10 + 7 * w)) for w in range(6)]
    rows += [(2, 1, monday, 3.0), (2, 1, monday + day, 5.0)]
    df = spark.createDataFrame(rows, "game_id bigint, popularity_type bigint, "
                                     "calculated_at bigint, value double")
    got = {(r.game_id, r.weeks_ahead): r.forecast_value
           for r in learning.popularity_forecast_report(df).collect()}
    for step in range(1, learning.FORECAST_WEEKS + 1):
        assert abs(got[(1, step)] - (10 + 7 * (5 + step))) < 1e-9
        assert abs(got[(2, step)] - 4.0) < 1e-9
