"""Learned and fuzzy outputs: near-duplicate summaries, rating model,
feature clusters, popularity forecast.

Models are Spark ML pipelines (distributed fitting and scoring); the
forecast is a per-series linear trend fitted with Spark's regression
aggregates, so no series is ever collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.operators.similarity import shingles, similar_pairs, words
from strata.session import checkpoint_dir
from strata.tables import Catalog, read_table

log = logging.getLogger(__name__)

NEAR_DUPLICATE_JACCARD = 0.8


def near_duplicate_summaries_report(games: DataFrame,
                                    threshold: float = NEAR_DUPLICATE_JACCARD) -> DataFrame:
    """Pairs of games whose summary shingle sets have Jaccard >= threshold."""
    docs = (games.select("id", words(F.col("summary")).alias("words"))
            .select("id", shingles(F.col("words")).alias("shingles")))
    return similar_pairs(docs, threshold).select(
        F.col("id_a").alias("game_id_a"), F.col("id_b").alias("game_id_b"), "jaccard")


# --------------------------------------------------------------------------
# rating model
# --------------------------------------------------------------------------

RATING_RANGE = (0.0, 100.0)
HOLDOUT_MODULUS = 5
# Id arrays used as indicator features of the rating model.
RATING_ID_ARRAYS = ("genres", "themes")
# Ridge strengths tried by cross-validation on the training games.
RATING_REG_GRID = (0.03, 0.1, 0.2, 0.3, 0.5, 1.0)
CV_FOLDS = 3
# Grid points fitted at the same time (each fit is its own set of Spark jobs).
CV_PARALLELISM = 3


def rating_features(games: DataFrame) -> DataFrame:
    """Model inputs from catalog attributes (no rating or rating-count column).

    Pre-release hype enters as log(1 + hypes) with a flag for games without
    hype figures; genres and themes enter as indicator vectors.
    """
    cols = [
        F.col("id"),
        F.log1p(F.coalesce(F.col("hypes"), F.lit(0)).cast("double")).alias("log_hypes"),
        F.col("hypes").isNull().cast("double").alias("hypes_missing"),
        *[F.coalesce(F.transform(F.array_distinct(c), lambda x: x.cast("string")),
                     F.array().cast("array<string>")).alias(f"{c}_tokens")
          for c in RATING_ID_ARRAYS],
    ]
    return games.select(*cols, "total_rating")


#: Keep every id, however rare.
WHOLE_VOCABULARY = 1 << 30


def _rating_stages() -> tuple[Pipeline, LinearRegression]:
    """The feature vectors, and the regression over them."""
    vectorizers = [CountVectorizer(inputCol=f"{c}_tokens", outputCol=f"{c}_vec", binary=True,
                                   vocabSize=WHOLE_VOCABULARY) for c in RATING_ID_ARRAYS]
    assembler = VectorAssembler(
        inputCols=["log_hypes", "hypes_missing", *[f"{c}_vec" for c in RATING_ID_ARRAYS]],
        outputCol="features")
    model = LinearRegression(labelCol="total_rating", featuresCol="features",
                             elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[*vectorizers, assembler]), model


def fit_rating_model(games: DataFrame,
                     reg_grid: tuple[float, ...] = RATING_REG_GRID
                     ) -> tuple[PipelineModel, dict[str, float]]:
    """Fit on rated games with id % 5 <> 0; report RMSE on rated games with id % 5 = 0.

    The ridge strength is chosen by cross-validation inside the training
    games, so the holdout games are used only for the reported error.
    """
    # The rated games' features are written once to the checkpoint folder:
    # every fold and grid point then reads these narrow rows instead of
    # recomputing the current-row window over the games table.
    checkpoint_dir(games.sparkSession)
    rated = (rating_features(games).where(F.col("total_rating").isNotNull())
             .checkpoint(eager=True))
    train = rated.where(F.col("id") % HOLDOUT_MODULUS != 0)
    holdout = rated.where(F.col("id") % HOLDOUT_MODULUS == 0)
    pipeline, regression = _rating_stages()
    vectors = pipeline.fit(train)
    features = vectors.transform(train).select("total_rating", "features").checkpoint()
    search = CrossValidator(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam,
                                                      list(reg_grid)).build(),
        evaluator=RegressionEvaluator(labelCol="total_rating", metricName="rmse"),
        numFolds=CV_FOLDS, seed=5, parallelism=CV_PARALLELISM)
    model = PipelineModel([*vectors.stages, search.fit(features).bestModel])
    lo, hi = RATING_RANGE
    scored = model.transform(holdout).withColumn(
        "prediction", F.least(F.greatest("prediction", F.lit(lo)), F.lit(hi)))
    rmse = RegressionEvaluator(labelCol="total_rating", predictionCol="prediction",
                               metricName="rmse").evaluate(scored)
    mean = train.agg(F.avg("total_rating")).first()[0]
    baseline = RegressionEvaluator(labelCol="total_rating", predictionCol="mean",
                                   metricName="rmse").evaluate(
        holdout.withColumn("mean", F.lit(mean)))
    metrics = {"holdout_rmse": rmse, "baseline_rmse": baseline,
               "reg_param": model.stages[-1].getRegParam(),
               "ratio": rmse / baseline if baseline else float("nan")}
    log.info("rating model holdout: %s", metrics)
    return model, metrics


def predict_ratings(model: PipelineModel, games: DataFrame) -> DataFrame:
    lo, hi = RATING_RANGE
    scored = model.transform(rating_features(games))
    return scored.select(F.col("id").alias("game_id"),
                         F.least(F.greatest("prediction", F.lit(lo)), F.lit(hi))
                         .alias("predicted_total_rating"))


# --------------------------------------------------------------------------
# feature clusters
# --------------------------------------------------------------------------

CLUSTER_ARRAYS = ("genres", "themes", "platforms", "game_modes")
CLUSTERS = 16


def feature_clusters_report(games: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """KMeans clusters of games over their genre, theme, platform and mode sets."""
    def tagged(prefix: str):
        return lambda x: F.concat(F.lit(prefix + ":"), x.cast("string"))

    tokens = games.select("id", *[
        F.coalesce(F.transform(c, tagged(c)), F.array().cast("array<string>")).alias(c)
        for c in CLUSTER_ARRAYS])
    tokens = tokens.select("id", F.flatten(F.array(*CLUSTER_ARRAYS)).alias("tokens"))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="features", binary=True, vocabSize=WHOLE_VOCABULARY),
        KMeans(k=k, seed=11, featuresCol="features", predictionCol="cluster_id", maxIter=1000),
    ])
    model = pipeline.fit(tokens)
    out = model.transform(tokens)
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (out.join(sizes, "cluster_id")
            .select(F.col("id").alias("game_id"), F.col("cluster_id").cast("bigint"),
                    "cluster_size"))


# --------------------------------------------------------------------------
# popularity forecast
# --------------------------------------------------------------------------

FORECAST_WEEKS = 4
#: A week this much older than a series' last one counts half in its trend.
HALF_LIFE_WEEKS = 6


def popularity_forecast_report(popularity: DataFrame, horizon: int = FORECAST_WEEKS,
                               half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Weekly forecasts per (game, popularity type) from a linear trend.

    Weekly means of each whole series are fitted with least squares, recent weeks
    weighing more, from sums per series; a series with one week is carried flat.
    Forecasts are clipped at 0.
    """
    week = F.date_trunc("week", epoch_timestamp("calculated_at")).cast("date")
    weekly = (popularity.dropDuplicates(["id"] if "id" in popularity.columns else None)
              .groupBy("game_id", "popularity_type", week.alias("week"))
              .agg(F.avg("value").alias("y")))
    series = ["game_id", "popularity_type"]
    number = F.floor(F.unix_date("week") / 7).cast("double")
    last = F.max("t").over(Window.partitionBy(*series))
    aged = (weekly.withColumn("t", number).withColumn("last_t", last)
            .withColumn("x", F.col("t") - F.col("last_t")))
    w, x, y = F.pow(F.lit(0.5), -F.col("x") / half_life), F.col("x"), F.col("y")
    sums = aged.groupBy(*series, "last_t").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"), F.sum(w * x * y).alias("wxy"),
        F.max_by("y", "t").alias("last_value"), F.count(F.lit(1)).alias("weeks"))
    slope = F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)")
    fit = (sums.withColumn("slope", F.when(F.col("weeks") > 1, slope))
           .withColumn("level", F.expr("(wy - slope * wx) / w")))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target_t = F.col("last_t") + F.col("step")
    value = F.when(F.col("slope").isNull(), F.col("last_value")).otherwise(
        F.col("level") + F.col("slope") * F.col("step"))
    return ahead.select(
        "game_id", "popularity_type", F.col("step").cast("bigint").alias("weeks_ahead"),
        F.date_from_unix_date((target_t * 7).cast("int")).alias("week_start"),
        F.greatest(value, F.lit(0.0)).alias("forecast_value"))


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def near_duplicate_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of games whose summaries are near copies (Jaccard >= 0.8)."""
    return near_duplicate_summaries_report(Catalog(spark, root).current("games"))


def rating_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predicted total rating for every current game (fitted on training games)."""
    games = Catalog(spark, root).current("games")
    model, _ = fit_rating_model(games)
    return predict_ratings(model, games)


def game_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of games by genres, themes, platforms and modes."""
    return feature_clusters_report(Catalog(spark, root).current("games"))


def popularity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Four-week popularity forecast per game and popularity type."""
    return popularity_forecast_report(read_table(spark, root, "popularity_primitives"))
