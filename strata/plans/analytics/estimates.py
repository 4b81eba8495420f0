"""Approximate answers with bounded error from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.bridge import explode_distinct_ids
from strata.tables import Catalog

# DataSketches HLL with 2^14 buckets: relative standard error about 0.8 %,
# so a 5 % error is over six standard errors.  Small groups stay in the
# sketch's coupon list / set modes, which are exact in practice (26-bit
# coupons), unlike HyperLogLog++ registers where two games can collide.
DISTINCT_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Heavy platforms: report shares >= 2 % (never < 1 %), estimates within 0.5 %.
HEAVY_SHARE = 0.02
LIGHT_SHARE = 0.01
HEAVY_COUNTERS = 4096


def distinct_games_per_platform_year_report(release_dates: DataFrame) -> DataFrame:
    rows = release_dates.where((F.col("y") > 0) & F.col("platform").isNotNull())
    return (rows.groupBy(F.col("platform").alias("platform_id"),
                         F.col("y").alias("release_year"))
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("game", DISTINCT_LG_K)))
                 .cast("bigint").alias("distinct_games_est")))


def rating_quantiles_by_genre_report(games: DataFrame, genres: DataFrame) -> DataFrame:
    rated = games.where(F.col("total_rating").isNotNull())
    values = (explode_distinct_ids(rated, "genres", "genre_id", carry=["total_rating"])
              .join(genres.select(F.col("id").alias("genre_id")), "genre_id", "left_semi"))
    q = F.percentile_approx("total_rating", list(QUANTILES), QUANTILE_ACCURACY)
    out = values.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("genre_id", "n", *[F.col("q")[i].alias(f"p{int(p * 100)}")
                                         for i, p in enumerate(QUANTILES)])


def heavy_platforms_report(release_dates: DataFrame) -> DataFrame:
    """Platforms with a large share of release rows, from a summary of the most frequent ones.

    At most 1 / ``HEAVY_SHARE`` platforms can have that share, and the summary's
    counts are off by less than its rows over a third of ``HEAVY_COUNTERS``.
    """
    rows = release_dates.where(F.col("platform").isNotNull())
    top = F.expr(f"approx_top_k(platform, {int(1 / LIGHT_SHARE)}, {HEAVY_COUNTERS})")
    found = rows.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (found.select("n", F.explode("top").alias("p"))
            .where(F.col("p.count") >= (HEAVY_SHARE + LIGHT_SHARE) / 2 * F.col("n"))
            .select(F.col("p.item").alias("platform_id"), F.col("p.count").alias("estimated_rows")))


def approx_distinct_games_per_platform_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct games released per platform and year."""
    return distinct_games_per_platform_year_report(Catalog(spark, root).current("release_dates"))


def approx_rating_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rating quartiles and 90th percentile per genre."""
    cat = Catalog(spark, root)
    return rating_quantiles_by_genre_report(cat.current("games"), cat.lookup("genres"))


def approx_heavy_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Platforms carrying the most release rows, from a small-memory summary."""
    return heavy_platforms_report(Catalog(spark, root).current("release_dates"))
