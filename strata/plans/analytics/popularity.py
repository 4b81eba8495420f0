"""Popularity time series: latest measurement, daily top 100, 7-day average.

Measurements are the distinct rows of ``popularity_primitives`` (re-sent
copies collapse); day = UTC date of ``calculated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.operators.current import keep_latest
from strata.tables import Catalog, read_table

DAILY_TOP_N = 100
MOVING_AVERAGE_DAYS = 7
LAUNCH_DAYS = 90
DAY_SECONDS = 86_400


def measurements(popularity: DataFrame) -> DataFrame:
    return popularity.dropDuplicates()


def _day(col: str = "calculated_at"):
    return F.to_date(epoch_timestamp(col))


def latest_per_game_type_report(popularity: DataFrame) -> DataFrame:
    """Per (game, popularity type) the measurement with the greatest
    ``calculated_at``, ties to the greatest id."""
    rows = measurements(popularity).select("game_id", "popularity_type", "id", "value",
                                           "calculated_at")
    latest = keep_latest(rows, ["game_id", "popularity_type"], ["calculated_at", "id"])
    return latest.select("game_id", "popularity_type", "id", "value",
                         epoch_timestamp("calculated_at").alias("calculated_at"))


def daily_top_report(popularity: DataFrame, n: int = DAILY_TOP_N) -> DataFrame:
    """Per (day, type) the games ranked by their highest value that day; rank <= n.

    Ties share a rank, so every game tied at the cut is kept.  ``rank() <= n``
    is planned as a WindowGroupLimit: each map task keeps its own top ranks
    per (day, type) before the shuffle.
    """
    daily = (measurements(popularity)
             .groupBy(_day().alias("day"), "popularity_type", "game_id")
             .agg(F.max("value").alias("day_value")))
    order = Window.partitionBy("day", "popularity_type").orderBy(F.col("day_value").desc())
    return (daily.withColumn("rank", F.rank().over(order))
            .where(F.col("rank") <= n)
            .select("day", "popularity_type", "game_id", "day_value",
                    F.col("rank").cast("bigint")))


def moving_average_report(popularity: DataFrame, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Trailing ``days``-day average of each game's daily mean value.

    Days without data are skipped (not counted as zero).  The window ranges
    over day numbers, so gaps are handled without generating missing days.
    """
    daily = (measurements(popularity)
             .groupBy("game_id", "popularity_type", _day().alias("day"))
             .agg(F.avg("value").alias("daily_mean")))
    frame = (Window.partitionBy("game_id", "popularity_type")
             .orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0))
    return daily.select("game_id", "popularity_type", "day", "daily_mean",
                        F.count(F.lit(1)).over(frame).cast("bigint").alias("days_in_window"),
                        F.avg("daily_mean").over(frame).alias("ma7"))


def game_as_of_report(popularity: DataFrame, games: DataFrame) -> DataFrame:
    """Every measurement with the game version that was valid when it was taken.

    A game has few versions, so each measurement meets those up to its time and
    keeps the latest; it stays, with NULLs, if there is none.
    """
    taken = popularity.select("id", "game_id", "popularity_type", "calculated_at", "value")
    version = F.struct(F.col("updated_at").alias("game_updated_at"), "total_rating", "total_rating_count",
                       "hypes")
    versions = games.select(F.col("id").alias("game"), version.alias("version"))
    valid = ((F.col("game_id") == F.col("game"))
             & (F.col("version.game_updated_at") <= F.col("calculated_at")))
    return (taken.join(versions, valid, "left").groupBy("id")
            .agg(*[F.first(c).alias(c) for c in taken.columns if c != "id"],
                 F.max_by("version", "version.game_updated_at").alias("version"))
            .select(*taken.columns, "version.*"))


def popularity_game_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Popularity measurements with the rating, votes and hype known at their time."""
    return game_as_of_report(read_table(spark, root, "popularity_primitives"),
                             read_table(spark, root, "games"))


def popularity_latest_per_game_type(spark: SparkSession, root: str) -> DataFrame:
    """Latest popularity measurement per game and popularity type."""
    return latest_per_game_type_report(read_table(spark, root, "popularity_primitives"))


def popularity_daily_top100(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 games per day and popularity type by their highest value."""
    return daily_top_report(read_table(spark, root, "popularity_primitives"))


def popularity_7day_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing average of each game's daily popularity."""
    return moving_average_report(read_table(spark, root, "popularity_primitives"))


def launch_window_report(popularity: DataFrame, games: DataFrame, days: int = LAUNCH_DAYS) -> DataFrame:
    """Per game and popularity type, measurements of the ``days`` before and after the first release.

    Copies of a measurement count once.  They are found among the few rows near a launch only.
    """
    launches = (games.where(F.col("first_release_date").isNotNull())
                .select(F.col("id").alias("game_id"), F.col("first_release_date").alias("launch")))
    since = F.col("calculated_at") - F.col("launch")
    near = (popularity.select("id", "game_id", "popularity_type", "value", "calculated_at").join(launches, "game_id")
            .where((since >= -days * DAY_SECONDS) & (since < days * DAY_SECONDS)).dropDuplicates(["id"]))
    before, after = F.when(since < 0, F.col("value")), F.when(since >= 0, F.col("value"))
    return (near.groupBy("game_id", "popularity_type")
            .agg(F.count(before).alias("before_count"), F.count(after).alias("after_count"),
                 F.avg(before).alias("before_mean"), F.avg(after).alias("after_mean"))
            .withColumn("change", F.when(F.col("before_mean") != 0, F.col("after_mean") / F.col("before_mean"))))


def launch_window_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Popularity in the 90 days before and after each game's first release."""
    return launch_window_report(read_table(spark, root, "popularity_primitives"), Catalog(spark, root).games)
