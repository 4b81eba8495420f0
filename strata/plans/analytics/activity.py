"""How many games are active, from stored daily summaries that can be united and intersected.

Each popularity type and day has one theta sketch of the games measured then.  Any
range of days is answered from the sketches alone; the measurements aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.sinks.tables import work_path
from strata.tables import read_table

#: Sketches are exact up to 2^14 games; beyond, their standard error is 0.8 %.
LG_ENTRIES = 14
WINDOW_DAYS = 28


def daily_games(popularity: DataFrame) -> DataFrame:
    """One summary of the measured games per popularity type and day."""
    return (popularity.groupBy("popularity_type", F.to_date(epoch_timestamp("calculated_at")).alias("day"))
            .agg(F.theta_sketch_agg("game_id", LG_ENTRIES).alias("games")))


def _last_days(daily: DataFrame, days: int) -> DataFrame:
    """Per type and day the games of the last ``days`` days, also for days without measurements.

    The calendar is cut into blocks of ``days`` days.  A range of that length is the end
    of one block and the start of the next, so running unions from both sides of each
    block give every range with one more union, however long it is.
    """
    span = daily.groupBy("popularity_type").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("popularity_type", F.explode(
        F.sequence(F.date_sub("first", days), F.date_add("last", days))).alias("day"))
    block = F.floor(F.unix_date("day") / days)
    filled = calendar.join(daily, ["popularity_type", "day"], "left").withColumn("block", block)
    within = Window.partitionBy("popularity_type", "block")
    running = filled.select(
        "popularity_type", "day",
        F.theta_union_agg("games", LG_ENTRIES).over(within.orderBy("day")).alias("start"),
        F.theta_union_agg("games", LG_ENTRIES).over(within.orderBy(F.desc("day"))).alias("end"))
    ends = running.select("popularity_type", F.date_add("day", days - 1).alias("day"), "end")
    both = running.drop("end").join(ends, ["popularity_type", "day"], "left")
    return both.select("popularity_type", "day",
                       F.when(F.col("end").isNull(), F.col("start"))
                       .otherwise(F.theta_union("start", "end", LG_ENTRIES)).alias("games"))


def active_games_report(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Games measured in the last ``days`` days, and those of them measured in the ``days`` before too."""
    active = _last_days(daily, days)
    before = active.select("popularity_type", F.date_add("day", days).alias("day"), F.col("games").alias("earlier"))
    returning = F.theta_sketch_estimate(F.theta_intersection("games", "earlier"))
    return (daily.select("popularity_type", "day").join(active, ["popularity_type", "day"])
            .join(before, ["popularity_type", "day"], "left")
            .select("popularity_type", "day",
                    F.theta_sketch_estimate("games").alias("active_games_est"),
                    F.when(F.col("earlier").isNull(), F.lit(0)).otherwise(returning).cast("bigint")
                    .alias("returning_games_est")))


def popularity_active_games_28d(spark: SparkSession, root: str) -> DataFrame:
    """Store daily summaries of the measured games, and count active and returning games from them."""
    path = work_path(spark, "daily-games")
    daily_games(read_table(spark, root, "popularity_primitives")).write.parquet(path)
    return active_games_report(spark.read.parquet(path))
