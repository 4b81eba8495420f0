"""Release-date analytics: yearly counts with subtotals, platform lag, exclusives,
per-game release footprint and per-franchise release cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.operators.bridge import explode_distinct_ids
from strata.tables import Catalog

SECONDS_PER_DAY = 86400


def platform_year_release_counts_report(release_dates: DataFrame) -> DataFrame:
    """Release rows and distinct games per (year, platform), per year and overall.

    One ROLLUP over (year, platform): grouping ids tell a NULL platform group
    apart from the yearly subtotal.  Partial aggregation runs below the
    rollup's expansion, so a hot platform is pre-aggregated per map task.
    """
    rows = (release_dates.where(F.col("y").isNotNull() & (F.col("y") > 0))
            .select(F.col("y").alias("release_year"), F.col("platform").alias("platform_id"),
                    "game"))
    out = rows.rollup("release_year", "platform_id").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("release_rows"),
        F.countDistinct("game").alias("distinct_games"))
    level = (F.when(F.col("gid") == 0, "platform").when(F.col("gid") == 1, "year")
             .otherwise("all"))
    return out.select(level.alias("level"), "release_year", "platform_id", "release_rows",
                      "distinct_games")


def platform_release_lag_report(release_dates: DataFrame) -> DataFrame:
    """Days from a game's first dated release to its first release on each platform."""
    first = (release_dates.where(F.col("date").isNotNull() & F.col("platform").isNotNull())
             .groupBy(F.col("game").alias("game_id"), F.col("platform").alias("platform_id"))
             .agg(F.min("date").alias("first_date")))
    # One row per (game, platform) here, so a game's window is bounded by
    # the number of platforms.
    game_first = F.min("first_date").over(Window.partitionBy("game_id"))
    return first.select(
        "game_id", "platform_id", epoch_timestamp("first_date").alias("first_release"),
        F.floor((F.col("first_date") - game_first) / SECONDS_PER_DAY).cast("bigint")
        .alias("lag_days"))


def region_exclusive_releases_report(release_dates: DataFrame, games: DataFrame) -> DataFrame:
    """Known games whose release rows carry exactly one distinct region."""
    per_game = (release_dates.where(F.col("release_region").isNotNull())
                .groupBy(F.col("game").alias("game_id"))
                .agg(F.min("release_region").alias("region_id"),
                     F.max("release_region").alias("max_region"),
                     F.count(F.lit(1)).alias("release_rows")))
    return (per_game.where(F.col("region_id") == F.col("max_region"))
            .join(games.select(F.col("id").alias("game_id")), "game_id", "left_semi")
            .select("game_id", "region_id", "release_rows"))


def game_release_footprint_report(release_dates: DataFrame, games: DataFrame) -> DataFrame:
    """Per known game with release rows: how widely and over how long it was released.

    release_rows counts the game's current release rows; platform_count and
    region_count the distinct non-NULL platforms and regions among them;
    first_release and last_release are its earliest and latest dated
    release; span_days the whole days between them (NULL without a date).
    One aggregate per game: partial aggregation folds a hot game's rows per
    map task before the shuffle, and the two distinct counts are planned
    as one expand-and-aggregate instead of two passes.
    """
    known = release_dates.join(games.select(F.col("id").alias("game")), "game", "left_semi")
    out = known.groupBy(F.col("game").alias("game_id")).agg(
        F.count(F.lit(1)).alias("release_rows"),
        F.countDistinct("platform").alias("platform_count"),
        F.countDistinct("release_region").alias("region_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return out.select(
        "game_id", "release_rows", "platform_count", "region_count",
        epoch_timestamp("first_date").alias("first_release"),
        epoch_timestamp("last_date").alias("last_release"),
        F.floor((F.col("last_date") - F.col("first_date")) / SECONDS_PER_DAY).cast("bigint")
        .alias("span_days"))


def franchise_release_cadence_report(franchises: DataFrame, games: DataFrame) -> DataFrame:
    """Per franchise with dated known titles: how often a new title comes out.

    A title is a known game listed by the franchise (each once) with a
    first_release_date.  dated_titles counts them; first_release and
    latest_release bound them; mean_gap_days is the average number of days
    between consecutive release days and max_gap_days the longest such gap.
    Both are NULL if all titles came out on one day.  The gaps are taken between distinct release days per
    franchise, so a franchise's window holds at most one row per calendar
    day however many titles share a day.
    """
    titles = (explode_distinct_ids(franchises, "games", "game_id",
                                   carry=[F.col("id").alias("franchise_id")])
              .join(games.where(F.col("first_release_date").isNotNull())
                    .select(F.col("id").alias("game_id"), "first_release_date"), "game_id"))
    titles = titles.withColumn(
        "day", F.floor(F.col("first_release_date") / SECONDS_PER_DAY).cast("bigint"))
    days = titles.select("franchise_id", "day").distinct()
    gaps = (days.select("franchise_id",
                        (F.col("day") - F.lag("day").over(
                            Window.partitionBy("franchise_id").orderBy("day"))).alias("gap"))
            .groupBy("franchise_id").agg(F.max("gap").alias("max_gap_days"),
                                         F.avg("gap").alias("mean_gap_days")))
    summary = titles.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("dated_titles"),
        F.min("first_release_date").alias("first_date"),
        F.max("first_release_date").alias("last_date"))
    return (summary.join(gaps, "franchise_id")
            .join(franchises.select(F.col("id").alias("franchise_id"),
                                    F.col("name").alias("franchise_name")), "franchise_id")
            .select("franchise_id", "franchise_name", "dated_titles",
                    epoch_timestamp("first_date").alias("first_release"),
                    epoch_timestamp("last_date").alias("latest_release"),
                    "mean_gap_days",
                    F.col("max_gap_days").cast("bigint")))


def platform_generation_lifecycle_report(release_dates: DataFrame, games: DataFrame,
                                         platforms: DataFrame) -> DataFrame:
    """Per platform generation: release years, distinct games, and the year with most of them.

    Platforms without a generation form one group.  Each game counts once per
    year and once overall, so its releases are first reduced to one row a year.
    """
    released = (release_dates.where(F.col("y") > 0)
                .join(games.select(F.col("id").alias("game")), "game", "left_semi")
                .join(platforms.select(F.col("id").alias("platform"), "generation"), "platform")
                .select("generation", "game", "y").distinct())
    years = released.groupBy("generation", "y").agg(F.count(F.lit(1)).alias("n"))
    spans = years.groupBy("generation").agg(
        F.min("y").alias("first_release_year"), F.max("y").alias("last_release_year"),
        F.max(F.struct("n", (-F.col("y")).alias("minus_y"))).alias("peak"))
    totals = (released.select("generation", "game").distinct()
              .groupBy(F.col("generation").alias("of")).agg(F.count(F.lit(1)).alias("games")))
    return (spans.join(totals, F.col("generation").eqNullSafe(F.col("of")))
            .select("generation", "first_release_year", "last_release_year", "games",
                    (-F.col("peak.minus_y")).alias("peak_year"), F.col("peak.n").alias("peak_year_games")))


def platform_year_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Release rows and distinct games per year and platform with subtotals."""
    return platform_year_release_counts_report(Catalog(spark, root).current("release_dates"))


def platform_release_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days after a game's first dated release that it reached each platform."""
    return platform_release_lag_report(Catalog(spark, root).current("release_dates"))


def region_exclusive_releases(spark: SparkSession, root: str) -> DataFrame:
    """Games released in exactly one region."""
    cat = Catalog(spark, root)
    return region_exclusive_releases_report(cat.current("release_dates"), cat.current("games"))


def game_release_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per game: release rows, distinct platforms and regions, first and last release."""
    cat = Catalog(spark, root)
    return game_release_footprint_report(cat.current("release_dates"), cat.current("games"))


def franchise_release_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Per franchise: dated titles, release span, mean and longest gap between titles."""
    cat = Catalog(spark, root)
    return franchise_release_cadence_report(cat.current("franchises"), cat.current("games"))


def platform_generation_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last release year, peak year and games of each platform generation."""
    cat = Catalog(spark, root)
    return platform_generation_lifecycle_report(
        cat.current("release_dates"), cat.current("games"), cat.current("platforms"))
