"""Version history: late arrivals, validity intervals, first-to-latest change."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.operators.current import keep_latest
from strata.operators.position import with_file_position
from strata.session import checkpoint_dir
from strata.sinks.merge import merge_latest, read_keyed_table
from strata.sinks.tables import path_exists, work_path
from strata.tables import Catalog, read_table

# Rows per position chunk of the late-arrival scan; a key's running maximum
# is computed inside chunks and carried between them, so no task has to
# walk all rows of a hot key.
POSITION_CHUNK = 1 << 20


def late_versions_report(rows: DataFrame, chunk: int = POSITION_CHUNK) -> DataFrame:
    """Rows whose id had a greater ``updated_at`` earlier in file order.

    ``rows`` has ``id``, ``updated_at`` and ``position``.  The running maximum
    of earlier rows is split in two: the maximum over earlier chunks of the
    same id (a window over one row per (id, chunk)) and the running maximum
    inside the row's chunk (a window over at most ``chunk`` rows).
    """
    r = rows.select("id", "updated_at", "position",
                    (F.col("position") / F.lit(chunk)).cast("bigint").alias("chunk"))
    chunk_max = r.groupBy("id", "chunk").agg(F.max("updated_at").alias("chunk_max"))
    before = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("id", "chunk", F.max("chunk_max").over(before).alias("carried"))
    inside = (Window.partitionBy("id", "chunk").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = (r.withColumn("inside", F.max("updated_at").over(inside))
               .join(carried, ["id", "chunk"]))
    newer = F.greatest("inside", "carried")
    return (scanned.where(newer > F.col("updated_at"))
            .select("id", "updated_at", newer.alias("newer_updated_at"), "position"))


def scd2_history_report(companies: DataFrame) -> DataFrame:
    """One row per company version with its validity interval."""
    versions = companies.select("id", "updated_at", "name", "status", "parent").dropDuplicates(
        ["id", "updated_at"])
    order = Window.partitionBy("id").orderBy("updated_at")
    valid_from = epoch_timestamp("updated_at")
    return versions.select(
        "id", F.row_number().over(order).cast("bigint").alias("version"), "name", "status",
        "parent", valid_from.alias("valid_from"),
        F.lead(valid_from).over(order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


HISTORY_KEYS = ("id", "valid_from")
_VERSION = ("id", "updated_at", "name", "status", "parent")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path``: every version with its interval."""
    return read_keyed_table(spark, path, HISTORY_KEYS, "_merged_at").drop("_merged_at", "updated_at")


def merge_history(spark: SparkSession, companies: DataFrame, path: str, delivery: str) -> None:
    """Merge the versions of a delivery into the history table at ``path``.

    The history of each delivered id is written anew, which closes the interval
    before a new version, also where that arrives after a later one.  All other
    ids stay as they are.  The same delivery may be merged again.
    """
    versions = companies.select(*_VERSION)
    if path_exists(spark, path):
        known = read_keyed_table(spark, path, HISTORY_KEYS, "_merged_at").select(*_VERSION)
        versions = versions.unionByName(known.join(versions.select("id").distinct(), "id", "left_semi"))
    rows = (scd2_history_report(versions)
            .withColumn("updated_at", F.unix_seconds("valid_from"))
            .withColumn("_merged_at", F.lit(time.time_ns())))
    # The table is read and written at once, so the new rows are settled first.
    checkpoint_dir(spark)
    merge_latest(rows.checkpoint(), path, HISTORY_KEYS, "_merged_at", delivery)


def version_change_report(games: DataFrame) -> DataFrame:
    """Per game with two or more versions: count, first/last stamp and rating change."""
    versions = games.select("id", "updated_at", "total_rating").dropDuplicates(["id", "updated_at"])
    stats = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min_by(F.struct("total_rating"), "updated_at").alias("first"),
        F.max_by(F.struct("total_rating"), "updated_at").alias("last"))
    return (stats.where(F.col("versions") >= 2)
            .select("id", "versions", "first_updated_at", "last_updated_at",
                    F.col("first.total_rating").alias("first_total_rating"),
                    F.col("last.total_rating").alias("last_total_rating"),
                    (F.col("last.total_rating") - F.col("first.total_rating"))
                    .alias("rating_change")))


def late_game_versions(spark: SparkSession, root: str) -> DataFrame:
    """Game versions that arrived after a newer version of the same game."""
    games = read_table(spark, root, "games")
    return late_versions_report(with_file_position(games))


def companies_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full change history of companies as validity intervals, kept as a history table."""
    path = work_path(spark, "companies-history")
    merge_history(spark, read_table(spark, root, "companies"), path, "1")
    return read_history(spark, path)


def game_version_history(spark: SparkSession, root: str) -> DataFrame:
    """How each re-delivered game changed between its first and latest version."""
    return version_change_report(read_table(spark, root, "games"))


def market_share_history_report(games: DataFrame, platforms: DataFrame) -> DataFrame:
    """Games and mean ratings per platform as known at the end of each year.

    A game's version holds from the year it came until the year of a newer one.  So it
    is added to its platforms' sums in the first and taken off in the second, and
    running sums give every year without listing all known games for each.
    """
    year = F.year(epoch_timestamp("updated_at")).cast("bigint")
    versions = keep_latest(games.select("id", "platforms", "rating", "aggregated_rating", "updated_at",
                                        year.alias("year")), ["id", "year"], "updated_at")
    until = F.lead("year").over(Window.partitionBy("id").orderBy("year"))
    turns = F.array(F.struct(F.col("year"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("year"), F.lit(-1).alias("sign")))
    # Ratings are summed as whole numbers of 2^-40, so that what is taken off leaves nothing behind.
    exact = {c: (F.col(c) * 2.0**40).cast("decimal(38,0)") for c in ("rating", "aggregated_rating")}
    listed = (versions.withColumn("until", until).where(F.size("platforms") > 0)
              .select("id", "year", "until", *[e.alias(c) for c, e in exact.items()],
                      F.explode("platforms").alias("platform_id"))
              .groupBy("id", "year", "until", "platform_id", *exact).agg(F.count(F.lit(1)).alias("times"))
              .select("platform_id", "times", *exact, F.inline(turns)).where(F.col("year").isNotNull()))
    weight = F.col("sign") * F.col("times")
    sums = {"games": F.sum("sign")}
    for c in exact:
        sums[f"{c}_n"] = F.sum(F.when(F.col(c).isNotNull(), weight))
        sums[f"{c}_sum"] = F.sum(F.col(c) * weight)
    changes = listed.groupBy("platform_id", "year").agg(*[s.alias(n) for n, s in sums.items()])
    years = games.agg(F.sequence(F.min(year), F.max(year))).scalar()
    grid = platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform_name"),
                            F.explode(years).alias("year"))
    so_far = Window.partitionBy("platform_id").orderBy("year")
    known = (grid.join(changes, ["platform_id", "year"], "left")
             .select("year", "platform_id", "platform_name", *[F.sum(n).over(so_far).alias(n) for n in sums]))

    def mean(c: str) -> Column:
        total = F.col(f"{c}_sum").cast("double") / 2.0**40
        return F.when(F.col(f"{c}_n") > 0, total / F.col(f"{c}_n"))

    return known.select("year", "platform_id", "platform_name",
                        F.coalesce("games", F.lit(0)).cast("bigint").alias("total_games"),
                        mean("rating").alias("avg_user_rating"), mean("aggregated_rating").alias("avg_critic_rating"))


def platform_market_share_history(spark: SparkSession, root: str) -> DataFrame:
    """What the platform market-share mart would have said at each past year-end."""
    catalog = Catalog(spark, root)
    return market_share_history_report(catalog.raw("games"), catalog.platforms)
