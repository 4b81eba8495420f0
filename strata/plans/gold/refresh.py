"""Gold marts that are kept up to date delivery by delivery.

A delivery of games can change only some rows of each mart.  ``REACH`` tells which:
the companies that worked on a delivered game, the genres it has or had, the months
it came out in.  Only these rows are computed again, from the inputs that they need,
and compared with what is stored.

A stored mart is its first full build followed by sets of changes.  A set holds the new
rows of each changed id, or a mark that the id has gone.  Other rows are never
written again, so they keep the stamp of the run that made them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import MART_NAMES
from strata.plans.gold.marts import build_mart
from strata.sinks.tables import published, with_stamp, work_path
from strata.sinks.versions import data_folders, publish, write_folder
from strata.tables import Catalog

STAMP = "_gold_created_at"
GONE = "_gone"
#: Marts that are written at the same time.
AT_ONCE = 4


@dataclass(frozen=True)
class Reach:
    """Which rows of a mart the delivered games can change.

    ``keys`` finds them, given the catalog and the ids of the games.  They are values
    of the columns ``gold`` of the mart, and of ``columns`` of the input that decides
    which rows the mart has: a table, or an entity of the lookups.
    """
    gold: tuple[str, ...]
    source: str
    columns: tuple[str, ...]
    keys: Callable[[Any, DataFrame], DataFrame]


def _of_games(table: str, game: str, *columns: str) -> Callable[[Any, DataFrame], DataFrame]:
    """Values of ``columns`` in the current rows of ``table`` about the games."""
    return lambda catalog, games: catalog.current(table).join(
        games, F.col(game) == games["game_id"], "left_semi").select(*columns)


def _listed(column: str) -> Callable[[Any, DataFrame], DataFrame]:
    """What any version of the games lists in ``column``, also what later versions dropped."""
    return lambda catalog, games: catalog.raw("games").join(
        games, F.col("id") == games["game_id"], "left_semi").select(F.explode(column))


def _listing(catalog: Any, games: DataFrame) -> DataFrame:
    """Franchises that list any of the games."""
    titles = catalog.current("franchises").select("id", F.explode("games").alias("title"))
    return titles.join(games, F.col("title") == games["game_id"], "left_semi").select("id")


_BY_GAME = Reach(("game_id",), "games", ("id",), lambda catalog, games: games)

REACH = {
    "company_scorecard": Reach(("company_id",), "involved_companies", ("company",),
                               _of_games("involved_companies", "game", "company")),
    "engine_adoption_trends": Reach(("engine_id",), "game_engines", ("id",), _listed("game_engines")),
    "franchise_performance": Reach(("franchise_id",), "franchises", ("id",), _listing),
    "game_catalog_enriched": _BY_GAME,
    "game_content_scoring": _BY_GAME,
    "genre_popularity_analysis": Reach(("genre_id",), "genres", ("id",), _listed("genres")),
    "localization_coverage": _BY_GAME,
    "multiplayer_insights": _BY_GAME,
    "platform_market_share": Reach(("platform_id",), "platforms", ("id",), _listed("platforms")),
    "release_timeline": Reach(("release_year", "release_month"), "release_dates", ("y", "m"),
                              _of_games("release_dates", "game", "y", "m")),
}


def _among(rows: DataFrame, columns: tuple[str, ...], keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``columns`` are one of ``keys``; null equals null."""
    same: Column = reduce(and_, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(columns, keys.columns, strict=True)])
    return rows.join(keys, same, "left_semi")


class _Narrowed:
    """A catalog whose ``source`` has only the rows that lead to certain rows of a mart."""

    def __init__(self, catalog: Any, reach: Reach, keys: DataFrame):
        self.catalog, self.reach, self.keys = catalog, reach, keys

    def _rows(self, name: str, rows: DataFrame) -> DataFrame:
        return _among(rows, self.reach.columns, self.keys) if name == self.reach.source else rows

    def current(self, name: str) -> DataFrame:
        return self._rows(name, self.catalog.current(name))

    def lookup(self, entity: str) -> DataFrame:
        return self._rows(entity, self.catalog.lookup(entity))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored mart: of each id, those of the last set that tells of it."""
    folders = data_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no mart has been published at {path}")
    rows = spark.read.parquet(folders[0])
    if len(folders) == 1:
        return rows
    sets = [spark.read.parquet(f).withColumn("_set", F.lit(i)) for i, f in enumerate(folders[1:])]
    changed = reduce(DataFrame.unionByName, sets)
    last = changed.groupBy("id").agg(F.max("_set").alias("_set"))
    current = changed.join(last, ["id", "_set"], "left_semi").where(~F.col(GONE))
    return rows.join(last, "id", "left_anti").select(*rows.columns).unionByName(current.select(*rows.columns))


def publish_mart(catalog: Any, mart: str, path: str) -> None:
    """Build a mart in full and publish it in place of what is stored."""
    rows = with_stamp(build_mart(catalog, mart), STAMP)
    publish(catalog.spark, path, [write_folder(rows, path)])


def fold_changes(spark: SparkSession, path: str) -> None:
    """Write the stored rows anew without their history, once many sets slow reading down."""
    publish(spark, path, [write_folder(read_mart(spark, path), path)])


def _by_id(rows: DataFrame, name: str) -> DataFrame:
    """All rows of each id in one sorted list, so that repeats count and order doesn't."""
    return rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias(name))


def refresh_mart(catalog: Any, mart: str, games: DataFrame, path: str) -> DataFrame:
    """Bring a stored mart up to date after a delivery of ``games`` (``game_id``).

    ``catalog`` has the delivered rows already.  Returns (id, change): ``added``,
    ``updated`` or ``removed``.  Without any change nothing is written.
    """
    spark, reach = catalog.spark, REACH[mart]
    named = [f"_key_{c}" for c in reach.columns]
    keys = published(reach.keys(catalog, games).toDF(*named).distinct(), work_path(spark, "reach"))
    rows = build_mart(_Narrowed(catalog, reach, keys), mart)
    stored = _among(read_mart(spark, path), reach.gold, keys).select(*rows.columns)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("updated")
    changes = published(
        _by_id(stored, "old").join(_by_id(rows, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        .select("id", change.alias("change"), "new"), work_path(spark, "changes"))
    if not changes.isEmpty():
        told = changes.select("id", F.explode_outer("new").alias("row"))
        others = [F.col(f"row.{c}").alias(c) for c in rows.columns if c != "id"]
        folder = write_folder(with_stamp(told.select("id", *others, F.col("row").isNull().alias(GONE)), STAMP), path)
        publish(spark, path, [*data_folders(spark, path), folder])
    return changes.select("id", "change")


def publish_marts(catalog: Any, root: str) -> None:
    """All ten marts in full, each in its folder below ``root``."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(lambda mart: publish_mart(catalog, mart, f"{root}/{mart}"), MART_NAMES))


def refresh_marts(catalog: Catalog, delivered: DataFrame, root: str) -> DataFrame:
    """Bring all ten marts below ``root`` up to date after ``delivered`` games rows.

    Returns (mart, id, change) of every gold row that was added, updated or removed.
    The same delivery may come again: then nothing changes.
    """
    ids = delivered.select(F.col("id").alias("game_id")).distinct()
    games = published(ids, work_path(catalog.spark, "delivered-games"))
    with ThreadPoolExecutor(AT_ONCE) as pool:
        changes = list(pool.map(lambda mart: refresh_mart(catalog, mart, games, f"{root}/{mart}"), MART_NAMES))
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(mart).alias("mart"), F.col("id").cast("string").alias("id"), "change")
        for mart, found in zip(MART_NAMES, changes, strict=True)])
