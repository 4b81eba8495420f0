"""The catalog's landing tables and their current-row views.

A landing folder holds one Parquet table per entity (``<root>/<name>.parquet``).
``Catalog`` reads them lazily and exposes, per table, the raw delivered rows
and the *current* rows (per key the greatest ``updated_at``; distinct rows for
tables without a change stamp).  The small named entities (genres, themes,
regions, ...) live together in ``lookups`` and are served per entity.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.current import keep_latest
from strata.session import apply_required_conf


@dataclass(frozen=True)
class TableSpec:
    """Key, change stamp and game reference of a landing table, and roles of its columns.

    ``times`` maps columns of epoch seconds to the names of their texts,
    ``rounded`` maps columns to the name and digits of their rounded values, and
    ``durations`` are columns of seconds that silver also gives in hours.
    """
    name: str
    keys: tuple[str, ...] = ("id",)
    sequence: str | None = "updated_at"
    game_ref: str | None = None
    times: Mapping[str, str] = field(default_factory=lambda: dict(STAMPS))
    rounded: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    durations: tuple[str, ...] = ()


def _texts(*columns: str) -> dict[str, str]:
    return {**STAMPS, **{c: f"{c}_ts" for c in columns}}


STAMPS = {"created_at": "created_at_ts", "updated_at": "updated_at_ts"}

# The twelve landing entities of the catalog, in load order.
TABLES: dict[str, TableSpec] = {spec.name: spec for spec in [
    TableSpec("games", times=_texts("first_release_date"),
              rounded={c: (f"{c}_fr", 2) for c in ("rating", "total_rating", "aggregated_rating")}),
    TableSpec("release_dates", game_ref="game", times={**STAMPS, "date": "release_date_ts"}),
    TableSpec("popularity_primitives", game_ref="game_id", times=_texts("calculated_at"),
              rounded={"value": ("popularity_value", 4)}),
    TableSpec("language_supports", game_ref="game"),
    TableSpec("involved_companies", game_ref="game"),
    TableSpec("companies", times=_texts("start_date", "change_date")),
    TableSpec("game_time_to_beats", game_ref="game_id", durations=("normally", "hastily", "completely")),
    TableSpec("multiplayer_modes", sequence=None, game_ref="game", times={}),
    TableSpec("age_ratings", sequence=None, times={}),
    TableSpec("franchises"),
    TableSpec("platforms"),
    TableSpec("lookups", keys=("entity", "id")),
]}


def table_spec(name: str) -> TableSpec:
    """A table's declaration; one that isn't declared has an id and change stamps."""
    return TABLES.get(name) or TableSpec(name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All delivered rows of one landing table, in a session that renders times in UTC."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(root, name))


def current_rows(df: DataFrame, name: str) -> DataFrame:
    """Current rows of a landing table given its delivered rows."""
    spec = table_spec(name)
    return keep_latest(df, spec.keys, spec.sequence)


class Catalog:
    """Lazy access to the raw and current rows of a landing folder.

    Each view is a DataFrame plan built once per catalog; nothing is read
    until an action runs, and unused columns are pruned from the scans.
    """

    def __init__(self, spark: SparkSession, root: str, delivered: Mapping[str, DataFrame] | None = None):
        """``delivered`` gives the rows of some tables in place of those in the folder."""
        self.spark = spark
        self.root = root
        self._delivered = delivered or {}
        self._current: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self._delivered:
            return self._delivered[name]
        return read_table(self.spark, self.root, name)

    def current(self, name: str) -> DataFrame:
        if name not in self._current:
            self._current[name] = current_rows(self.raw(name), name)
        return self._current[name]

    def lookup(self, entity: str) -> DataFrame:
        """Current (id, name, description) rows of one named entity."""
        return (self.current("lookups")
                .where(F.col("entity") == entity)
                .select("id", "name", "description"))

    @cached_property
    def games(self) -> DataFrame:
        return self.current("games")

    @cached_property
    def platforms(self) -> DataFrame:
        return self.current("platforms")


class PublishedCatalog:
    """Access to published silver tables (already one current row per key).

    Same interface as ``Catalog``: ``current(name)`` reads the silver table
    ``<root>/<name>``; ``lookup(entity)`` reads the entity's rows of ``lookups``.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_required_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def lookup(self, entity: str) -> DataFrame:
        return (self.current("lookups").where(F.col("entity") == entity)
                .select("id", "name", "description"))
