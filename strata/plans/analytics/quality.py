"""Data-quality checks: delivery report, orphan references, release quarantine.

All checks are aggregates or anti-joins planned by Spark; the only values
brought to the driver are the handful of counts of the non-null gate.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.silver.refine import refine
from strata.sinks.tables import published, work_path
from strata.tables import TABLES, Catalog, read_table

# Columns each landing table promises never to leave NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "games": ("checksum", "created_at", "id", "slug", "updated_at", "url"),
    "release_dates": ("checksum", "created_at", "date_format", "game", "human", "id",
                      "updated_at"),
    "popularity_primitives": ("calculated_at", "checksum", "created_at", "game_id", "id",
                              "popularity_type", "updated_at", "value"),
    "language_supports": ("checksum", "created_at", "game", "id", "updated_at"),
    "involved_companies": ("checksum", "company", "created_at", "game", "id", "updated_at"),
    "companies": ("checksum", "created_at", "id", "slug", "updated_at", "url"),
    "game_time_to_beats": ("checksum", "count", "created_at", "game_id", "id", "updated_at"),
    "multiplayer_modes": ("checksum", "game", "id"),
    "age_ratings": ("checksum", "id", "rating_category"),
    "franchises": ("checksum", "created_at", "id", "name", "slug", "updated_at", "url"),
    "platforms": ("checksum", "created_at", "id", "name", "slug", "updated_at"),
    "lookups": ("created_at", "entity", "id", "updated_at"),
}


class RequiredColumnViolation(ValueError):
    """A promised non-null column holds NULL."""


def _per_key(table: str, raw: DataFrame) -> DataFrame:
    """One row per current record of a landing table, from one pass over its rows.

    The delivered rows are first grouped by key, stamp and a 128-bit digest of
    the whole row, so texts aren't shuffled; re-sent copies fold before the
    shuffle.  Tables with a change stamp are then grouped by key: the
    key's distinct versions are counted and the current version's game
    reference is taken with ``max_by``.  Tables without one keep the
    distinct rows as current rows.  NULL counts of the promised columns ride
    along as sums of multiplicities.
    """
    spec = TABLES[table]
    order = [spec.sequence] if spec.sequence else []
    same = [*spec.keys, *order, F.md5(F.to_json(F.struct(*raw.columns)).cast("binary")).alias("__row")]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in REQUIRED_COLUMNS[table]]
    ref = [F.first(spec.game_ref).alias("__ref")] if spec.game_ref else []
    rows = (raw.groupBy(*same).agg(F.count(F.lit(1)).alias("__mult"), *nulls, *ref)
            .drop("__row").withColumn("__versions", F.lit(1)))
    if not spec.sequence:
        return rows
    aggs = [F.sum("__mult").alias("__mult"), F.count(F.lit(1)).alias("__versions")]
    aggs += [F.sum(f"__null_{c}").alias(f"__null_{c}") for c in REQUIRED_COLUMNS[table]]
    if spec.game_ref:
        aggs.append(F.max_by("__ref", spec.sequence).alias("__ref"))
    return rows.groupBy(*spec.keys).agg(*aggs)


def _table_summary(table: str, per_key: DataFrame, known_games: DataFrame) -> DataFrame:
    """One row: the table's checks and its promised columns' NULL counts."""
    if TABLES[table].game_ref:
        per_key = per_key.join(known_games, F.col("__ref") == F.col("__game"), "left")
        orphans = F.count_if(F.col("__ref").isNotNull() & F.col("__known").isNull())
    else:
        orphans = None
    totals = per_key.agg(
        F.sum("__mult").alias("delivered"), F.sum("__versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("current"),
        *[F.sum(f"__null_{c}").alias(f"__null_{c}") for c in REQUIRED_COLUMNS[table]],
        *([orphans.alias("orphans")] if orphans is not None else []))

    def check(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"),
                        F.coalesce(value, F.lit(0)).cast("bigint").alias("value"))

    checks = [check("delivered_rows", F.col("delivered")),
              check("exact_duplicates", F.col("delivered") - F.col("distinct_rows")),
              check("superseded_versions", F.col("distinct_rows") - F.col("current")),
              check("current_rows", F.col("current"))]
    if orphans is not None:
        checks.append(check("orphan_game", F.col("orphans")))
    null_counts = [F.struct(F.lit(c).alias("column"),
                            F.coalesce(F.col(f"__null_{c}"), F.lit(0)).cast("bigint")
                            .alias("nulls"))
                   for c in REQUIRED_COLUMNS[table]]
    return totals.select(F.lit(table).alias("table_name"), F.array(*checks).alias("checks"),
                         F.array(*null_counts).alias("null_counts"))


def table_summaries(cat: Catalog) -> DataFrame:
    """(table_name, checks, null_counts): one row per landing table.

    Each table is read once for its checks.  The known games (the target of
    the orphan checks) are the distinct ids of the games table, since every
    delivered id has exactly one current row: a one-column scan.
    """
    known_games = (cat.raw("games").select(F.col("id").alias("__game")).distinct()
                   .withColumn("__known", F.lit(True)))
    out = None
    for table in TABLES:
        per_key = _per_key(table, cat.raw(table))
        part = _table_summary(table, per_key, known_games)
        out = part if out is None else out.unionByName(part)
    return out


def report_from_summaries(summaries: DataFrame) -> DataFrame:
    """(table_name, check_name, value) rows of the table summaries."""
    return (summaries.select("table_name", F.explode("checks").alias("c"))
            .select("table_name", "c.check_name", "c.value"))


def null_violations(summaries: DataFrame) -> list[tuple[str, str, int]]:
    """(table, column, NULL rows) for every promised column holding NULL.

    Brings at most one row per promised column to the driver.
    """
    bad = (summaries.select("table_name", F.explode("null_counts").alias("n"))
           .where(F.col("n.nulls") > 0)
           .select("table_name", "n.column", "n.nulls").collect())
    return [(r[0], r[1], r[2]) for r in bad]


# Reference links checked for orphans: (child table, column, parent table, kind).
ORPHAN_LINKS = (
    ("release_dates", "game", "games", "scalar"),
    ("release_dates", "platform", "platforms", "scalar"),
    ("involved_companies", "game", "games", "scalar"),
    ("involved_companies", "company", "companies", "scalar"),
    ("multiplayer_modes", "platform", "platforms", "scalar"),
    ("games", "genres", "lookups:genres", "array"),
    ("games", "age_ratings", "age_ratings", "array"),
)


def orphan_reference_report_frame(cat: Catalog) -> DataFrame:
    """Current records whose non-NULL reference names no known record."""
    out = None
    for child, column, parent, kind in ORPHAN_LINKS:
        if parent.startswith("lookups:"):
            parent_ids = cat.lookup(parent.split(":", 1)[1]).select("id")
        else:
            parent_ids = cat.current(parent).select("id")
        rows = cat.current(child)
        if kind == "array":
            refs = rows.select(F.col("id").alias("child_id"),
                               F.explode(F.array_distinct(column)).alias("missing_value"))
        else:
            refs = rows.select(F.col("id").alias("child_id"),
                               F.col(column).alias("missing_value"))
        orphans = (refs.where(F.col("missing_value").isNotNull())
                   .join(parent_ids.withColumnRenamed("id", "missing_value"), "missing_value",
                         "left_anti")
                   .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                           "child_id", "missing_value")
                   .dropDuplicates())
        out = orphans if out is None else out.unionByName(orphans)
    return out


MONTH_RANGE = (1, 12)


def classify_release_dates(release_dates: DataFrame, games: DataFrame,
                           platforms: DataFrame) -> DataFrame:
    """Current release rows with the first failing rule as ``reject_reason``.

    Rules in order: unknown_game, unknown_platform, missing_year, bad_month;
    NULL when all pass.
    """
    known_games = games.select(F.col("id").alias("game"), F.lit(True).alias("_game_ok"))
    known_platforms = platforms.select(F.col("id").alias("platform"),
                                       F.lit(True).alias("_platform_ok"))
    rows = (release_dates.select("id", "game", "platform", "y", "m")
            .join(known_games, "game", "left")
            .join(known_platforms, "platform", "left"))
    lo, hi = MONTH_RANGE
    reason = (F.when(F.col("_game_ok").isNull(), "unknown_game")
              .when(F.col("platform").isNotNull() & F.col("_platform_ok").isNull(),
                    "unknown_platform")
              .when(F.col("y").isNull() | (F.col("y") <= 0), "missing_year")
              .when(F.col("m").isNotNull() & ~F.col("m").between(lo, hi), "bad_month"))
    return rows.select("id", "game", "platform", "y", "m", reason.alias("reject_reason"))


def write_release_quarantine(cat: Catalog, silver_path: str, quarantine_path: str) -> DataFrame:
    """Valid release rows to silver, rejected ones with their reason to a quarantine table.

    Returns the verdict on every row, as both tables hold it.
    """
    current = cat.current("release_dates")
    verdict = classify_release_dates(current, cat.current("games"), cat.current("platforms"))
    tagged = current.join(verdict.select("id", "reject_reason"), "id")
    valid = refine(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"), "release_dates")
    columns = ["id", "game", "platform", "y", "m"]
    passed = published(valid, silver_path).select(*columns, F.lit(None).cast("string").alias("reject_reason"))
    rejected = published(tagged.where(F.col("reject_reason").isNotNull()), quarantine_path)
    return passed.unionByName(rejected.select(*columns, "reject_reason"))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows, duplicates, superseded versions and orphans per table.

    Raises ``RequiredColumnViolation`` if a promised column holds NULL.
    """
    # The summaries are twelve small rows; they are cached so the NULL gate
    # and the report share one pass over the landing tables.
    summaries = table_summaries(Catalog(spark, root)).cache()
    bad = null_violations(summaries)
    if bad:
        summaries.unpersist()
        detail = ", ".join(f"{t}.{c}: {n}" for t, c, n in bad)
        raise RequiredColumnViolation(f"NULL in promised columns: {detail}")
    return published(report_from_summaries(summaries), work_path(spark, "quality-report"))


#: Delays are ranked in spans of this many seconds.
DELAY_SPAN = 1 << 16


def _delay_ranks(delays: DataFrame) -> DataFrame:
    """Per table the exact delays at each percentage, from ``table_name`` and ``delay`` of every row.

    Rows are counted per delay.  The sums of wide spans of delays then tell how many
    rows come before each span, so that every span is ranked on its own.
    """
    counts = (delays.where(F.col("delay").isNotNull()).groupBy("table_name", "delay")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.floor(F.col("delay") / DELAY_SPAN)))
    in_order = Window.partitionBy("table_name").orderBy("span")
    spans = (counts.groupBy("table_name", "span").agg(F.sum("n").alias("in_span"))
             .select("table_name", "span", (F.sum("in_span").over(in_order) - F.col("in_span")).alias("before"),
                     F.sum("in_span").over(Window.partitionBy("table_name")).alias("total")))
    within = Window.partitionBy("table_name", "span").orderBy("delay")
    ranked = (counts.join(spans, ["table_name", "span"])
              .withColumn("up_to", F.col("before") + F.sum("n").over(within)))
    return ranked.groupBy("table_name").agg(
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("delay"))).alias(f"delay_p{p}")
          for p in (50, 90, 99)],
        F.max("delay").alias("delay_max"))


def arrival_lag_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per landing table: how many rows were re-sent, and how late its rows arrive.

    The delay runs from creation to the update that was delivered; measurements
    are created when they arrive, so theirs runs from when they were taken.
    """
    sizes, delays = [], []
    for table, rows in tables.items():
        spec, name = TABLES[table], F.lit(table).alias("table_name")
        sizes.append(rows.agg(F.count(F.lit(1)).alias("delivered_rows"),
                              F.countDistinct(F.struct(*spec.keys)).alias("ids")).select(name, "*"))
        if spec.sequence:
            since = "calculated_at" if "calculated_at" in rows.columns else "created_at"
            delays.append(rows.select(name, (F.col("updated_at") - F.col(since)).cast("bigint").alias("delay")))
    resent = F.col("delivered_rows") - F.col("ids")
    return (reduce(DataFrame.unionByName, sizes)
            .join(_delay_ranks(reduce(DataFrame.unionByName, delays)), "table_name", "left")
            .select("table_name", "delivered_rows", resent.alias("resent_rows"),
                    F.try_divide(resent, "delivered_rows").alias("resent_share"),
                    "delay_p50", "delay_p90", "delay_p99", "delay_max"))


def landing_arrival_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays and re-sent rows of every landing table."""
    return arrival_lag_report({t: read_table(spark, root, t) for t in TABLES})


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Every current record whose reference points to no known record."""
    return published(orphan_reference_report_frame(Catalog(spark, root)), work_path(spark, "orphans"))


def release_dates_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current release rows with the reason they are rejected (NULL if valid)."""
    return write_release_quarantine(Catalog(spark, root), work_path(spark, "silver", "release_dates"),
                                    work_path(spark, "quarantine", "release_dates"))
