"""What changed from one delivery of a table to the next, to catch broken exports early.

Each delivery is read once, when it arrives, and leaves a small stored summary.  Reports
compare the summaries, so they never read older deliveries again.  A table's deliveries
are the years of its change stamps; tables without stamps come whole, as delivery 0.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_timestamp
from strata.sinks.tables import path_exists, work_path
from strata.tables import TABLES, read_table, table_spec

#: Numbers whose distribution should stay much the same.
WATCHED: Mapping[str, Sequence[str]] = {
    "games": ("rating", "aggregated_rating", "total_rating", "rating_count", "hypes"),
    "game_time_to_beats": ("hastily", "normally", "completely", "count"),
    "popularity_primitives": ("value",),
}
#: Error of a sketch's ranks: about 0.15 %.
SKETCH_SIZE = 2000
#: Distributions are compared at this many quantiles of either side.
STEPS = 400


def _delivery(table: str) -> Column:
    stamp = table_spec(table).sequence
    return F.year(epoch_timestamp(stamp)).cast("bigint") if stamp else F.lit(0).cast("bigint")


def value_summaries(rows: DataFrame, table: str) -> DataFrame:
    """Per delivery and watched column, the number of values and a sketch of their distribution."""
    columns = WATCHED[table]
    sums = rows.groupBy(_delivery(table).alias("delivery")).agg(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_count"),
                 F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias("sketch")).alias(f"__{i}")
        for i, c in enumerate(columns)])
    return sums.select(F.lit(table).alias("table_name"), "delivery",
                       F.inline(F.array(*[f"__{i}" for i in range(len(columns))])))


def null_summaries(rows: DataFrame, table: str) -> DataFrame:
    """Per delivery and column, the number of rows and of NULLs."""
    columns = rows.columns
    sums = rows.groupBy(_delivery(table).alias("delivery")).agg(F.count(F.lit(1)).alias("row_count"), *[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count")).alias(f"__{i}")
        for i, c in enumerate(columns)])
    return sums.select(F.lit(table).alias("table_name"), "delivery", "row_count",
                       F.inline(F.array(*[f"__{i}" for i in range(len(columns))])))


def follow(spark: SparkSession, root: str, path: str, tables: Sequence[str],
           summarize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Summarize what arrived since the last call, and return the stored summaries of all deliveries.

    Only rows of later deliveries than those stored below ``path`` are read.  So call it
    once a delivery is complete.
    """
    last = {}
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        last = {r["table_name"]: r["last"] for r in
                stored.groupBy("table_name").agg(F.max("delivery").alias("last")).collect()}
    parts = []
    for table in tables:
        rows, stamp = read_table(spark, root, table), table_spec(table).sequence
        if table in last and not stamp:
            continue
        if table in last:
            rows = rows.where(F.col(stamp) >= F.unix_timestamp(F.make_timestamp(
                *[F.lit(n) for n in (last[table] + 1, 1, 1, 0, 0, 0)])))
        parts.append(summarize(rows, table))
    if parts:
        reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def drift_report(summaries: DataFrame) -> DataFrame:
    """How far each column's values moved from the delivery before that has values.

    ``drift`` is the greatest difference between the shares of values up to any number:
    0 for equal distributions, 1 for ones that don't overlap.
    """
    before = Window.partitionBy("table_name", "column_name").orderBy("delivery")
    ranks = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])

    def share(quantiles: str, x: Column) -> Column:
        up_to = F.size(F.filter(quantiles, lambda q: q <= x))
        return F.greatest(up_to - 1, F.lit(0)) / STEPS

    apart = F.transform(F.array_union("now", "earlier"), lambda x: F.abs(share("now", x) - share("earlier", x)))
    return (summaries.where(F.col("value_count") > 0)
            .withColumn("now", F.kll_sketch_get_quantile_double("sketch", ranks))
            .withColumn("earlier", F.lag("now").over(before))
            .select("table_name", "column_name", "delivery", "value_count",
                    F.when(F.col("earlier").isNotNull(), F.array_max(apart)).alias("drift")))


def audit_report(summaries: DataFrame) -> DataFrame:
    """Rows, shares of NULLs and columns that appeared or vanished, against the delivery before."""
    before = Window.partitionBy("table_name", "column_name").orderBy("delivery")
    share = F.col("null_count") / F.col("row_count")
    here = F.col("null_count") < F.col("row_count")
    told = (summaries.withColumn("null_share", share).withColumn("here", here)
            .withColumn("previous_row_count", F.lag("row_count").over(before))
            .withColumn("previous_null_share", F.lag("null_share").over(before))
            .withColumn("was_here", F.lag("here").over(before)))
    change = (F.when(F.col("was_here").isNull(), "first")
              .when(F.col("here") & ~F.col("was_here"), "appeared")
              .when(~F.col("here") & F.col("was_here"), "vanished").otherwise("same"))
    return told.select("table_name", "delivery", "column_name", "row_count", "null_count", "null_share",
                       "previous_row_count", "previous_null_share", change.alias("change"))


def _written(report: DataFrame) -> DataFrame:
    path = work_path(report.sparkSession, "delivery-reports")
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)


def delivery_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far ratings, counts, play times and popularity moved from delivery to delivery."""
    path = work_path(spark, "value-summaries")
    return _written(drift_report(follow(spark, root, path, list(WATCHED), value_summaries)))


def bronze_stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and columns of every table's deliveries against the ones before."""
    path = work_path(spark, "null-summaries")
    return _written(audit_report(follow(spark, root, path, list(TABLES), null_summaries)))
