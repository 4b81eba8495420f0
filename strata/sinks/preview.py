"""The same few rows of a table on every look at it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.ingest import BRONZE_STAMP

ROWS = 10
#: Least hashes are first taken per group of hashes, so each task passes on this many at most.
GROUPS = 1024


def preview(table: DataFrame, rows: int = ROWS, leave_out: Sequence[str] = (BRONZE_STAMP, "_delivery")) -> DataFrame:
    """``rows`` distinct rows of ``table`` as JSON texts, or all if there are fewer.

    Those with the smallest hashes are shown, so copies, the order of the rows and the
    files that hold them don't matter.  The table is neither sorted nor shuffled: a first
    scan finds a limit that at least ``rows`` different hashes keep to, a second one
    takes the few rows within it.
    """
    shown = table.drop(*leave_out)
    hashed = shown.withColumn("hash", F.xxhash64(*shown.columns))
    least = hashed.groupBy(F.pmod("hash", F.lit(GROUPS)).alias("part")).agg(F.min("hash").alias("least"))
    limit = least.agg(F.get(F.sort_array(F.collect_list("least")), F.lit(rows - 1))).scalar()
    return (hashed.where(F.col("hash") <= F.coalesce(limit, F.lit(2**63 - 1)))
            .select("hash", F.to_json(F.struct(*shown.columns)).alias("row_json")).distinct()
            .orderBy("hash", "row_json").limit(rows)
            .agg(F.sort_array(F.collect_list(F.struct("hash", "row_json"))).alias("few"))
            .select(F.posexplode("few"))
            .select((F.col("pos") + 1).cast("bigint").alias("row_no"), "col.row_json"))


def preview_tables(spark: SparkSession, database: str) -> DataFrame:
    """A preview of every table registered in ``database``."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    none = spark.createDataFrame([], "table_name string, row_no bigint, row_json string")
    return reduce(DataFrame.unionByName, [
        preview(spark.table(f"`{database}`.`{n}`")).select(F.lit(n).alias("table_name"), "row_no", "row_json")
        for n in names], none)
