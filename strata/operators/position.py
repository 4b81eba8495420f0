"""Places of rows in the order in which a table's files hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``position``: the 0-based place of each row in file order.

    File order is the files sorted by path, rows in their stored order
    (Parquet ``_metadata.row_index``).  Only the per-file row counts (one row
    per file) are combined in a window; the rows themselves stay where they are.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))
    sizes = rows.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__file", (F.sum("__n").over(
        Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (rows.join(offsets, "__file")
            .withColumn("position", (F.coalesce("__offset", F.lit(0)) + F.col("__row"))
                        .cast("bigint"))
            .drop("__file", "__row", "__offset"))
