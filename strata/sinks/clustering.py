"""Arranging a table's rows so that filters on any of several columns open few files.

The rows are cut into slices of equal size by the first column, each slice by the
second, and so on.  A rare value of any column then lies in one slice or two of each
cut, so a filter on it skips the files of all others by their smallest and largest
values.  Every cut is one distributed sort; places in the sorted files give the exact
slices, also where many rows share a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.operators.position import with_file_position
from strata.sinks.compaction import replace_deliveries
from strata.sinks.tables import live_deliveries, read_deliveries, work_path

_SLICE = "__slice"


def cluster_files(spark: SparkSession, path: str, columns: Sequence[str], slices: int = 4) -> int:
    """Rewrite the table of deliveries at ``path`` as ``slices`` ** ``len(columns)`` files of equal size.

    Choose ``slices`` so that a file's rows fit one task.  The new files take the place
    of the old ones in one published step; a run that stops before it changes nothing.
    Returns the number of files: as many as rows, if there are fewer rows than slices.
    """
    live = live_deliveries(spark, path)
    rows = read_deliveries(spark, path, live)
    own = rows.columns
    total = rows.count()
    if not total:
        return 0
    rows, files = rows.withColumn(_SLICE, F.lit(0).cast("bigint")), 1
    for column in columns:
        files *= slices
        step = work_path(spark, "clustering")
        # The hash spreads a value that many rows share over several sorting tasks.
        rows.orderBy(_SLICE, F.col(column).asc_nulls_first(), F.xxhash64(*own)).write.parquet(step)
        rows = (with_file_position(spark.read.parquet(step))
                .withColumn(_SLICE, F.expr(f"position * {files} div {total}")).drop("position"))
    replace_deliveries(rows.repartitionById(files, F.col(_SLICE).cast("int")).drop(_SLICE), path, live)
    return min(files, total)
