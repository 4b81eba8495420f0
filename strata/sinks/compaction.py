"""Merging the small files that frequent loads leave in a table of deliveries.

The rows of small files are written to a new folder with few large files.  Then a list
is published in one step that puts this folder in the place of the deliveries it
holds.  Readers follow that list, so they see every row once, whenever the job stops.
The replaced folders stay: jobs that follow the deliveries one by one still read them.
Whoever looks after the storage may delete them once such jobs have taken them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.merge import DELIVERY
from strata.sinks.tables import MERGED, live_deliveries, read_deliveries, subfolders
from strata.sinks.versions import data_folders, publish

ROWS_PER_FILE = 1_000_000


def _to_merge(sizes: list[tuple[str, int, int]], rows_per_file: int) -> tuple[list[str], int]:
    """Folders to write anew, and in how many files, given each folder's files and rows.

    As few as possible, those with the smallest files first, so that the table has no
    more files than its rows fill.
    """
    files, rows = (sum(s[i] for s in sizes) for i in (1, 2))
    merged_rows, merged = 0, []
    for name, own_files, own_rows in sorted(sizes, key=lambda s: (s[2] / max(s[1], 1), s[0])):
        if files + -(-merged_rows // rows_per_file) <= max(1, -(-rows // rows_per_file)):
            break
        merged.append(name)
        files, merged_rows = files - own_files, merged_rows + own_rows
    return merged, -(-merged_rows // rows_per_file)


def replace_deliveries(rows: DataFrame, path: str, replaced: Sequence[str]) -> None:
    """Write ``rows`` as a new folder of the table at ``path`` and publish it in place of those ``replaced``."""
    spark = rows.sparkSession
    name = f"{MERGED}{len(subfolders(spark, path, MERGED)) + 1:09d}"
    rows.write.parquet(f"{path.rstrip('/')}/{name}")
    told = [f.rsplit("/", 1)[-1] for f in data_folders(spark, path)]
    publish(spark, path, [*(t for t in told if t not in replaced), name, *(f"-{n}" for n in replaced)])


def merge_files(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Leave the table at ``path`` with at most one file for each ``rows_per_file`` rows begun.

    Returns how many folders were replaced: none if there are no more files than that already.
    """
    live = live_deliveries(spark, path)
    if not live:
        return 0
    found = (spark.read.option("basePath", path).option("mergeSchema", False)
             .schema(f"{DELIVERY} string").parquet(*[f"{path.rstrip('/')}/{n}" for n in live])
             .groupBy(DELIVERY, F.col("_metadata.file_path").alias("file")).count()
             .groupBy(DELIVERY).agg(F.count("file").alias("files"), F.sum("count").alias("rows")).collect())
    merged, files = _to_merge([(f"{DELIVERY}={r[DELIVERY]}", r["files"], r["rows"]) for r in found], rows_per_file)
    if not merged:
        return 0
    replace_deliveries(read_deliveries(spark, path, merged).repartition(files), path, merged)
    return len(merged)
