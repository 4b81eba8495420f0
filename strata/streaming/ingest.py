"""Streaming ingest: landing files to bronze, version dedup, silver upserts.

* ``landing_file_stream`` reads files as they appear in a landing folder.
  The file source records every file it has taken in the checkpoint, so a
  restarted query only reads files it has not committed, however old they are.
* ``bronze_file_sink`` appends each micro-batch to a bronze table, in a folder
  named by the batch, so an interrupted batch is replaced on restart.
* ``load_new_files`` appends what has landed since the last run, for scheduled loads.
* ``distinct_versions`` passes each (key, version) once, remembering the
  versions it has seen in checkpointed state.
* ``release_dates_upsert_sink`` keeps a silver release-date table current.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.functions import epoch_text
from strata.session import apply_required_conf
from strata.sinks.merge import read_keyed_table, write_delivery
from strata.sinks.tables import subfolders
from strata.schemas import declared_schema
from strata.streaming.upsert import append_sink, upsert_sink

BRONZE_STAMP = "_bronze_created_at"
#: Without it the source forgets files a week older than the newest one, and never reads them.
ANY_AGE = "3650000d"


def landing_file_stream(spark: SparkSession, path: str, schema: T.StructType,
                        fmt: str = "json", max_files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Rows of the files arriving below ``path`` (a folder or a glob).

    JSON landing files are whole documents (one array of row objects each),
    read with ``multiLine``; a broken one stops the stream.  A stream needs its
    schema up front; use ``infer_landing_schema`` to take it from the files
    already delivered.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", ANY_AGE)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def infer_landing_schema(spark: SparkSession, path: str, fmt: str = "json",
                         table: str | None = None) -> T.StructType:
    """The schema of the landing files present below ``path``.

    Columns that ``table`` declares have the declared types, whatever a delivery
    happens to hold; only others are inferred.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", True)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "FAILFAST")
    else:
        reader = reader.option("mergeSchema", True)
    return declared_schema(table, reader.load(path).schema)


def bronze_file_sink(stream: DataFrame, path: str, checkpoint: str,
                     stamp: str = BRONZE_STAMP) -> DataStreamWriter:
    """Append every row of the stream to the bronze table at ``path``.

    ``stamp`` is the micro-batch's time: one value per committed batch.
    """
    return append_sink(stream, path, checkpoint, stamp)


def _literally(path: str) -> str:
    """A path that readers don't take for a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def load_new_files(spark: SparkSession, landing: str, path: str, checkpoint: str, table: str | None = None,
                   fmt: str = "json", stamp: str = BRONZE_STAMP) -> None:
    """Append the files below ``landing`` that no earlier run loaded to the table at ``path``.

    Only new files are opened, also to find their columns.  They become one delivery,
    in the types they came in.  What was loaded is recorded below ``checkpoint`` once
    the delivery is written, so a run that stopped is repaired by the next one.
    """
    record = f"{checkpoint.rstrip('/')}/files"
    loads = subfolders(spark, record, "load=")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
             .select("path"))
    if loads:
        files = files.join(spark.read.parquet(record), "path", "left_anti")
    new = sorted(r["path"] for r in files.collect())
    if not new:
        return
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "FAILFAST")
    else:
        reader = reader.option("mergeSchema", True)
    paths = [_literally(p) for p in new]
    schema = declared_schema(table, reader.load(paths).schema)
    number = f"{len(loads) + 1:09d}"
    write_delivery(reader.schema(schema).load(paths).withColumn(stamp, F.current_timestamp()), path, number)
    spark.createDataFrame([(p,) for p in new], "path string").write.mode("overwrite").parquet(
        f"{record}/load={number}")


def distinct_versions(stream: DataFrame, keys: Sequence[str] = ("id", "updated_at")) -> DataFrame:
    """Each distinct ``keys`` value once; later exact copies are dropped.

    Versions older than ones already seen still pass, since they are
    distinct keys.  The seen keys live in the state store, partitioned by
    key across the cluster's shuffle partitions.
    """
    return stream.dropDuplicates(list(keys))


def _with_date_text(batch: DataFrame) -> DataFrame:
    return batch.withColumn("release_date_ts", epoch_text("date"))


def release_dates_upsert_sink(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Keep one row per release id, its greatest ``updated_at``, with
    ``release_date_ts`` (UTC text of ``date``); a late older version never
    replaces a newer one."""
    apply_required_conf(stream.sparkSession)
    return upsert_sink(stream, path, ["id"], ["updated_at"], checkpoint,
                       prepare=_with_date_text)


def read_release_dates(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a ``release_dates_upsert_sink`` table."""
    return read_keyed_table(spark, path, ["id"], "updated_at")
