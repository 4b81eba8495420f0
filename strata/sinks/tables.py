"""Table writers: stamped appends, schema-merging reads, catalog registration.

Tables are Parquet folders.  An append adds files and never rewrites what is
there; a read merges the schemas of all files, so deliveries that gained or
lost columns land in one table whose columns are the union.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_dir
from strata.sinks.versions import data_folders
from strata.sinks.widening import by_schema, union_sql

#: Folders that hold the rows of several deliveries in few files begin like this.
MERGED = "_delivery=merged-"


def with_stamp(df: DataFrame, column: str) -> DataFrame:
    """Add a load stamp: one timestamp shared by every row of this run."""
    return df.withColumn(column, F.current_timestamp())


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append the rows as new Parquet files of the table at ``path``."""
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def load_to_bronze(df: DataFrame, path: str, stamp: str = "_bronze_created_at") -> None:
    """Append delivered rows unchanged to a bronze table, stamping the load."""
    append(with_stamp(df, stamp), path)


def read_merged(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet table read with the union of its files' schemas.

    A column absent from some files reads as NULL in their rows.  One that deliveries
    brought in different types has the widest of them.
    """
    query = widened_query(spark, path)
    df = spark.sql(query) if query else _read(spark, path).drop("_delivery")
    if columns:
        first = [c for c in columns if c in df.columns]
        df = df.select(*first, *[c for c in df.columns if c not in first])
    return df


def subfolders(spark: SparkSession, path: str, start: str) -> list[str]:
    """Names of the folders right below ``path`` that begin with ``start``, sorted."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()]
    return sorted(n for n in names if n.startswith(start))


def live_deliveries(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up a table of deliveries: all but those that merged files have replaced."""
    told = {f.rsplit("/", 1)[-1] for f in data_folders(spark, path)}
    return [n for n in subfolders(spark, path, "_delivery=")
            if (n in told if n.startswith(MERGED) else f"-{n}" not in told)]


def _read(spark: SparkSession, path: str) -> DataFrame:
    """The table's files with the union of their columns."""
    reader = spark.read.option("mergeSchema", True)
    if not subfolders(spark, path, MERGED):
        return reader.parquet(path)
    return reader.option("basePath", path).parquet(*[f"{path.rstrip('/')}/{n}" for n in live_deliveries(spark, path)])


def widened_query(spark: SparkSession, path: str) -> str | None:
    """SQL for the table at ``path`` if its deliveries have columns in different types, else None."""
    try:
        _read(spark, path)
        return None
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return _deliveries_sql(spark, path, live_deliveries(spark, path))


def _deliveries_sql(spark: SparkSession, path: str, names: Sequence[str]) -> str:
    folders = [(n, spark.read.parquet(f"{path.rstrip('/')}/{n}").schema) for n in names]
    return union_sql((f"{path.rstrip('/')}/{{{','.join(same)}}}", schema) for same, schema in by_schema(folders))


def read_deliveries(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """The rows of some deliveries (names of subfolders) of the table at ``path``, and of no others."""
    return spark.sql(_deliveries_sql(spark, path, names))


def published(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path``, in place of its earlier version, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "strata-work", *parts, uuid.uuid4().hex])


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process made with ``work_path`` (and nothing else)."""
    marker = "/strata-work/"
    if marker not in path:
        raise ValueError(f"{path} is not a work folder")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the layer database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_table(spark: SparkSession, database: str, table: str, path: str) -> bool:
    """Register the Parquet folder ``path`` as ``database.table``, or bring the entry up to date.

    A table that is there already gains the columns and deliveries that came
    since.  One whose deliveries have columns in different types is registered as a
    view that casts them.  Returns True when the table was created by this call.
    """
    name = f"`{database}`.`{table}`"
    if query := widened_query(spark, path):
        created = not spark.catalog.tableExists(name)
        if not created and spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"DROP TABLE {name}")  # the entry alone: the files belong to the folder
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return created
    stored = _read(spark, path).schema
    created = not spark.catalog.tableExists(name)
    if created:
        by = " PARTITIONED BY (_delivery)" if "_delivery" in stored.names else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(stored.fields)}) USING parquet{by} "
                  f"LOCATION '{path}'")
    else:
        known = spark.table(name).columns
        if new := [f for f in stored.fields if f.name not in known]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(new)})")
    if "_delivery" in stored.names:
        known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        live = set(live_deliveries(spark, path))
        for verb, changed in (("ADD IF NOT EXISTS", live - known), ("DROP IF EXISTS", known - live)):
            if changed:
                parts = [f"PARTITION (_delivery = '{n.split('=')[1]}')" for n in sorted(changed)]
                spark.sql(f"ALTER TABLE {name} {verb} {(' ' if verb.startswith('ADD') else ', ').join(parts)}")
    spark.catalog.refreshTable(name)
    return created


def _ddl(fields: Sequence[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """(database, table_name, row_count) for every table of a database.

    The table list is catalog metadata; the counts are one Spark aggregate
    per table, unioned into a single plan.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(database).alias("database"), F.lit(n).alias("table_name"),
                     "row_count")
             for n in names]
    if not parts:
        return spark.createDataFrame([], "database string, table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
