"""Settings rendering, expression groups and the streaming operators.

The stream tests feed small rows built here (made up for the test, with a
late measurement, re-sent ids and an older version arriving after a newer
one) through real file-source streams, in several batchings, and compare the
final tables with results computed directly.
"""

from __future__ import annotations

import time
import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from strata.plans.silver.profiles import apply_transformations
from strata.sinks.merge import compact, merge_latest, read_keyed_table, withdraw_delivery
from strata.sinks.tables import  work_path
from strata.streaming.ingest import distinct_versions, landing_file_stream, \
    read_release_dates, release_dates_upsert_sink
from strata.streaming.popularity import daily_windows_sink, latest_measurements_sink, \
    read_daily_windows, read_latest_measurements

DAY = 86400

# Popularity measurements made up for the test:
# (id, game_id, popularity_type, value, calculated_at, created_at)
MEASUREMENTS = [
    (1, 10, 1, 1.5, 5 * DAY + 100, 5 * DAY + 200),
    (1, 10, 1, 1.5, 5 * DAY + 100, 5 * DAY + 200),        # re-sent copy
    (2, 10, 1, 2.0, 5 * DAY + 500, 6 * DAY),
    (3, 10, 1, 4.0, 5 * DAY + 900, 9 * DAY + 901),        # 4 days late: dropped
    (4, 10, 2, 0.5, 6 * DAY, 6 * DAY + 1),
    (5, 11, 1, 3.0, 6 * DAY - 1, 6 * DAY + 3 * DAY - 1),  # exactly 3 days late: kept
    (6, 11, 1, 3.0, 6 * DAY - 1, 6 * DAY),                # same time as id 5, greater id
    (7, 10, 1, 9.0, 2 * DAY, 2 * DAY + 10),               # older event arriving last
]
MEASUREMENT_SCHEMA = ("id bigint, game_id bigint, popularity_type bigint, value double, "
                      "calculated_at bigint, created_at bigint")


def test_expression_groups_run_in_prefix_order(spark):
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    groups = {"30-last": ["y * 10 AS z"], "9-first": ["x + 1 AS y"]}
    rows = apply_transformations(df, groups).orderBy("x").collect()
    assert [(r.x, r.y, r.z) for r in rows] == [(1, 2, 20), (2, 3, 30)]


def _landing(spark, rows, schema, files):
    """Write ``rows`` as ``files`` Parquet files in row order, one folder each."""
    root = work_path(spark, "test-stream")
    df = spark.createDataFrame(rows, schema)
    per = -(-len(rows) // files)
    for i in range(files):
        part = rows[i * per:(i + 1) * per]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/part-{i:03d}")
    return root, df


def _run(writer):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("files,per_trigger", [(1, 1), (4, 1), (8, 3)])
def test_daily_windows_do_not_depend_on_batching(spark, files, per_trigger):
    root, df = _landing(spark, MEASUREMENTS, MEASUREMENT_SCHEMA, files)
    stream = landing_file_stream(spark, f"{root}/*/", df.schema, fmt="parquet",
                                 max_files_per_trigger=per_trigger)
    out = work_path(spark, "test-windows")
    _run(daily_windows_sink(stream, out, work_path(spark, "test-ckpt")))
    actual = read_daily_windows(spark, out).toPandas()
    expected = (df.dropDuplicates(["id"])
                .where(F.col("created_at") - F.col("calculated_at") <= 3 * DAY)
                .groupBy("game_id", "popularity_type",
                         F.timestamp_seconds(F.col("calculated_at") - F.col("calculated_at") % DAY)
                         .alias("window_start"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value_sum"))
                .toPandas())
    assert len(expected) == 4
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("files", [1, 8])
def test_latest_measurement_per_key(spark, files):
    root, df = _landing(spark, MEASUREMENTS, MEASUREMENT_SCHEMA, files)
    stream = landing_file_stream(spark, f"{root}/*/", df.schema, fmt="parquet",
                                 max_files_per_trigger=1)
    out = work_path(spark, "test-latest")
    _run(latest_measurements_sink(stream, out, work_path(spark, "test-ckpt")))
    got = {(r.game_id, r.popularity_type): r.id for r in read_latest_measurements(spark, out).collect()}
    # (10, 1): id 3 is newest in event time; lateness does not apply to this table.
    assert got == {(10, 1): 3, (10, 2): 4, (11, 1): 6}


# Release-date versions made up for the test: (id, date, updated_at)
RELEASES = [(1, 0, 10), (1, 86400, 20), (2, 3600, 5), (1, 0, 10), (2, 7200, 4)]


def test_release_upsert_keeps_newest_and_restarts_cleanly(spark):
    schema = "id bigint, date bigint, updated_at bigint"
    root, df = _landing(spark, RELEASES, schema, 5)
    out, ckpt = work_path(spark, "test-upsert"), work_path(spark, "test-ckpt")
    for _ in range(2):  # the second run finds every file committed and changes nothing
        stream = landing_file_stream(spark, f"{root}/*/", df.schema, fmt="parquet",
                                     max_files_per_trigger=2)
        _run(release_dates_upsert_sink(stream, out, ckpt))
        rows = {r.id: (r.updated_at, r.release_date_ts)
                for r in read_release_dates(spark, out).collect()}
        assert rows == {1: (20, "1970-01-02 00:00:00"), 2: (5, "1970-01-01 01:00:00")}


def test_distinct_versions_pass_once(spark):
    schema = "id bigint, date bigint, updated_at bigint"
    root, df = _landing(spark, RELEASES, schema, 3)
    stream = landing_file_stream(spark, f"{root}/*/", df.schema, fmt="parquet",
                                 max_files_per_trigger=1)
    out = work_path(spark, "test-dedup")
    _run(distinct_versions(stream).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", work_path(spark, "test-ckpt")))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(set(RELEASES))


def _files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}


def test_merge_leaves_stored_files_and_keeps_the_newest(spark):
    schema = "id bigint, v int, payload string"
    path, keys = work_path(spark, "test-merge"), ["id"]

    def rows(table=path):
        return {r["id"]: (r["v"], r["payload"]) for r in read_keyed_table(spark, table, keys, "v").collect()}

    merge_latest(spark.range(200).selectExpr("id", "1 as v", "'a' as payload"), path, keys, "v", "1")
    before = _files(spark, path)
    # Made up for the test: a newer row, an older one, and one that is sent again.
    second = spark.createDataFrame([(7, 2, "b"), (8, 0, "old"), (9, 1, "again")], schema)
    for _ in range(2):  # a delivery may be written again
        merge_latest(second, path, keys, "v", "2")
        assert before <= _files(spark, path)
        assert len(rows()) == 200 and rows()[7] == (2, "b")
        assert rows()[8] == (1, "a") and rows()[9] == (1, "a")
    compact(spark, path, f"{path}-compacted", keys, "v")
    assert rows(f"{path}-compacted") == rows()
    withdraw_delivery(spark, path, "2")
    assert rows()[7] == (1, "a") and len(rows()) == 200


def _drop(spark, folder, name, text, days_old=0):
    """One landing file with the given text and age."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path)
    out.write(bytearray(text.encode()))
    out.close()
    at = int((time.time() - days_old * DAY) * 1000)
    fs.setTimes(path, at, at)
