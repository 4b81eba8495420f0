"""Arranged tables keep their rows, and filters on any chosen column skip most files."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.sinks import compaction
from strata.sinks.clustering import cluster_files
from strata.sinks.merge import write_delivery
from strata.sinks.preview import preview
from strata.sinks.tables import read_merged, work_path

COLUMNS = ["game", "platform", "date"]


def _deliver(spark, rows):
    path = work_path(spark, "test-clustering")
    for i in range(2):
        write_delivery(rows.where(F.pmod("id", F.lit(2)) == i), path, str(i))
    return path


def test_filters_open_few_files(spark):
    # A third of the rows share platform 6, dates follow games, and many dates are missing.
    rows = spark.range(20_000).selectExpr(
        "id", "id div 5 AS game", "if(id % 3 = 0, 6, pmod(xxhash64(id), 150)) AS platform",
        "if(id % 7 = 0, NULL, id div 50 + pmod(xxhash64(id, 1), 90)) AS date")
    path = _deliver(spark, rows)
    assert cluster_files(spark, path, COLUMNS) == 64
    stored = read_merged(spark, path).select("*", F.input_file_name().alias("file")).toPandas()
    assert sorted(stored.id) == list(range(20_000))
    sizes = stored.groupby("file").size()
    assert len(sizes) == 64 and sizes.max() <= 1.01 * 20_000 / 64 + 1
    for column in COLUMNS:
        spans = stored.groupby("file")[column].agg(["min", "max"])
        for value, n in stored[column].value_counts().items():
            if n <= 200:
                assert ((spans["min"] <= value) & (spans["max"] >= value)).sum() <= 32, (column, value)


def test_few_rows_copies_and_a_stop(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 4, 1, None, None) for i in range(12)],
                                 "id long, game long, platform long, date long")
    path = _deliver(spark, rows)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            cluster_files(spark, path, COLUMNS)
    for _ in range(2):
        assert Counter(r.id for r in read_merged(spark, path).collect()) == {i: 3 for i in range(4)}
        assert cluster_files(spark, path, COLUMNS) == 12
    files = read_merged(spark, path).select(F.input_file_name()).distinct().count()
    assert files == 12


def test_preview_depends_on_distinct_rows_only(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 2 = 0, NULL, array(id)) AS list", "'é\"' AS text")
    first = [tuple(r) for r in preview(rows).collect()]
    again = rows.union(rows.where("id % 3 = 0")).orderBy(F.desc("id")).repartition(7)
    assert first == [tuple(r) for r in preview(again.withColumn("_bronze_created_at", F.current_timestamp())).collect()]
    assert [n for n, _ in first] == list(range(1, 11)) and len({t for _, t in first}) == 10
    for _, text in first:
        row = json.loads(text)
        assert row["text"] == "é\"" and ("list" in row) == (row["id"] % 2 == 1)
    few = spark.createDataFrame([(1,), (1,), (None,)], "v long")
    assert sorted(r.row_json for r in preview(few).collect()) == ['{"v":1}', "{}"]
    assert preview(few.where("v > 1")).collect() == []
