"""Merging small files changes no rows, whenever it stops."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from strata.sinks import compaction
from strata.sinks.compaction import _to_merge, merge_files
from strata.sinks.merge import withdraw_delivery, write_delivery
from strata.sinks.tables import ensure_database, read_merged, register_table, work_path


def _files(spark, path):
    df = read_merged(spark, path)
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def _rows(spark, path):
    return sorted(map(tuple, read_merged(spark, path).select("id", "v").collect()), key=str)


def test_rows_stay_whatever_happens(spark, monkeypatch):
    path, project = work_path(spark, "test-merge-files"), f"test_{uuid.uuid4().hex[:8]}"
    for i in range(5):  # the last deliveries bring fractions
        kind = "double" if i > 2 else "bigint"
        write_delivery(spark.range(i, 60, 5).selectExpr("id", f"cast(id % 3 as {kind}) as v").repartition(4), path, str(i))
    wanted = [(i, float(i % 3)) for i in range(60)]
    assert sorted(_rows(spark, path)) == wanted and len(_files(spark, path)) == 20

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # the new files are there, but were never published
        patch.setattr(compaction, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_files(spark, path, 25)
    assert sorted(_rows(spark, path)) == wanted and len(_files(spark, path)) == 20
    assert merge_files(spark, path, 25) == 5
    assert sorted(_rows(spark, path)) == wanted and len(_files(spark, path)) == 3
    assert merge_files(spark, path, 25) == 0
    write_delivery(spark.range(60, 62).selectExpr("id", "1D as v").repartition(2), path, "5")
    ensure_database(spark, f"{project}_bronze", work_path(spark, "test-db"))
    for turn in ("after a new delivery", "merged again"):
        if turn == "merged again":
            assert merge_files(spark, path, 25) > 0
        register_table(spark, f"{project}_bronze", "t", path)
        assert spark.table(f"{project}_bronze.t").count() == 62
    assert len(_files(spark, path)) == 3 and len(_rows(spark, path)) == 62
    with pytest.raises(ValueError, match="not there on its own"):
        withdraw_delivery(spark, path, "1")


def test_full_files_are_left():
    sizes = [("large", 3, 30), ("small", 5, 5), ("smaller", 9, 3)]
    assert _to_merge(sizes, 10) == (["smaller", "small"], 1)
    assert _to_merge([("large", 3, 30)], 10) == ([], 0)
    assert _to_merge([("empty", 4, 0), ("one", 1, 1)], 10) == (["empty"], 0)
