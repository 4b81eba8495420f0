"""Silver brought up to date from new bronze deliveries alone."""

from __future__ import annotations

from frames import data_dir
from pyspark.sql import functions as F

from strata.plans.silver.refine import STAMP, catch_up, read_silver, refine, upsert_silver
from strata.sinks.merge import write_delivery
from strata.sinks.tables import work_path
from strata.tables import read_table


def _rows(df) -> list[str]:
    return sorted(r["row"] for r in df.select(F.to_json(F.struct(*sorted(df.columns))).alias("row")).collect())


def test_counts_and_result_of_deliveries_in_any_order(spark):
    """Versions made up for the test: an older one arrives late, and one arrives twice."""
    lake = work_path(spark, "test-catch-up")
    bronze, silver = f"{lake}/bronze", f"{lake}/silver"
    schema = "id bigint, name string, created_at bigint, updated_at bigint"
    deliveries = [[(1, "a", 1, 20), (2, "b", 1, 10), (2, "b", 1, 10)], [(1, "older", 1, 5), (2, "newer", 1, 30), (3, "c", 1, 1)], [],
                  [(2, "newer", 1, 30)]]
    counts = []
    for i, rows in enumerate(deliveries):
        if rows:
            write_delivery(spark.createDataFrame(rows, schema), bronze, str(i))
        counts.append(tuple(catch_up(spark, bronze, silver, "franchises").first())[1:])
    assert counts == [(3, 2, 0, 2), (3, 1, 1, 3), (0, 0, 0, 3), (1, 0, 0, 3)]
    found = {r["id"]: r["name"] for r in read_silver(spark, silver, "franchises").collect()}
    assert found == {1: "a", 2: "newer", 3: "c"}


def test_equals_a_full_load(spark):
    lake, root = work_path(spark, "test-catch-up"), data_dir("odd")
    for table in ("games", "age_ratings", "lookups"):
        rows = read_table(spark, root, table)
        for part in (0, 1):
            write_delivery(rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part), f"{lake}/b/{table}", str(part))
            report = catch_up(spark, f"{lake}/b/{table}", f"{lake}/s/{table}", table).first()
        silver = read_silver(spark, f"{lake}/s/{table}", table)
        assert _rows(silver.drop(STAMP)) == _rows(refine(rows, table).drop(STAMP))
        assert report["silver_rows"] == silver.count()


def test_a_delivery_merged_again_keeps_its_stamp(spark):
    path = work_path(spark, "test-stamps")
    rows = read_table(spark, data_dir("odd"), "release_dates")
    for delivery in "12":
        upsert_silver(rows.where(F.col("id") % 2 == int(delivery) - 1), path, "release_dates", delivery)
    before = _rows(read_silver(spark, path, "release_dates"))
    upsert_silver(rows.where(F.col("id") % 2 == 1), path, "release_dates", "2")
    assert _rows(read_silver(spark, path, "release_dates")) == before
