"""The quality report refuses landing tables that break their non-NULL promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from strata.plans.analytics import quality
from strata.sinks.tables import work_path
from strata.tables import TABLES, Catalog, read_table


def test_report_fails_on_null_in_promised_column(spark):
    source = data_dir("sf0.001")
    root = work_path(spark, "null-gate")
    for table in TABLES:
        df = read_table(spark, source, table)
        if table == "games":
            # A NULL slug is put into one row for the test; slug is promised non-NULL.
            first = df.agg(F.min("id")).first()[0]
            df = df.withColumn("slug", F.when(F.col("id") == first, F.lit(None))
                               .otherwise(F.col("slug")))
        df.write.parquet(f"{root}/{table}.parquet")
    with pytest.raises(quality.RequiredColumnViolation, match="games.slug"):
        quality.data_quality_report(spark, root)
    # The untouched tables pass the gate.
    rows = quality.data_quality_report(spark, source).collect()
    assert {r.table_name for r in rows} == set(TABLES)


def test_quarantine_splits_the_current_rows(spark):
    cat = Catalog(spark, data_dir("odd"))
    silver, aside = work_path(spark, "test-silver"), work_path(spark, "test-quarantine")
    verdict = quality.write_release_quarantine(cat, silver, aside)
    good, bad = spark.read.parquet(silver), spark.read.parquet(aside)
    assert good.count() + bad.count() == verdict.count() == cat.current("release_dates").count()
    assert bad.where("reject_reason is null").count() == 0 < bad.count()
    assert "release_date_ts" in good.columns


def test_delays_are_ranked_in_spans(spark):
    """No task gets all delays of a table: each ranks those of one span, and few in all."""
    delays = [(i * i * 37) % 1_000_003 - 500_000 for i in range(997)] + [7] * 40
    rows = spark.createDataFrame([("a", d) for d in delays] + [("a", None), ("b", 3)], "table_name string, delay long")
    ranks = quality._delay_ranks(rows)
    got = {r["table_name"]: tuple(r)[1:] for r in ranks.collect()}
    exact = sorted(delays)
    assert got == {"a": (*(exact[-(-len(exact) * p // 100) - 1] for p in (50, 90, 99)), exact[-1]), "b": (3,) * 4}


def test_lag_report_keeps_no_list_of_delays(spark):
    report = quality.landing_arrival_lag_report(spark, data_dir("sf0.001"))
    assert "percentile" not in report._jdf.queryExecution().toString()
