"""Reports on deliveries against exact figures, and what a later run reads."""

from __future__ import annotations

from bisect import bisect_right

import pytest

from frames import assert_same_rows, data_dir, duckdb_result
from strata.plans.analytics import deliveries
from strata.plans.analytics.deliveries import WATCHED, audit_report, drift_report, follow, null_summaries, value_summaries
from strata.sinks.tables import work_path
from strata.tables import TABLES


def _drift(one, other):
    one, other = sorted(one), sorted(other)
    return max(abs(bisect_right(one, x) / len(one) - bisect_right(other, x) / len(other)) for x in {*one, *other})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_drift(spark, scale):
    root = data_dir(scale)
    got = {(r.table_name, r.column_name, r.delivery): r for r in deliveries.delivery_value_drift(spark, root).collect()}
    keys = set()
    for table, columns in WATCHED.items():
        for column in columns:
            years = duckdb_result(root, f'SELECT year(to_timestamp(updated_at)) AS y, list("{column}") AS v FROM {table} '
                                        f'WHERE "{column}" IS NOT NULL GROUP BY y ORDER BY y')
            before = None
            for r in years.itertuples():
                row = got[table, column, r.y]
                keys.add((table, column, r.y))
                assert row.value_count == len(r.v)
                assert (row.drift is None) == (before is None)
                if before is not None:
                    assert abs(row.drift - _drift(before, r.v)) <= 0.02, (table, column, r.y)
                before = r.v
    assert set(got) == keys


def _audit_sql(spark, root):
    parts = []
    for table, spec in TABLES.items():
        year = "year(to_timestamp(updated_at))" if spec.sequence else "0"
        for column in spark.read.parquet(f"{root}/{table}.parquet").columns:
            parts.append(f"SELECT '{table}' AS table_name, {year} AS delivery, '{column}' AS column_name, "
                         f'count(*) AS row_count, count(*) - count("{column}") AS null_count FROM {table} GROUP BY ALL')
    before = "OVER (PARTITION BY table_name, column_name ORDER BY delivery)"
    return f"""
        SELECT *, null_count / row_count AS null_share, lag(row_count) {before} AS previous_row_count,
               lag(null_count / row_count) {before} AS previous_null_share,
               CASE WHEN previous_row_count IS NULL THEN 'first'
                    WHEN null_share < 1 AND previous_null_share = 1 THEN 'appeared'
                    WHEN null_share = 1 AND previous_null_share < 1 THEN 'vanished' ELSE 'same' END AS change
        FROM ({' UNION ALL '.join(parts)})"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit(spark, scale):
    root = data_dir(scale)
    assert_same_rows(deliveries.bronze_stamp_audit(spark, root).toPandas(), duckdb_result(root, _audit_sql(spark, root)))


@pytest.mark.parametrize("summarize,report", [(value_summaries, drift_report), (null_summaries, audit_report)])
def test_later_runs_read_new_deliveries_only(spark, summarize, report):
    root, path = work_path(spark, "test-landing"), work_path(spark, "test-summaries")
    day = 86_400

    def deliver(values, year):
        stamp = (year - 1970) * 366 * day
        (spark.createDataFrame([(float(v), stamp) for v in values], "value double, updated_at long")
         .write.mode("overwrite").parquet(f"{root}/popularity_primitives.parquet"))
        return report(follow(spark, root, path, ["popularity_primitives"], summarize)).orderBy("delivery", "column_name")

    first = deliver(range(100), 2001).collect()
    # The first year's rows are gone from the folder, so its figures must come from the summaries.
    both = deliver(range(50, 150), 2002).collect()
    assert both[:len(first)] == first and len(both) == 2 * len(first)
    if report is drift_report:
        assert both[1].drift == pytest.approx(0.5, abs=0.01)
    assert deliver(range(50, 150), 2002).collect() == both
