"""Marts brought up to date after a delivery equal marts built anew."""

from __future__ import annotations

from frames import data_dir
from pyspark.sql import functions as F

from strata.plans.gold import MART_NAMES
from strata.plans.gold.marts import build_mart
from strata.plans.gold.refresh import STAMP, fold_changes, publish_marts, read_mart, refresh_marts
from strata.sinks.tables import work_path
from strata.tables import Catalog, read_table

LATE = 1759276800


def _rows(df) -> list[str]:
    return sorted(r["row"] for r in df.select(F.to_json(F.struct(*sorted(df.columns))).alias("row")).collect())


def test_refresh_equals_full_build(spark):
    root, gold = data_dir("odd"), work_path(spark, "test-gold")
    games = read_table(spark, root, "games")
    late = games.where(F.col("updated_at") >= LATE)
    publish_marts(Catalog(spark, root, {"games": games.where(F.col("updated_at") < LATE)}), gold)
    before = {mart: {(str(r["id"]), r[STAMP]) for r in read_mart(spark, f"{gold}/{mart}").collect()}
              for mart in MART_NAMES}
    changes = {(r["mart"], r["id"]): r["change"] for r in refresh_marts(Catalog(spark, root), late, gold).collect()}
    assert {mart for mart, _ in changes} == set(MART_NAMES)
    for mart in MART_NAMES:
        stored = read_mart(spark, f"{gold}/{mart}")
        assert _rows(stored.drop(STAMP)) == _rows(build_mart(Catalog(spark, root), mart)), mart
        after = {(str(r["id"]), r[STAMP]) for r in stored.collect()}
        ids, earlier = {i for i, _ in after}, {i for i, _ in before[mart]}
        assert {i for m, i in changes if m == mart} == {i for i, _ in after ^ before[mart]}
        for i in earlier - ids:
            assert changes[mart, i] == "removed"
        for i in ids - earlier:
            assert changes[mart, i] == "added"
    assert refresh_marts(Catalog(spark, root), late, gold).collect() == []
    timeline = f"{gold}/release_timeline"
    rows = _rows(read_mart(spark, timeline))
    fold_changes(spark, timeline)
    assert _rows(read_mart(spark, timeline)) == rows
