"""Sketch-based estimates checked against exact answers and their error bounds."""

from __future__ import annotations

import pytest

from frames import data_dir, duckdb_result
from strata.plans.analytics import estimates

SCALES = ["sf0.01", "odd", "sf0.1"]

CURRENT_RELEASES = ("WITH cur AS (SELECT * FROM release_dates QUALIFY row_number() OVER "
                    "(PARTITION BY id ORDER BY updated_at DESC) = 1) ")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_games_per_platform_year(spark, scale):
    root = data_dir(scale)
    exact = duckdb_result(root, CURRENT_RELEASES + (
        "SELECT platform AS platform_id, y AS release_year, count(DISTINCT game) AS n "
        "FROM cur WHERE y > 0 AND platform IS NOT NULL GROUP BY ALL"))
    want = {(r.platform_id, r.release_year): r.n for r in exact.itertuples()}
    got = {(r.platform_id, r.release_year): r.distinct_games_est
           for r in estimates.approx_distinct_games_per_platform_year(spark, root).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("scale", SCALES)
def test_rating_quantiles_by_genre(spark, scale):
    root = data_dir(scale)
    values = duckdb_result(root, (
        "WITH g AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id "
        "ORDER BY updated_at DESC) = 1), "
        "l AS (SELECT * FROM lookups WHERE entity = 'genres' QUALIFY row_number() OVER "
        "(PARTITION BY entity, id ORDER BY updated_at DESC) = 1), "
        "e AS (SELECT DISTINCT g.id AS game, unnest(list_distinct(g.genres)) AS genre, "
        "g.total_rating FROM g WHERE g.total_rating IS NOT NULL) "
        "SELECT genre, list(total_rating ORDER BY total_rating) AS vals FROM e "
        "WHERE genre IN (SELECT id FROM l) GROUP BY genre"))
    lists = {int(r.genre): list(r.vals) for r in values.itertuples()}
    got = {r.genre_id: r for r in estimates.approx_rating_quantiles_by_genre(spark, root).collect()}
    assert set(got) == set(lists)
    for genre, vals in lists.items():
        n = len(vals)
        row = got[genre]
        assert row.n == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (genre, q)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_platforms(spark, scale):
    root = data_dir(scale)
    exact = duckdb_result(root, CURRENT_RELEASES + (
        "SELECT platform AS platform_id, count(*) AS n FROM cur "
        "WHERE platform IS NOT NULL GROUP BY ALL"))
    counts = {r.platform_id: r.n for r in exact.itertuples()}
    total = sum(counts.values())
    got = {r.platform_id: r.estimated_rows
           for r in estimates.approx_heavy_platforms(spark, root).collect()}
    assert {p for p, n in counts.items() if n >= 0.02 * total} <= set(got)
    for p, est in got.items():
        assert counts.get(p, 0) >= 0.01 * total
        assert abs(est - counts[p]) <= 0.005 * total
