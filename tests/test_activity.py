"""Active games from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from frames import data_dir, duckdb_result
from strata.plans.analytics.activity import active_games_report, daily_games, popularity_active_games_28d


def _exact(rows):
    """(type, day) -> active and returning games, and all games of both ranges."""
    games = defaultdict(lambda: defaultdict(set))
    for kind, day, game in rows:
        games[kind][day].add(game)
    out = {}
    for kind, days in games.items():
        for day in days:
            def seen(first, last):
                return set().union(*(days.get(day - dt.timedelta(i), ()) for i in range(first, last)))
            now, before = seen(0, 28), seen(28, 56)
            out[kind, day] = len(now), len(now & before), len(now | before)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_and_returning_games(spark, scale):
    root = data_dir(scale)
    rows = duckdb_result(root, "SELECT DISTINCT popularity_type AS kind, to_timestamp(calculated_at)::DATE AS day, "
                               "game_id FROM popularity_primitives")
    want = _exact((r.kind, r.day.date(), r.game_id) for r in rows.itertuples())
    got = {(r.popularity_type, r.day): r for r in popularity_active_games_28d(spark, root).collect()}
    assert set(got) == set(want)
    for key, (active, returning, both) in want.items():
        assert abs(got[key].active_games_est - active) <= max(1, 0.05 * active), key
        assert abs(got[key].returning_games_est - returning) <= max(1, 0.05 * both), key


def test_many_games_stay_within_the_error(spark):
    day = 86_400
    rows = spark.range(120_000).selectExpr(
        "1L AS popularity_type", "id % 90000 AS game_id", f"{day} * (id div 2000) AS calculated_at")
    want = _exact((1, dt.date(1970, 1, 1) + dt.timedelta(i // 2000), i % 90_000) for i in range(120_000))
    for r in active_games_report(daily_games(rows)).collect():
        active, returning, both = want[1, r.day]
        assert abs(r.active_games_est - active) <= 0.05 * active
        assert abs(r.returning_games_est - returning) <= 0.05 * both
