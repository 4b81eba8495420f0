"""Name matching and late versions against plain-Python answers."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

import brute
from frames import data_dir
from strata.plans.analytics import history, names, popularity, releases
from strata.plans.silver import refine
from strata.sinks.tables import work_path

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_game_name_collisions(spark, scale):
    root = data_dir(scale)
    got = {r.normalized_name: (list(r.game_ids), r.games)
           for r in names.game_name_collisions(spark, root).collect()}
    want = {k: (v, len(v)) for k, v in brute.name_groups(root, "games").items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_company_name_dedup(spark, scale):
    root = data_dir(scale)
    got = {r.normalized_name: (list(r.company_ids), r.survivor_id, r.companies)
           for r in names.company_name_dedup(spark, root).collect()}
    want = {k: (v, v[0], len(v)) for k, v in brute.name_groups(root, "companies").items()}
    assert got == want


def test_name_normalization_laws():
    cases = {"  The  Game\t": "the game", "ﬁnal": "final", "ＡＢＣ": "abc", None: None}
    for raw, want in cases.items():
        assert names.normalize_name_text(raw) == want


@pytest.mark.parametrize("scale", SCALES)
def test_late_game_versions(spark, scale):
    root = data_dir(scale)
    got = sorted(tuple(r) for r in history.late_game_versions(spark, root)
                 .select("id", "updated_at", "newer_updated_at", "position").collect())
    assert got == sorted(brute.late_versions(root))


def test_late_versions_across_chunks(spark):
    """A chunk of two rows forces the running maximum to be carried between chunks."""
    rows = spark.createDataFrame(
        [(1, 5, 0), (2, 1, 1), (1, 3, 2), (2, 2, 3), (1, 4, 4), (1, 9, 5), (1, 9, 6),
         (3, None, 7), (1, 8, 8)], "id bigint, updated_at bigint, position bigint")
    got = sorted(tuple(r) for r in history.late_versions_report(rows, chunk=2).collect())
    assert got == [(1, 3, 5, 2), (1, 4, 5, 4), (1, 8, 9, 8)]


def test_history_merge_closes_the_interval_before(spark):
    """Versions made up for the test: a later delivery brings a newer and an older one."""
    schema = "id bigint, updated_at bigint, name string, status bigint, parent bigint"
    first = spark.createDataFrame([(1, 10, "a", 1, None), (2, 10, "b", None, 1)], schema)
    second = spark.createDataFrame([(1, 30, "c", 1, None), (1, 5, "z", 1, None), (1, 10, "a", 1, None)], schema)
    path = work_path(spark, "test-history")
    for delivery, rows in (("1", first), ("2", second), ("2", second)):
        history.merge_history(spark, rows, path, delivery)
    columns = ["id", "version", "name", "valid_from", "valid_to", "is_current"]
    got = sorted(tuple(r) for r in history.read_history(spark, path).select(
        *columns[:3], F.unix_seconds("valid_from"), F.coalesce(F.unix_seconds("valid_to"), F.lit(0)),
        "is_current").collect())
    assert got == [(1, 1, "z", 5, 10, False), (1, 2, "a", 10, 30, False), (1, 3, "c", 30, 0, True),
                   (2, 1, "b", 10, 0, True)]


def test_cadence_counts_gaps_between_days(spark):
    """Three titles on two days: one gap of 100 days."""
    franchises = spark.createDataFrame([(1, "f", [1, 2, 3])], "id bigint, name string, games array<bigint>")
    games = spark.createDataFrame([(1, 86400), (2, 86500), (3, 101 * 86400)],
                                  "id bigint, first_release_date bigint")
    row = releases.franchise_release_cadence_report(franchises, games).first()
    assert (row["dated_titles"], row["mean_gap_days"], row["max_gap_days"]) == (3, 100.0, 100)


def test_times_are_utc_in_any_session(spark):
    root = data_dir("sf0.001")
    jobs = [refine.silver_companies, releases.platform_release_lag, popularity.popularity_daily_top100]
    wanted = [sorted(map(str, job(spark, root).drop("_silver_created_at").collect())) for job in jobs]
    for job, rows in zip(jobs, wanted):
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(map(str, job(spark, root).drop("_silver_created_at").collect())) == rows
