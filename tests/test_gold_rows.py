"""Marts on rows made for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from strata.plans.gold import marts

GAMES = [(1, "One", 80.0, 5, 7), (2, None, None, None, None)]
GAME_COLUMNS = "id bigint, name string, total_rating double, total_rating_count bigint, hypes bigint"


def test_localization_coverage(spark):
    games = spark.createDataFrame(GAMES, GAME_COLUMNS)
    types = spark.createDataFrame([(1, "Audio"), (2, "Subtitles"), (3, "Interface")], "id bigint, name string")
    # Game 1 has 8 languages: all as interface, two of them as audio as well, one twice.
    rows = [(1, k, 3) for k in range(8)] + [(1, 0, 1), (1, 1, 1), (1, 1, 1), (1, 2, None), (1, None, 2),
                                            (2, 5, 2), (3, 5, 2)]
    supports = spark.createDataFrame(rows, "game bigint, language bigint, language_support_type bigint")
    got = {r["id"]: r for r in marts.localization_coverage_mart(supports, types, games).collect()}
    assert set(got) == {1, 2}  # game 3 is unknown
    columns = ["game_name", "total_languages", "audio_languages", "subtitle_languages",
               "interface_languages", "localization_tier"]
    assert [got[1][c] for c in columns] == ["One", 8, 2, 0, 8, "Broad (8-14)"]
    assert [got[2][c] for c in columns] == [None, 1, 0, 1, 0, "Limited (1-2)"]


def test_multiplayer_insights(spark):
    games = spark.createDataFrame(GAMES, GAME_COLUMNS)
    platforms = spark.createDataFrame([(6, "PC")], "id bigint, name string")
    flags = "onlinecoop offlinecoop lancoop campaigncoop splitscreen dropin".split()
    caps = "onlinemax onlinecoopmax offlinemax offlinecoopmax".split()
    rows = [(10 + i, game, platform, online, offline, None, True, False, None, 4, 2, None, 1)
            for i, (game, platform, online, offline) in enumerate([
                (1, 6, True, True), (1, None, True, False), (2, 9, None, True), (2, 6, False, None),
                (3, 6, True, True)])]
    schema = ", ".join(["id bigint", "game bigint", "platform bigint", *(f"{c} boolean" for c in flags),
                        *(f"{c} bigint" for c in caps)])
    got = {r["id"]: r for r in marts.multiplayer_insights_mart(
        spark.createDataFrame(rows, schema), games, platforms).collect()}
    assert {i: (r["game_name"], r["platform_name"], r["coop_category"]) for i, r in got.items()} == {
        10: ("One", "PC", "Full Co-op"), 11: ("One", None, "Online Only"),
        12: (None, None, "Offline Only"), 13: (None, "PC", "Competitive / Other")}
    assert (got[10]["onlinemax"], got[10]["offlinemax"], got[10]["total_rating"]) == (4, None, 80.0)


def _day(days: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(days=days)


def _names(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, name string, description string")


def test_company_scorecard(spark):
    games = spark.createDataFrame(
        [(1, 70.0, None, 70.125, 3, [5, 6, 99]), (2, 81.0, 60.0, None, 4, [6]), (3, None, None, 50.0, None, None)],
        "id bigint, rating double, aggregated_rating double, total_rating double, total_rating_count bigint, "
        "genres array<bigint>")
    # Company 1 is twice on game 1, in two roles; game 9 is unknown, and so is company 8.
    involved = spark.createDataFrame(
        [(1, 1, True, None, False, None), (1, 1, False, True, False, None), (1, 2, True, True, None, True),
         (1, 9, None, False, True, None), (2, 3, False, False, False, False), (8, 1, True, True, True, True)],
        "company bigint, game bigint, developer boolean, publisher boolean, porting boolean, supporting boolean")
    companies = spark.createDataFrame(
        [(1, "Studio", "text", 4), (2, None, None, None), (3, "Idle", None, 4)],
        "id bigint, name string, description string, status bigint")
    got = {r["id"]: r for r in marts.company_scorecard_mart(
        involved, games, companies, _names(spark, (4, "active", None)),
        _names(spark, (5, "Arcade", None), (6, "Puzzle", None))).collect()}
    assert set(got) == {1, 2}
    assert tuple(got[1])[1:] == (1, "Studio", "active", "text", 3, 2, 2, 1, 1, 73.67, 60.0, 70.13, 10, 70.125,
                                 "Puzzle")
    assert tuple(got[2])[1:] == (2, None, None, None, 1, 0, 0, 0, 0, None, None, 50.0, None, 50.0, None)


def test_engine_adoption_trends(spark):
    games = spark.createDataFrame(
        [(1, 80.0, 4, 86400, [7, 7], [6, 99]), (2, 50.0, None, None, [7, 8], None), (3, None, 1, 0, [55], [6])],
        "id bigint, total_rating double, hypes bigint, first_release_date bigint, game_engines array<bigint>, "
        "platforms array<bigint>")
    platforms = spark.createDataFrame([(6, "PC")], "id bigint, name string")
    engines = _names(spark, (7, "Seven", "old"), (8, "Eight", None), (9, "Unused", None))
    got = {r["id"]: tuple(r)[2:] for r in marts.engine_adoption_trends_mart(games, engines, platforms).collect()}
    assert got == {7: ("Seven", "old", 2, 70.0, 4.0, _day(1), _day(1), ["PC"]),
                   8: ("Eight", None, 1, 50.0, None, None, None, None)}


def test_franchise_performance(spark):
    games = spark.createDataFrame(
        [(1, 90.0, 10, 3, [11], None, 0), (2, 60.0, None, None, None, [12, 13], 800 * 86400), (3, None, 5, 4, [], [], None)],
        "id bigint, total_rating double, total_rating_count bigint, hypes bigint, dlcs array<bigint>, "
        "expansions array<bigint>, first_release_date bigint")
    franchises = spark.createDataFrame(
        [(1, "Pair", [1, 1, 2, 77]), (2, "Single", [1, 1]), (3, "Undated", [3, 3, 2]), (4, "Empty", None)],
        "id bigint, name string, games array<bigint>")
    got = {r["id"]: tuple(r)[2:] for r in marts.franchise_performance_mart(franchises, games).collect()}
    assert got == {1: ("Pair", 2, 80.0, 90.0, 60.0, 20, 3.0, 2, 2, _day(0), _day(800), 2),
                   3: ("Undated", 2, 60.0, 60.0, 60.0, 10, 4.0, 0, 2, _day(800), _day(800), 0)}


def test_game_catalog_enriched(spark):
    lists = ["genres", "themes", "platforms", "game_modes", "player_perspectives", "dlcs", "expansions", "remakes",
             "remasters"]
    numbers = ["game_type", "game_status", "first_release_date", "rating_count", "aggregated_rating_count",
               "total_rating_count", "hypes"]
    texts, ratings = ["name", "slug", "summary", "storyline", "url"], ["rating", "aggregated_rating", "total_rating"]
    schema = ", ".join(["id bigint", *(f"{c} string" for c in texts), *(f"{c} bigint" for c in numbers),
                        *(f"{c} double" for c in ratings), *(f"{c} array<bigint>" for c in lists)])
    rows = [(1, " One ", "one", "s", "t", "u", 1, 9, 86400, 2, 3, 5, 7, 70.5, 60.5, 65.5, [5, 5, 6, 99], [], [6], [5],
             [99], [4, 4], None, [1], []),
            (2, *[None] * 5, *[None] * 7, *[None] * 3, *[None] * 9)]
    names = _names(spark, (5, "Five", None), (6, None, None))
    catalog = marts.game_catalog_enriched_mart(
        spark.createDataFrame(rows, schema), dict.fromkeys(marts.CATALOG_NAMED_ARRAYS, names),
        spark.createDataFrame([(6, "PC")], "id bigint, name string"), _names(spark, (1, "main", None)), names)
    got = {r["id"]: tuple(r)[2:] for r in catalog.collect()}
    assert got[1] == (" One ", "one", "s", "t", "main", None, _day(1), 70.5, 2, 60.5, 3, 65.5, 5, 7,
                      ["Five"], [], ["PC"], ["Five"], [], 2, 0, 1, 0, "u")
    assert got[2] == (*[None] * 14, [], [], [], [], [], 0, 0, 0, 0, None)
