"""Search answers equal those of scoring every document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from frames import data_dir, duckdb_result
from strata.plans.search import index
from strata.plans.search.index import build_index, game_search_top10, search
from strata.plans.search.words import search_terms_report, text_words
from strata.sinks.tables import work_path

CURRENT = "SELECT * FROM {} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"


def _full_scan(texts, requests):
    """The ten best ids and scores per request, from the scores of all documents."""
    counts = {i: Counter(words) for i, words in texts.items() if words}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    mean = sum(lengths.values()) / max(len(lengths), 1)
    holders = Counter(w for c in counts.values() for w in c)
    out = {}
    for request, words in requests.items():
        scores = defaultdict(float)
        for w in set(words):
            rarity = math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5))
            for i, c in counts.items():
                if c[w]:
                    scores[i] += rarity * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * lengths[i] / mean))
        out[request] = sorted(((-round(s, 6), i) for i, s in scores.items()))[:10]
    return out


def _check(rows, wanted):
    got = defaultdict(dict)
    for r in rows:
        got[r[0]][r["position"]] = r
    assert set(got) == {r for r, best in wanted.items() if best}
    for request, places in got.items():
        assert sorted(places) == list(range(1, len(wanted[request]) + 1))
        for place, (score, found) in enumerate(wanted[request], 1):
            assert places[place]["score"] == pytest.approx(-score, abs=2e-6)
            tied = sum(abs(s - score) < 2e-6 for s, _ in wanted[request]) > 1
            assert tied or place == 10 or places[place][2] == found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answers_equal_a_full_scan(spark, scale):
    root = data_dir(scale)
    games = duckdb_result(root, f"SELECT id, name, summary FROM ({CURRENT.format('games')})")
    texts = {r.id: text_words(r.name or None) + text_words(r.summary or None)
             for r in games.astype(object).where(games.notna(), None).itertuples()}
    names = duckdb_result(root, f"SELECT id, name FROM ({CURRENT.format('franchises')})")
    wanted = _full_scan(texts, {r.id: text_words(r.name) for r in names.itertuples()})
    _check(game_search_top10(spark, root).collect(), wanted)


def test_common_words_only_add_to_scores(spark):
    texts = {i: ["the"] * (i % 3 + 1) + [f"w{i % 40}"] + ["of"] * (i % 2) for i in range(400)} | {400: [], 401: ["rare"]}
    requests = {1: ["the", "w7"], 2: ["the"], 3: ["the", "of"], 4: ["rare", "the", "the"], 5: ["unknown"], 6: []}
    path = work_path(spark, "test-search")
    build_index(spark.createDataFrame(list(texts.items()), "id long, words array<string>"), path)
    asked = spark.createDataFrame(list(requests.items()), "request_id long, words array<string>")
    _check(search(spark, path, asked).collect(), _full_scan(texts, requests))


def test_only_the_best_of_a_block_leave_it(spark, monkeypatch):
    texts = {i: ["the"] * (i % 7 + 1) + [f"w{i % 3}"] for i in range(300)}
    requests = {i: ["the", f"w{i}"] for i in range(4)}
    postings = pa.table({"word": ["the"] * 300, "id": range(300), "weight": [1.0 + i % 7 for i in range(300)]})
    best = index._best_of_block(pa.table({"asked": [["the"], ["the", "w9"]], "goal": [0.0, 8.0]}), postings)
    assert best.to_pydict() == {"asked": [["the"]] * 10, "id": list(range(6, 76, 7)), "score": [7.0] * 10}

    monkeypatch.setattr(index, "BLOCK_ROWS", 100)
    monkeypatch.setattr(index, "BLOCK_REQUESTS", 2)
    path = work_path(spark, "test-search")
    build_index(spark.createDataFrame(list(texts.items()), "id long, words array<string>"), path)
    asked = spark.createDataFrame(list(requests.items()), "request_id long, words array<string>")
    _check(search(spark, path, asked).collect(), _full_scan(texts, requests))


def test_no_documents(spark):
    path = work_path(spark, "test-search")
    build_index(spark.createDataFrame([(1, [])], "id long, words array<string>"), path)
    asked = spark.createDataFrame([(1, ["a"])], "request_id long, words array<string>")
    assert search(spark, path, asked).collect() == []


def test_words_of_names():
    assert text_words("  The ﬁnal FÖRT-2²! \U0001f600") == ["the", "final", "fört", "22"]
    assert text_words(None) == text_words("") == text_words("--") == []


def test_terms_and_their_rarity(spark):
    names = [(1, "Red red Fox"), (2, "RED"), (3, None), (4, "!"), (5, "fox-hunt")]
    rows = search_terms_report(spark.createDataFrame(names, "id long, name string")).collect()
    got = {(r.game_id, r.term): (r.term_count, r.game_count, round(r.idf, 9)) for r in rows}
    half = round(math.log(3 / 2), 9)
    assert got == {(1, "red"): (2, 2, half), (1, "fox"): (1, 2, half), (2, "red"): (1, 2, half),
                   (5, "fox"): (1, 2, half), (5, "hunt"): (1, 1, round(math.log(3), 9))}
