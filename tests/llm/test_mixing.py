from __future__ import annotations

import random

from brute_text import ODD_TEXTS, words
from pytest import approx

from strata.llm import mixing as m


def _dealt(sizes: dict[str | None, int], weights=m.WEIGHTS) -> dict[str | None, float]:
    """Deal by weight, cut at twice the size, and deal the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    got, left = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        takers = [s for s in names if got[s] < 2 * sizes[s] - 1e-9]
        total = sum(weight[s] for s in takers)
        dealt, left = left, 0.0
        for s in takers:
            got[s] += dealt * weight[s] / total
            left += max(0.0, got[s] - 2 * sizes[s])
            got[s] = min(got[s], 2.0 * sizes[s])
    return got


def _docs(spark):
    rng = random.Random(9)
    names = ["a"] * 12 + ["Z", "é", "b", None, "\U0001f600", "￮"]
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(names)) for i in range(3000)]
    rows += [(5000 + i, "big " * 4000, "huge") for i in range(2)] + [(9000, "x", "tiny")]
    return spark.createDataFrame(rows, "doc_id int, text string, source string")


def test_targets_and_takings(spark):
    docs = _docs(spark)
    rows = m.mix(m.measured(docs)).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(words(r["text"]))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    wanted = _dealt(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == approx(wanted[r["source"]], rel=1e-9)
    for source, total in taken.items():
        largest = max(r["size"] for r in rows if r["source"] == source)
        assert abs(total - wanted[source]) <= largest / 2 + 1e-6
    again = m.mix(m.measured(docs.repartition(5))).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted(
        (r["doc_id"], r["taken"]) for r in rows)


def test_larger_budget_takes_a_superset(spark):
    docs = m.measured(_docs(spark))
    small, large = ({r["doc_id"]: r["taken"] for r in m.mix(docs, share=x).collect()}
                    for x in (0.4, 0.5))
    assert all(large[i] >= n for i, n in small.items())
    assert sum(large.values()) > sum(small.values())


def test_odd_rows(spark, odd_docs):
    rows = m.mix(m.measured(odd_docs)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert {r["kept"] for r in rows} == {"kept?"}
    assert m.mix(m.measured(odd_docs.limit(0))).collect() == []
    silent = odd_docs.where("text is null or text = ''")
    assert {r["taken"] for r in m.mix(m.measured(silent)).collect()} == {0}
