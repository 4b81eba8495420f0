"""Graph queries against plain-Python answers (union-find, path walking,
power iteration) on a regular scale and on the odd tables."""

from __future__ import annotations

import pytest

import brute
from frames import data_dir
from strata.plans.analytics import graphs

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_game_family_components(spark, scale):
    root = data_dir(scale)
    got = {r.game_id: (r.component_id, r.component_size)
           for r in graphs.game_family_components(spark, root).collect()}
    assert got == brute.game_components(root)


@pytest.mark.parametrize("scale", SCALES)
def test_company_ultimate_parent(spark, scale):
    root = data_dir(scale)
    got = {r.company_id: (r.root_company_id, r.depth)
           for r in graphs.company_ultimate_parent(spark, root).collect()}
    assert got == brute.ultimate_parents(root)


@pytest.mark.parametrize("scale", SCALES)
def test_related_game_pagerank(spark, scale):
    root = data_dir(scale)
    got = {r.game_id: r.rank for r in graphs.related_game_pagerank(spark, root).collect()}
    want = brute.pagerank(root)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_parent_cycle_and_chain(spark):
    """A chain into a 3-cycle, a self-parent and an unknown parent."""
    from strata.operators.graph import resolve_roots

    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 2), (5, 5), (6, 99), (7, None), (8, 7)],
        "id bigint, parent bigint")
    got = {r.id: (r.root, r.depth) for r in resolve_roots(edges).collect()}
    assert got == {1: (2, 1), 2: (2, 0), 3: (2, 2), 4: (2, 1), 5: (5, 0), 6: (6, 0),
                   7: (7, 0), 8: (7, 1)}
