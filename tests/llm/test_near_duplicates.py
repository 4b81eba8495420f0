from __future__ import annotations

import random

import numpy as np
import pytest
from brute_text import ODD_TEXTS, shingle_set

from strata.llm import near_duplicates as nd
from strata.llm.textbatch import TextBatch


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest id reachable over links, by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i: int) -> int:
        return i if group[i] == i else root(group[i])

    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and (
                    100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: root(i) for i in texts}


def _corpus() -> dict[int, str]:
    """Texts with copies that change from nothing to a sixth of their shingles, and chains of copies."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts: list[str] = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
            base = copy if rng.random() < 0.5 else base
    crowd = [rng.choice(words) for _ in range(150)]
    for i in range(150):  # more near copies than a region holds
        copy = list(crowd)
        copy[i] = "changed"
        copy[rng.randrange(150)] = "again"
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts + texts[:40]))


def test_groups_equal_all_pairs(spark):
    texts = _corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(7)
    wanted = _groups(texts)
    rows = nd.find_groups(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["component_id"] == wanted[r["doc_id"]]
        assert r["n_shingles"] == len(shingle_set(texts[r["doc_id"]]))
        assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert len(set(wanted.values())) > 40


def test_pages_of_one_template(spark):
    """All pages are much alike, but only two and two are similar enough; most cells hold one of two."""
    rng = random.Random(5)
    frame = [f"t{rng.randrange(10**6)}" for _ in range(420)]
    texts = {}
    for i in range(0, 900, 2):
        shared = [f"s{i}x{k}" for k in range(20)]
        for j in (i, i + 1):
            texts[j] = " ".join([*frame, *shared, *(f"o{j}x{k}" for k in range(60))])
    sets = [shingle_set(texts[i]) for i in range(3)]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) > 0.77
    assert len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.74
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {r["doc_id"]: r["component_id"] for r in nd.find_groups(docs).collect()}
    assert found == {i: i - i % 2 for i in texts}


@pytest.mark.parametrize("cell", [40, 2000])
def test_crowds_are_dealt_to_cells(spark, monkeypatch, cell):
    """The same groups, whether a crowd fits into one cell or not."""
    monkeypatch.setattr(nd, "CELL", cell)
    rng = random.Random(6)
    frame = [f"t{rng.randrange(10**6)}" for _ in range(210)]
    texts = {i: " ".join([*frame, *(f"s{i // 2}x{k}" for k in range(10)), *(f"o{i}x{k}" for k in range(30))])
             for i in range(200)}
    copies = {i: " ".join([*frame[:-1], f"c{i}", *frame[:40]]) for i in range(300, 420)}
    docs = spark.createDataFrame(list((texts | copies).items()), "doc_id bigint, text string").repartition(5)
    found = {r["doc_id"]: r["component_id"] for r in nd.find_groups(docs).collect()}
    assert found == _groups(texts | copies)


def test_one_id_with_two_texts(spark):
    """A near copy of either text belongs to the id's group."""
    rng = random.Random(9)
    one, other = ([f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(2))
    rows = [(5, one), (5, other), (7, [*one[:-1], "x"]), (8, [*other[:-1], "y"]), (9, other[:20])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in nd.find_groups(docs).collect()}
    assert found == {5: 5, 7: 5, 8: 5, 9: 9}


def test_odd_rows(spark, odd_docs):
    rows = nd.find_groups(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_id == {None: None, **{i: 4 if i == 5 else i for i in range(1, len(ODD_TEXTS))}}
    left = nd.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [
        i for i in range(len(ODD_TEXTS)) if i != 5]
    assert nd.find_groups(odd_docs.limit(0)).collect() == []


def test_neighbours_of_sorted_keys():
    rng = np.random.RandomState(0)
    values = np.sort(rng.randint(0, 40, 500)).repeat(nd.MOST_DEPTH).reshape(500, -1).astype(">u4")
    values[:200] = 0  # a crowded region
    keys = np.concatenate((np.zeros((500, 1), np.uint8), values.view(np.uint8)), axis=1)
    sketches = rng.randint(0, 2, (500, 20)).astype(np.uint8)
    component = np.arange(500) // 2
    i, j = nd.neighbours(keys, np.arange(500), component, sketches)
    centres = set(nd.hubs(np.arange(200), sketches[:200]).tolist())
    wanted = {(a, b) for a in range(500) for b in range(a + 1, 500)
              if (keys[a] == keys[b]).all() and component[a] != component[b]
              and (a >= 200 or a in centres or b in centres)
              and (sketches[a] == sketches[b]).mean() >= nd.LEAST_AGREEMENT}
    assert {(min(p), max(p)) for p in zip(i.tolist(), j.tolist(), strict=True)} == wanted


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    a = [rng.choice(words) for _ in range(2000)]
    b = a[:1500] + [rng.choice(words) for _ in range(300)]
    _, _, values = nd.signatures(TextBatch.from_texts([" ".join(a), " ".join(b)]))
    x, y = shingle_set(" ".join(a)), shingle_set(" ".join(b))
    assert abs((values[0] == values[1]).mean() - len(x & y) / len(x | y)) < 0.25
