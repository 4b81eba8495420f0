from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from strata.llm import codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def _distance(a: list[int], b: list[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def _brute(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict[int, tuple[str, int]], str]:
    """Codes and errors by comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[k * width:(k + 1) * width] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def assign() -> dict[int, list[tuple[int, int]]]:
        return {i: [min((_distance(part, entry), e) for e, entry in enumerate(book))
                    for part, book in zip(v, books, strict=True)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for k, book in enumerate(books):
            for e in range(len(book)):
                own = [cut[i][k] for i in cut if found[i][k][1] == e]
                if own:
                    book[e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    codes = {i: ("".join(f"{e:02x}" for _, e in v), sum(d for d, _ in v)) for i, v in assign().items()}
    told = ",".join(str(x) for book in books for entry in book for x in entry)
    return codes, sha256(told.encode()).hexdigest()


@pytest.mark.parametrize("step", [0.001, 1 / 64])  # coarse steps make many ties
def test_equals_full_search(spark, step):
    rng = random.Random(4)
    rows = [(i, [float(np.float32(round(rng.gauss(0, 0.1) / step) * step)) for _ in range(16)], rng.choice([1, 2, None]), "x")
            for i in rng.sample(range(1000), 300)]
    rows += [(1001, None, 1, "x"), (1002, [math.nan] * 16, 1, "x"), (1003, [None] + [0.5] * 15, 1, "x"),
             (-5, [math.inf] * 16, 1, "x")]
    codes, told = _brute(rows, 4, 20, 2)
    found = codebooks.compressed(spark.createDataFrame(rows, SCHEMA).repartition(4), 4, 20, 2).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes
    assert len(found) == 300 and {r["codebooks_sha256"] for r in found} == {told}
    label = {i: k for i, _, k, _ in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in codes.items() if label[i] == label[r["vec_id"]])


def test_nearest_keeps_the_first_of_ties():
    rng = np.random.RandomState(0)
    for spread in (2, 50, 1 << 23):
        parts, entries = rng.randint(-spread, spread, (400, 3)), rng.randint(-spread, spread, (30, 3))
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        index, distance = codebooks.nearest(parts, entries)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_vectors(spark):
    """Other sizes and huge components have no code; ids may be null or repeated."""
    rows = [(1, [0.5] * 16, 1, "x"), (1, [0.5] * 16, 1, "x"), (1, [0.25] * 16, 1, "x"), (None, [0.1] * 16, None, "x"),
            (2, [0.5] * 15, 1, "x"), (3, [1e30] * 16, 2, "x"), (4, [], None, "x"), (5, None, 1, "x"),
            (6, [-0.001] * 16, 1, "x")]
    found = codebooks.compressed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 8
    assert {r["vec_id"] for r in found if r["code"] is None} == {2, 3, 4}
    assert all((r["error"] is None) == (r["code"] is None) for r in found)
    empty = codebooks.compressed(spark.createDataFrame(rows[7:8], SCHEMA))
    assert empty.collect() == [] and empty.columns == [
        "vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codebooks.compressed(spark.createDataFrame([], SCHEMA)).collect() == []
    (alone,) = codebooks.compressed(spark.createDataFrame(rows[3:4], SCHEMA)).collect()
    assert alone["code"] is None
