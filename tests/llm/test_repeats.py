from __future__ import annotations

import hashlib
import random

import numpy as np
from brute_text import ODD_TEXTS

from strata.llm import repeats as r
from strata.llm.textbatch import TextBatch


def _covered(texts: list[bytes], length: int) -> list[bytearray]:
    """Flags of the bytes in strings that start more than once, by counting every string."""
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    flags = [bytearray(len(t)) for t in texts]
    for t, f in zip(texts, flags, strict=True):
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                f[i:i + length] = b"\1" * length
    return flags


def _corpus(length: int) -> list[str]:
    """Texts that share passages from just below to far above ``length``, copies and periodic runs."""
    rng = random.Random(8)

    def some(n: int) -> str:
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [some(n) for n in (length - 3, length - 1, length, length + 1, 2 * length, 5 * length)]
    texts = ["".join(rng.choice([some(rng.randrange(3 * length)), rng.choice(shared)])
                     for _ in range(rng.randrange(5))) for _ in range(150)]
    for text in texts[:20]:
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + "X" + text[at:])
    return [*texts, *texts[:5], "a" * 3 * length, "abc" * length, *ODD_TEXTS[1:]]


def _check(spark, length: int, most_pieces: int) -> None:
    texts = _corpus(length)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    raw = [t.encode() for t in texts]
    flags = _covered(raw, length)
    rows = r.remove_repeats(docs, length, most_pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, gone = raw[row["doc_id"]], flags[row["doc_id"]]
        assert row["n_bytes"] == len(text)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.frombuffer(gone, np.uint8), [0]))
                                       .astype(np.int8))).tolist()
        assert [x for run in row["removed"] for x in (run["start"], run["end"])] == edges
    assert sum(map(sum, flags)) > 1000


def test_equals_counting_every_string(spark):
    _check(spark, 40, r.MOST_PIECES)


def test_split_blocks_give_the_same(spark):
    _check(spark, 30, most_pieces=2)


def test_texts_that_repeat_themselves_give_few_rows(spark):
    texts = [" " * 1_000_000, "ab\n" * 100_000, "x"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, version long, text string")
    every = r.Sieve(np.full(1 << 18, ~np.uint64(0)))
    assert r._placed_pieces(docs, r.LENGTH, every).count() < 500
    kept = {row["doc_id"]: bytes(row["kept"]) for row in r.remove_repeats(docs).collect()}
    assert kept == {0: b"", 1: b"", 2: b"x"}


def test_texts_longer_than_places_reach(monkeypatch):
    data = np.random.RandomState(4).randint(97, 123, 5000).astype(np.uint8)
    batch = TextBatch(data, np.array([0, len(data)]))
    wanted = r.pieces(batch, 40)
    monkeypatch.setattr(r, "_PLACE", np.uint64(255))
    assert all(np.array_equal(x, y) for x, y in zip(r.pieces(batch, 40), wanted, strict=True))


def test_suffix_sorting_finds_equal_strings():
    rng = np.random.RandomState(3)
    data = rng.randint(97, 99, 3000).astype(np.uint8)
    data[2000:2100] = data[100:200]
    starts = np.flatnonzero(rng.rand(2900) < 0.8)
    for length in (14, 17, 50, 100):
        strings = [data[s:s + length].tobytes() for s in starts]
        wanted = [strings.count(x) > 1 for x in strings]
        assert r.repeated_strings(data, starts, length).tolist() == wanted


def test_equal_strings_have_equal_picks():
    rng = random.Random(2)
    middle = "".join(rng.choice("abc") for _ in range(500))
    batch = TextBatch.from_texts(["x" * 50 + middle, middle + "y" * 70, "short"])
    found = r.pieces(batch, 100)
    ends = {0: 550, 1: 570, 2: 5}
    for text, size in ends.items():
        own = found.text == text
        assert (found.end[own] - found.start[own] - 99).sum() == max(0, size - 99)
    assert len(set(found.content[found.text == 0]) & set(found.content[found.text == 1])) > 3


def test_report(spark, tmp_path, odd_docs):
    text = "é" + "".join(chr(97 + i * i % 26) for i in range(150)) * 2
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (3, None), (None, "ab")],
                                 "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {tuple(x) for x in r.repeat_report(spark, str(tmp_path)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows == {(1, 302, 302, 1, nothing), (2, 302, 302, 1, nothing), (3, 0, 0, 0, nothing),
                    (None, 2, 0, 0, hashlib.sha256(b"ab").hexdigest())}
    assert r.remove_repeats(odd_docs).count() == odd_docs.count()
    assert r.remove_repeats(odd_docs.limit(0)).collect() == []
