from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
from brute_text import ODD_TEXTS
from tokenizers import Tokenizer

from strata.llm import packing
from strata.llm.tokens import BYTE_LEVEL, byte_level


@cache
def _plain() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL))


def _ids(text: str | None) -> list[int]:
    return [*_plain().encode(text or "", add_special_tokens=False).ids, 0]


def _check(rows: list, texts: list[str | None], capacity: int) -> int:
    """All tokens are placed once, without gaps; returns the number of sequences."""
    wanted = []
    for text in texts:
        ids = _ids(text)
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            data = b"".join(i.to_bytes(4, "little") for i in ids[a:b])
            wanted.append((piece, a, b - a, zlib.crc32(data)))
    assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(wanted)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def _fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, used: tuple[int, ...]) -> None:
        nonlocal best
        if len(used) >= best:
            return
        if i == len(lengths):
            best = len(used)
            return
        for k in {u: k for k, u in enumerate(used)}.values():
            if used[k] + lengths[i] <= capacity:
                place(i + 1, (*used[:k], used[k] + lengths[i], *used[k + 1:]))
        place(i + 1, (*used, lengths[i]))

    place(0, ())
    return best


def test_bound_never_exceeds_the_fewest():
    rng = random.Random(3)
    tight = 0
    for _ in range(150):
        capacity = rng.choice([10, 12, 17])
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 8))]
        bound = packing.least_sequences(np.bincount(lengths, minlength=capacity + 1))
        fewest = _fewest(lengths, capacity)
        assert bound <= fewest
        tight += bound == fewest
    assert tight > 120


def test_bound_holds_for_all_full_sequences():
    """Whatever fits into one sequence needs one."""
    for n in (1, 2, 3, 4):
        for lengths in combinations_with_replacement(range(1, 13), n):
            if sum(lengths) <= 12:
                assert packing.least_sequences(np.bincount(lengths, minlength=13)) == 1


def test_best_fit_takes_the_least_room():
    sequence, offset = packing.best_fit(np.array([3, 6, 5, 2, 4]), 10)
    assert sequence.tolist() == [1, 0, 1, 1, 0] and offset.tolist() == [5, 0, 0, 8, 6]


def test_documents_fill_sequences(spark, monkeypatch):
    """Many small parts exchange pieces until they need as few sequences as one part would."""
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab c\n") for _ in range(rng.choice([5, 40, 90, 400]))) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    monkeypatch.setattr(packing, "PART", 60)
    rows = packing.packed(docs, capacity=64).collect()
    taken = _check(rows, texts, 64)
    bound = packing.least_sequences(np.bincount([r["length"] for r in rows], minlength=65))
    assert bound <= taken <= bound + 2


def test_odd_documents(spark, odd_docs):
    rows = packing.packed(odd_docs, capacity=512).collect()
    assert _check(rows, [*ODD_TEXTS, ODD_TEXTS[-1]], 512) < len(rows)
    assert sum(r["doc_id"] is None for r in rows) == 1
    assert packing.packed(odd_docs.limit(0)).collect() == []


def test_ids_equal_the_plain_tokenizer():
    special = "a <|endoftext|>  <|endoftext|>b"
    texts = [*[t or "" for t in ODD_TEXTS], special, " " * 150_000 + "x", "don't 12 ½ 　\x85 é́ \r\n\n x"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL))
    for text in texts:
        assert byte_level(special=True).encode(text) == plain.encode(text, add_special_tokens=False).ids
    plain.encode_special_tokens = True
    assert byte_level().encode(special) == plain.encode(special, add_special_tokens=False).ids
    assert b"".join(byte_level().token_bytes[i] for i in byte_level().encode("é a\n")) == "é a\n".encode()
