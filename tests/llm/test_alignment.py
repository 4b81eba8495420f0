from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
from brute_text import ODD_TEXTS
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment
from strata.llm.tokens import BYTE_LEVEL, PIECES, byte_level

#: Blanks of all kinds, marks that tokenizers use themselves, and letters of several bytes; made up.
MORE_TEXTS = [" a", "a ", "  two  blanks  ", "a \n b", "x\n\n  y", "<s> </s> <|endoftext|> <0x41>", "▁ marked", "tab\t tab",
              "é è", "naïve café — “quoted”", "日本 語 x", "a  b　 c", "  x", "\x00 \x01", "don't 'll", "👩‍👩‍👧 x",
              "word " * 50, "ab" * 400, " ", "word", "word"]


@cache
def _tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    plain.encode_special_tokens = True
    return plain, SentencePieceProcessor(model_file=os.path.join(folder, PIECES))


def _brute(text: str | None) -> tuple[list[int], list[int], list[tuple], list[tuple]]:
    """Tokens of both kinds, groups and links of a whole text, from its tokens' byte ranges."""
    if not text:
        return [], [], [], []
    plain, pieces = _tokenizers()
    a, b = plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    bytes_a = [byte_level().token_bytes[i] for i in a]
    bytes_b = [bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:to_a], b[j:to_b]))
        i, j = to_a, to_b
    starts_a, starts_b = [0, *ends_a], [0, *ends_b]
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if max(starts_a[i], starts_b[j]) < min(ends_a[i], ends_b[j])]
    return a, b, groups, links


def _wanted(texts: list[str | None]) -> list[tuple]:
    found = [_brute(t) for t in texts]
    counts = Counter(link for *_, links in found for link in set(links))
    most: dict[int, int] = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for a, b, groups, links in found:
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[0]] for k in links),
                    sum(counts[k] for k in links), sha256(told.encode()).hexdigest() if a else ""))
    return out


def _compare(spark, texts: list[str | None]) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = {r["doc_id"]: tuple(r)[1:] for r in alignment.aligned(docs).collect()}
    for i, wanted in enumerate(_wanted(texts)):
        assert rows[i] == wanted, texts[i]


def test_equals_whole_texts(spark):
    _compare(spark, [*ODD_TEXTS[:-3], *MORE_TEXTS])


def test_rare_links_are_joined(spark, monkeypatch):
    """With few links sent to all tasks, the others come from a join."""
    rng = random.Random(2)
    letters = "aeinst ABé.,\n "
    monkeypatch.setattr(alignment, "FREQUENT", 40)
    _compare(spark, ["".join(rng.choice(letters) for _ in range(rng.randrange(120))) for _ in range(60)])


def test_odd_rows(spark, odd_docs):
    rows = alignment.aligned(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert sum(r["doc_id"] is None for r in rows) == 1
    assert alignment.aligned(odd_docs.limit(0)).collect() == []
    (nothing,) = alignment.aligned(odd_docs.where("text is null")).collect()
    assert tuple(nothing) == (None, 0, 0, 0, 0, 0, 0, "")


def test_coalesced_intervals():
    groups = alignment.coalesce(np.array([2, 5, 6, 9]), np.array([3, 5, 7, 8, 9]))
    assert groups.first_a.tolist() == [0, 2, 4] and groups.first_b.tolist() == [0, 2, 5]
    assert sorted(zip(groups.link_a.tolist(), groups.link_b.tolist(), strict=True)) == [
        (0, 0), (1, 0), (1, 1), (2, 2), (3, 2), (3, 3), (3, 4)]
