"""All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from brute_text import ODD_TEXTS

from strata.llm import secrets as s

HEX = "0123456789abcdef" * 3


def _plain(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text)
                           if len(m[0]) >= 32])


TEXTS = [*ODD_TEXTS, f"é token = \"{HEX}\" end", "token=secret: abcdefghij", "PassWord:'abcdefgh'",
         "password=short", f"AKIA{'Q' * 12} AKIA{'Q' * 11}", "api_key  :  a.b-c_d/e=f", HEX[:31],
         f"日本 apikey={'x' * 8}AKIA{'7' * 20}", "toKen=abcdefghijk", f"{HEX}G{HEX}"]


def test_known_formats_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in s.find_secrets(docs).collect():
        got = [(x["start"], s.KINDS.index(x["kind"]), x["end"]) for x in row["secrets"]
               if x["kind"] != "random"]
        assert got == _plain(row["text"]), row["text"]


def _token(rng: random.Random, n: int) -> str:
    return "7aB" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n - 3))


def test_random_tokens_are_found_and_words_are_not(spark):
    rng = random.Random(3)
    planted = [_token(rng, 44) for _ in range(60)]
    wordy = ["".join(rng.choice(["the", "ing", "and", "tion", "er", "re", "of"]) for _ in range(12))
             + str(rng.randrange(100)) for _ in range(400)]
    texts = [f"see é {t} here" for t in planted + wordy]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r["secrets"] for r in s.find_secrets(docs).collect()}
    found = [i for i in range(60) if rows[i]]
    assert len(found) >= 55
    assert all([(x["start"], x["end"]) for x in rows[i]] == [(6, 50)] for i in found)
    assert sum(bool(rows[i]) for i in range(60, 460)) <= 2


def test_battery_rejects_what_is_not_random():
    rng = random.Random(1)
    even = [s.chance_as_text(_token(rng, 60)) for _ in range(50)]
    assert sorted(even)[45] < 1e-4
    for text in ("a1" * 30, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                 "01234567-89ab-cdef-0123-456789abcdef", "thethetheandandandoftheof99"):
        assert s.chance_as_text(text) > 0.001


def test_redaction(spark, odd_docs):
    rows = [(1, f"a token={'x' * 9} b {HEX}", 5), (2, "clean", 5), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in s.redact_secrets(docs).collect()}
    hidden = f"a {s.PLACEHOLDER} b {s.PLACEHOLDER}"
    assert got == {1: (hidden, len(hidden)), 2: ("clean", 5), 3: (None, None)}
    overlap = spark.createDataFrame([(f"x token={HEX} y",)], "text string")
    assert s.redact_secrets(overlap).first()["text"] == f"x {s.PLACEHOLDER} y"
    assert s.find_secrets(odd_docs).count() == odd_docs.count()
    assert s.find_secrets(odd_docs.limit(0)).collect() == []


def test_report_digest(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in s.secrets_report(spark, str(tmp_path)).collect():
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}"
                         for a, k, b in _plain(TEXTS[row["doc_id"]]))
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert row["n_assign"] == spans.count("assign")


def test_random_tokens_without_digits(spark):
    """The tokens are drawn at random here; the other names are made up."""
    rng, letters = random.Random(5), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(letters, k=44)) for _ in range(60)]
    names = ["AbstractConnectionFactoryBeanListener", "thisisalongwordwithoutanyblanksinit", "-" * 40,
             "SOME_CONSTANT_NAME_IN_CAPITAL_LETTERS", "docs/Guide/Getting-Started/Installation"]
    texts = [f"key {k} end" for k in keys] + [f"see {n} here" for n in names * 20]
    rows = s.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r["doc_id"] for r in rows if r["secrets"]}
    assert len(found & set(range(60))) >= 50
    assert len(found - set(range(60))) == 0
