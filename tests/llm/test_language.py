from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from brute_text import ODD_TEXTS
from pytest import approx

from strata.llm import language as la

TEXTS = [("en", "the cat sat on the mat and the hat"), ("en", "then that other thing"),
         ("de", "der hund und die katze"), ("de", "über den zaun, der hund!"), ("de", None)]


def _codes(text: str) -> list[str]:
    letters = " " + "".join(c.lower() if c.isalpha() else " " for c in text)
    flat = " " + " ".join(letters.split())
    flat += " " if letters.endswith(" ") and flat != " " else ""
    return [("  " + flat)[i:i + 3] for i in range(len(flat))]


def _plain_probability(texts: list[str], gram: str) -> float:
    """Interpolated Kneser-Ney by its textbook formula."""
    tri = Counter(g for t in texts for g in _codes(t))
    before = defaultdict(set)
    for g in tri:
        before[g[1:]].add(g[0])
    cont = {g: len(v) for g, v in before.items()}
    last = Counter(g[1] for g in cont)
    d, kinds = la.DISCOUNT, len(last)
    p = (max(last[gram[2]] - d, 0) + d * kinds / (kinds + 1)) / sum(last.values())
    n = sum(v for g, v in cont.items() if g[0] == gram[1])
    if n:
        follow = sum(g[0] == gram[1] for g in cont)
        p = (max(cont.get(gram[1:], 0) - d, 0) + d * follow * p) / n
    n = sum(v for g, v in tri.items() if g[:2] == gram[:2])
    if n:
        follow = sum(g[:2] == gram[:2] for g in tri)
        p = (max(tri[gram] - d, 0) + d * follow * p) / n
    return p


def test_models_equal_the_formula(spark):
    models = la.learn(spark.createDataFrame(TEXTS, "lang string, text string"))
    assert models.langs == ["de", "en"]
    grams = ["the", "th ", "zzz", " ha", "ü  ", "hat", "qed", " de"]
    codes = np.array([(ord(a) << 42) | (ord(b) << 21) | ord(c) for a, b, c in grams])
    bits = models.bits(codes)
    for i, lang in enumerate(models.langs):
        own = [t for x, t in TEXTS if x == lang and t]
        for j, gram in enumerate(grams):
            assert 2 ** -bits[j, i] == approx(_plain_probability(own, gram)), (lang, gram)


def test_grams_of_one_text_do_not_depend_on_its_neighbours():
    texts = ["ab, c", None, "", "?", "Äb", "x  y "]
    codes, bounds = la.trigrams(texts)
    for i, text in enumerate(texts):
        alone, ends = la.trigrams([text])
        assert codes[bounds[i]:bounds[i + 1]].tolist() == alone[:ends[1]].tolist()


def test_odd_rows(spark, odd_docs):
    models = la.learn(spark.createDataFrame(TEXTS, "lang string, text string"))
    rows = la.identify(odd_docs, models).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in models.langs) == has_letter
        assert 0 <= r["score"] <= 1
    assert la.identify(odd_docs.limit(0), models).collect() == []
    nothing = la.learn(spark.createDataFrame([], "lang string, text string"))
    assert {r["lang_pred"] for r in la.identify(odd_docs, nothing).collect()} == {la.UNKNOWN}


def test_held_out_documents(spark):
    rows = la.language_report(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").collect()
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    truth = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == len(truth) and len(held) > len(rows) / 4
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)


def test_foreign_text_is_rejected(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    models = la.learn(docs)
    foreign = ["xqzv kjqx zzvq qqxw vvkj wxyq " * 5, "Лингвистика изучает языки мира " * 5]
    assert models.predict(foreign, reject=True)[0] == [la.UNKNOWN] * 2
    own = [r["text"] for r in docs.select("text").take(200)]
    assert models.predict(own, reject=True)[0].count(la.UNKNOWN) <= 6
