from __future__ import annotations

import random

import numpy as np
from brute_text import ODD_TEXTS, quality, words

from strata.llm import quality as q
from strata.llm.textbatch import TextBatch


def _texts(n: int = 300) -> list[str]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "ab", "ß,", "#", "日本", "x.", "|"]
    return ["".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "  ", "\t", " \n"])
                    for _ in range(rng.randrange(60))) for _ in range(n)]


def test_measures_equal_plain_counts():
    texts = ODD_TEXTS + _texts()
    for size in (1, 500, 1 << 20):
        got = {name: np.concatenate([f(c) for _, _, c in TextBatch.from_texts(texts).chunks(size)])
               for name, f in q.MEASURES.items()}
        for i, text in enumerate(texts):
            assert {k: int(v[i]) for k, v in got.items()} == quality(text), repr(text)[:80]


def test_word_hashes_follow_words():
    batch = TextBatch.from_texts(_texts())
    found = [w for t in _texts() for w in words(t)]
    assert len(set(zip(found, batch.word_hashes.tolist(), strict=True))) == len(set(found))


def test_order_of_rules_does_not_change_the_verdict():
    batch = TextBatch.from_texts(ODD_TEXTS + _texts())
    plain = np.any([r.rejects(batch) for r in q.RULES], axis=0)
    assert ((q.judge(batch, q.RULES) >= 0) == plain).all()
    assert ((q.judge(batch, q.RULES[::-1]) >= 0) == plain).all()


def test_cascade_puts_the_rule_with_most_rejections_per_cost_first(spark):
    docs = spark.createDataFrame([("# # # # # # word another",)] * 50, "text string")

    def slow(batch):
        for _ in range(200):
            np.sort(np.random.rand(2000))
        return q.n_symbols(batch) > 0

    rules = [q.Rule("slow", slow), q.Rule("never", lambda b: np.zeros(len(b), bool)),
             q.Rule("symbols", q.full_of_symbols)]
    assert [r.name for r in q.plan_cascade(docs, rules)] == ["symbols", "slow", "never"]


def test_odd_rows(spark, odd_docs):
    rows = q.apply_rules(odd_docs, measure=True).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r["n_words"] == len(words(r["text"])) for r in rows)
    assert not any(r["kept"] for r in rows)
    assert q.apply_rules(odd_docs.limit(0)).collect() == []


def test_good_documents_stay_as_they_are(spark):
    good = "A plain sentence that says something new with every single word it has."
    docs = spark.createDataFrame([(1, good, "a"), (2, "buy " * 50, "b"), (3, None, "c")],
                                 "doc_id bigint, text string, source string")
    assert [tuple(r) for r in q.keep_good(docs).collect()] == [(1, good, "a")]
