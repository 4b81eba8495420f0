"""The stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from strata.llm.secrets import PLACEHOLDER

QUESTION = "How many pears does the farmer sell on the second day if she had 40 of them and sold half on the first"


def _folder(tmp_path, docs, spark):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _stages(spark, folder):
    """The documents that each stage leaves, by id."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, folder))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        out.append({r["doc_id"]: r["text"] for r in docs.collect()})
    return out


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(2000)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(40)}
    texts |= {40: None, 41: "", 42: "too short", 43: "again and again and " * 30, 44: texts[0], 45: f"{texts[1]} more",
              46: f"{texts[2]} {QUESTION} {' '.join(rng.choices(words, k=20))}", 47: " ".join(rng.choices(words, k=60))}
    texts[47] += " password=hunter2hunter2"
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    good, single, clean, safe, mixture = _stages(spark, _folder(tmp_path, docs, spark))
    assert set(texts) - set(good) == {40, 41, 42, 43}
    assert len(set(single) & {0, 44}) == len(set(single) & {1, 45}) == 1 and len(single) == len(good) - 2
    assert set(single) - set(clean) == {46}
    assert safe[47].endswith(PLACEHOLDER) and {i: t for i, t in safe.items() if i != 47} == {
        i: t for i, t in clean.items() if i != 47}
    assert mixture and set(mixture) <= set(safe)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert corpus_pipeline.run(spark, _folder(tmp_path, docs, spark)).collect() == []
