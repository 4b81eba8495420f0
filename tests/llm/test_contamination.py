"""All questions here are made up for the tests."""

from __future__ import annotations

import os

from brute_text import words

from strata.llm import contamination as c

ASKED = ("A train leaves the town at noon with 120 passengers and stops after 35 km where Anna and 12 "
         "friends get off before the train goes on for 35 km more to the sea.")
OTHER = ("The baker sells bread to everyone in the street but never on the day after the fair, so what "
         "do the people eat on that day instead of bread")
SCHEMA = "doc_id bigint, text string"


def _leaks(spark, texts, questions=(ASKED, OTHER)):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    items = spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string")
    return {(r["doc_id"], r["item_id"]): (round(r["coverage"], 2), r["changed"])
            for r in c.find_leaks(docs, items).collect()}


def test_copies_and_changed_values(spark):
    changed = ASKED.replace("120", "7,000").replace("35 km", "80 miles").replace("Anna", "Boris")
    inconsistent = ASKED.replace("35 km", "80 miles", 1)
    got = _leaks(spark, [
        f"Before it. {ASKED} After it.", f"x | {ASKED.upper()} !!", changed, inconsistent,
        OTHER.replace(" ", "\n### ") + " " + ASKED, "Nothing of the kind is asked in this long enough text.",
        " ".join(OTHER.split()[:10]), ASKED[:100] + " indeed " + ASKED[100:]])
    assert got[0, 0] == (1.0, False) and got[2, 0] == (1.0, True)
    assert got[4, 0] == got[4, 1] == (1.0, False)
    assert (3, 0) not in got and (5, 0) not in got and (6, 1) not in got
    assert 0.5 <= got[7, 0][0] < 1
    assert (1, 0) in got


def test_different_values_may_become_equal(spark):
    asked = "There are 12 boys and 15 girls in the class and all of them share the apples from one large basket"
    assert _leaks(spark, [asked.replace("12", "15")], [asked]) == {(0, 0): (1.0, True)}


def test_names_in_other_case_or_on_new_lines(spark):
    asked = "On the way home Anna gives Boris some of the pears that Clara had put in a box"
    texts = [asked.replace(" Anna", "\nAnna").replace(" Boris", "\n\nBoris").replace(" Clara", "\tClara"),
             asked.lower(), asked.upper(), asked.replace(" ", "\n").replace("Anna", "Dora")]
    assert _leaks(spark, texts, [asked]) == {(i, 0): (1.0, i == 3) for i in range(4)}


def test_long_excerpts_and_a_changed_word(spark):
    long = " ".join(f"word{i}" for i in range(80))
    short = " ".join(f"other{i}" for i in range(20))
    found = _leaks(spark, [" ".join(long.split()[30:45]), short.replace("other9 ", "new "),
                           " ".join(long.split()[30:40])], [long, short])
    assert set(found) == {(0, 0), (1, 1)}


def test_short_questions_are_matched_whole(spark):
    questions = ["Who wrote the red book?", "What is it?", "How many legs do 3 spiders have?", ASKED]
    texts = ["They asked: who wrote the\nRED book? Nobody knew.", "Who wrote the blue book? What is it?",
             "how many legs do 3 spiders have", "How many legs do 4 spiders have?", "Who wrote the red", ASKED]
    assert _leaks(spark, texts, questions) == {(0, 0): (1.0, False), (2, 2): (1.0, False), (5, 3): (1.0, False)}


def test_tables_of_numbers_need_equal_numbers(spark):
    table = " ".join(str(i * i) for i in range(40))
    assert _leaks(spark, [" ".join(str(i * 7) for i in range(99)), f"a {table} b"], [table]) == {
        (1, 0): (1.0, False)}


def test_odd_rows(spark, odd_docs):
    items = odd_docs.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    odd = odd_docs.withColumnRenamed("kept", "item_id").withColumnRenamed("hash", "n_windows")
    found = {(r["doc_id"], r["item_id"]) for r in c.find_leaks(odd, items).collect()}
    assert found == {(7, 7), (11, 11), (4, 4), (4, 5), (5, 4), (5, 5), (8, 8)}
    assert c.find_leaks(odd, items.limit(0)).collect() == []
    assert c.find_leaks(odd.limit(0), items).collect() == []
    left = c.drop_leaks(odd, items)
    assert left.columns == odd.columns and left.count() == odd.count() - 5


def test_whole_questions_in_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = {(r["doc_id"], r["item_id"]) for r in c.leak_report(spark, folder).collect()}
    items = {r["item_id"]: f" {' '.join(words(r['text']))} "
             for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    held = {(r["doc_id"], i) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
            for i, item in items.items() if item in f" {' '.join(words(r['text']))} "}
    assert held <= found
