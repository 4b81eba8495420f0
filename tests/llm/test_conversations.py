"""All conversations here are made up for the tests."""

from __future__ import annotations

import random

from strata.llm import conversations as c

SCHEMA = "conv_id bigint, turn int, role string, text string"


def _render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def _maximal(talks: dict[int, tuple]) -> dict[int, tuple]:
    return {i: t for i, t in talks.items()
            if not any(len(o) > len(t) and o[:len(t)] == t or o == t and j < i
                       for j, o in talks.items() if j != i)}


def test_snapshots_collapse_to_the_longest(spark):
    rng = random.Random(6)
    talks: dict[int, tuple] = {}
    for i in range(300):
        start = rng.choice([()] + list(talks.values()))[:rng.randrange(1, 5)]
        more = [("user" if (len(start) + k) % 2 == 0 else "assistant", rng.choice("abc"))
                for k in range(rng.randrange(0 if start else 1, 4))]
        talks[i] = (*start, *more)
    rows = [(i, k, *turn) for i, talk in talks.items() for k, turn in enumerate(talk)]
    rng.shuffle(rows)
    got = c.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = _maximal(talks)
    assert 5 < len(wanted) < 250
    assert {r["conv_id"]: (r["n_turns"], r["text"]) for r in got} == {
        i: (len(t), _render(t)) for i, t in wanted.items()}


def test_odd_turns(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, "assistant", "late"),
            (1, 1, None, None), (None, 0, "user", "lost <|im_end|>"), (2, 0, "user", "hi"),
            (3, 0, "user", None), (4, 0, "user", "")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as length", "1 as prefix")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in c.format_conversations(turns).collect()}
    assert got == {1: (3, _render([("user", "hi"), ("unknown", ""), ("assistant", "late")])),
                   None: (1, _render([("user", "lost < |im_end|>")])),
                   3: (1, _render([("user", "")])), 4: (1, _render([("user", "")]))}
    assert c.format_conversations(turns.limit(0)).collect() == []


def test_rows_without_conversation_stand_alone(spark):
    rows = [(None, 0, "user", "one"), (None, 1, "user", "two"), (None, 2, "user", "two"), (None, 0, "user", "hi"),
            (None, 0, "user", "same"), (7, 0, "user", "same"), (8, 0, "user", "hi"), (8, 1, "assistant", "yes")]
    got = c.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"], r["text"]) for r in got) == [
        (0, 1, _render([("user", "one")])), (0, 1, _render([("user", "two")])),
        (7, 1, _render([("user", "same")])), (8, 2, _render([("user", "hi"), ("assistant", "yes")]))]


def test_only_markers_are_broken_up(spark):
    """Code with similar operators stays as it is; the turn is made up for the test."""
    said = "f <$> a <|> b <|im_end|> <|other|>"
    turns = spark.createDataFrame([(1, 0, "user", said)], "conv_id bigint, turn int, role string, text string")
    (row,) = c.render(turns).collect()
    assert row["text"] == _render([("user", "f <$> a <|> b < |im_end|> <|other|>")])
