"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept when no rule rejects it, so the order of the rules never
changes the outcome, only the work.  The order comes from a sample: every rule
is timed and its rejections counted there, and rules that reject most per
second go first.  Later rules see only what the earlier ones let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textbatch import TextBatch, repeated

SAMPLE_ROWS = 500
REPEAT_WINDOW = 5
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True


def n_words(batch: TextBatch) -> np.ndarray:
    return np.diff(batch.word_bounds)


def word_chars(batch: TextBatch) -> np.ndarray:
    """Code points inside words."""
    return batch.per_text(batch.in_word & ((batch.data & 0xC0) != 0x80))


def n_symbols(batch: TextBatch) -> np.ndarray:
    """Characters that markup, tables and junk are full of: # * $ % & | < >."""
    return batch.per_text(_SYMBOL[batch.data])


def _filled_lines(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, start, end = batch.lines()
    sums = np.concatenate(([0], np.cumsum(batch.in_word)))
    filled = sums[end] > sums[start]
    return text[filled], start[filled], end[filled]


def n_dup_lines(batch: TextBatch) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    text, start, end = _filled_lines(batch)
    _, before = repeated(text, batch.hashes(start, end))
    return np.bincount(text[before], minlength=len(batch))


def n_repeat_words(batch: TextBatch) -> np.ndarray:
    """Words inside runs of five words that their text has twice or more."""
    first, value = batch.shingles(REPEAT_WINDOW)
    owner = np.searchsorted(batch.word_bounds, first, side="right") - 1
    again, _ = repeated(owner, value)
    size, runs = len(batch.word_hashes) + 1, first[again]
    edge = np.bincount(runs, minlength=size) - np.bincount(runs + REPEAT_WINDOW, minlength=size)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge)[:-1] > 0)))
    return np.diff(covered[batch.word_bounds])


def _n_stutters(batch: TextBatch) -> np.ndarray:
    """Words equal to the word before them."""
    h, bounds = batch.word_hashes, batch.word_bounds
    same = np.concatenate(([False], h[1:] == h[:-1])) if len(h) else np.zeros(0, bool)
    same[bounds[:-1][bounds[:-1] < len(h)]] = False
    return np.diff(np.concatenate(([0], np.cumsum(same)))[bounds])


class Rule(NamedTuple):
    """``rejects`` flags the texts of a batch that are not worth training on."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def too_short(batch: TextBatch) -> np.ndarray:
    return n_words(batch) < 10


def repeats_itself(batch: TextBatch) -> np.ndarray:
    return 100 * n_repeat_words(batch) > 20 * n_words(batch)


def full_of_symbols(batch: TextBatch) -> np.ndarray:
    return 100 * n_symbols(batch) > 20 * n_words(batch)


def repeats_lines(batch: TextBatch) -> np.ndarray:
    text, _, _ = _filled_lines(batch)
    return 2 * n_dup_lines(batch) > np.bincount(text, minlength=len(batch))


def stutters(batch: TextBatch) -> np.ndarray:
    return 100 * _n_stutters(batch) > 20 * n_words(batch)


def odd_word_length(batch: TextBatch) -> np.ndarray:
    chars, words = word_chars(batch), n_words(batch)
    return (chars < 2 * words) | (chars > 20 * words)


def shouts(batch: TextBatch) -> np.ndarray:
    """Most Latin letters are capitals, or there is an exclamation mark for every other word."""
    upper, letters = batch.per_text(_UPPER[batch.data]), batch.per_text(_LETTER[batch.data])
    return (10 * upper > 6 * letters) | (2 * batch.per_text(batch.data == 33) > n_words(batch))


#: What any corpus needs: enough words, and not the same ones again and again.
BASE_RULES = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = (*BASE_RULES, Rule("full_of_symbols", full_of_symbols),
         Rule("repeats_lines", repeats_lines), Rule("stutters", stutters),
         Rule("odd_word_length", odd_word_length), Rule("shouts", shouts))
MEASURES = {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words}


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES,
                 sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, most rejections per second first, as timed on ``sample_rows`` documents.

    Only the order depends on the sample, so any rows will do: Spark reads no
    more of the table than it takes to find them.
    """
    texts = [r["text"] for r in docs.select("text").take(sample_rows)]
    gain = {}
    for rule in rules:
        rejected, seconds = 0, 1e-6
        for _, _, chunk in TextBatch.from_texts(texts).chunks():
            began = time.process_time()
            rejected += int(rule.rejects(chunk).sum())
            seconds += time.process_time() - began
        gain[rule.name] = rejected / seconds
    return sorted(rules, key=lambda r: -gain[r.name])


def judge(batch: TextBatch, rules: Sequence[Rule]) -> np.ndarray:
    """Position of the rule that rejects each text, or -1; each rule sees only survivors."""
    verdict = np.full(len(batch), -1)
    alive = np.arange(len(batch))
    for i, rule in enumerate(rules):
        if not len(alive):
            break
        rejected = np.asarray(rule.rejects(batch), dtype=bool)
        verdict[alive[rejected]] = i
        if rejected.any():
            alive = alive[~rejected]
            batch = batch.take(np.flatnonzero(~rejected))
    return verdict


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measure: bool = False,
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``kept`` and ``rejected_by`` (the first rule of the cascade that objects).

    With ``measure`` it also has the columns of ``MEASURES``, for every document.
    A null text has no words and fails ``too_short``; an empty table stays empty.
    Repeated rows are judged one by one.  Columns of ``docs`` that have the name
    of a new column are replaced.
    """
    order = plan_cascade(docs, rules, sample_rows)
    names = pa.array([r.name for r in order], type=pa.string())
    added = ["kept", "rejected_by", *(MEASURES if measure else ())]
    kept = docs.drop(*added)
    types = {"kept": T.BooleanType(), "rejected_by": T.StringType()}
    schema = T.StructType([*kept.schema.fields,
                           *(T.StructField(n, types.get(n, T.LongType())) for n in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, chunk in TextBatch.from_arrow(rows.column("text")).chunks():
                verdict = judge(chunk, order)
                by = names.take(pa.array(verdict, mask=verdict < 0))
                columns = [*rows.slice(first, end - first).columns, pa.array(verdict < 0), by]
                if measure:
                    columns += [pa.array(f(chunk).astype(np.int64)) for f in MEASURES.values()]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, *added])

    return kept.mapInArrow(run, schema)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    ``base_failed`` tells that a document is too short or repeats itself; such
    documents are never kept.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    judged = apply_rules(docs, measure=True)
    base_failed = ((F.col("n_words") < 10)
                   | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return judged.select("doc_id", *MEASURES, base_failed.alias("base_failed"), "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    return apply_rules(docs).where("kept").select(*docs.columns)
