"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, and
case and punctuation go.  Windows of a few words are joined by hash, as templates and
word by word, since names are only known by their capitals.  Where a
document holds enough of a question's windows in place, the values in its slots
must follow from those of the question, as in a re-parameterised copy: equal values stay
equal, while different ones may become equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sieve import Sieve, sieve_of
from strata.llm.stored import stored
from strata.llm.textbatch import TextBatch, mix

WINDOW = 8
LEAST_COVERAGE = 0.5
#: So many windows in a row (13 words) are reported whatever their share of the question.
RUN = 6
#: So is this share of the words, which a changed word in the middle of a short question leaves.
LEAST_WORDS = 0.75
#: Questions too short for a window are matched whole; with fewer words than this they'd be everywhere.
LEAST_WHOLE = 4
#: Count as units after a number.
UNITS = ("mm cm m km inches inch feet foot yards yard miles mile g kg mg grams gram kilograms ounces "
         "pounds lb oz tons l ml litres liters gallons cups s ms seconds minutes hours days weeks months "
         "years percent degrees dollars cents euros pounds usd eur gbp mph kmh w kw v hz bytes kb mb gb").split()

_KEPT = np.zeros(256, dtype=bool)
_KEPT[[9, 10, 11, 12, 13, 32, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NUMBER, _NAME, _UNIT = mix(np.arange(101, 104, dtype=np.uint64))
_UNIT_HASHES = TextBatch.from_texts([" ".join(UNITS)]).word_hashes


class Template(NamedTuple):
    """Words without case and punctuation, and which of them are slots of a template."""

    words: TextBatch
    hashes: np.ndarray
    slots: np.ndarray


def template(batch: TextBatch) -> Template:
    """Numbers, names (capitals within a sentence) and units after numbers become placeholders."""
    data = batch.data
    kept = _KEPT[data]
    place = np.flatnonzero(kept)
    words = TextBatch(_LOWER[data[place]], np.concatenate(([0], np.cumsum(kept)))[batch.offsets])
    start, _ = words.words
    literal = words.word_hashes
    number = (words.data[start] >= 48) & (words.data[start] <= 57)
    opens = np.zeros(len(start), dtype=bool)
    opens[words.word_bounds[:-1][words.word_bounds[:-1] < len(start)]] = True
    at = place[start]
    following = data[np.minimum(at + 1, len(data) - 1)] if len(data) else data
    before, further = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    within = (before == 32) & ((_KEPT[further] & (further > 32)) | (further == 44))
    if len(start):  # after any white space, with nothing but a comma before it
        last = words.words[1][np.maximum(np.arange(len(start)) - 1, 0)] - 1
        marks = (at - place[last]) - (start - last)
        comma = data[np.minimum(place[last] + 1, len(data) - 1)] == 44
        within |= (before <= 32) & ((marks == 0) | ((marks == 1) & comma))
    name = ((data[at] >= 65) & (data[at] <= 90) & (following >= 97) & (following <= 122) & within & ~opens)
    unit = np.isin(literal, _UNIT_HASHES)
    unit[1:] &= number[:-1]
    unit &= ~opens
    typed = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], literal)
    return Template(words, typed, number | unit | name)


def _windows(found: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, hash, whether it is literal): each window word by word, and those with slots as templates.

    A window that is mostly slots is no template.
    """
    first, typed = found.words.shingles(WINDOW, found.hashes)
    _, literal = found.words.shingles(WINDOW)
    slots = np.concatenate(([0], np.cumsum(found.slots)))
    held = slots[first + WINDOW] - slots[first]
    some = (held > 0) & (2 * held <= WINDOW)
    return (np.concatenate((first, first[some])), np.concatenate((literal, typed[some])),
            np.arange(len(first) + some.sum()) < len(first))


def template_windows(texts: DataFrame, key: str, only: Sieve | None = None) -> DataFrame:
    """(key, at, hash, literal, slots, n_windows): windows of every text, and the values of their slots.

    ``only`` leaves out most windows whose hash it does not hold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for begin, _, chunk in TextBatch.from_arrow(rows.column("text")).chunks():
                found = template(chunk)
                first, value, literal = _windows(found)
                bounds = found.words.word_bounds
                if only is not None:
                    wanted = only.may_hold(value)
                    first, value, literal = first[wanted], value[wanted], literal[wanted]
                text = np.searchsorted(bounds, first, side="right") - 1
                start, end = found.words.words
                values = [[found.words.data[start[w]:end[w]].tobytes().decode("utf-8", "replace")
                           for w in range(i, i + WINDOW) if found.slots[w]] for i in first]
                total = np.maximum(np.diff(bounds) - WINDOW + 1, 0)[text]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key).take(pa.array(begin + text)), pa.array(first - bounds[text]),
                     pa.array(value.view(np.int64)), pa.array(literal), pa.array(values, pa.list_(pa.string())),
                     pa.array(total)], [key, "at", "hash", "literal", "slots", "n_windows"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(
        run, f"{key} bigint, at bigint, hash bigint, literal boolean, slots array<string>, n_windows bigint")


def _runs(texts: DataFrame, key: str, widths: Iterable[int], whole: bool, only: Sieve | None = None) -> DataFrame:
    """(key, width, hash): runs of ``widths`` words, word by word; with ``whole`` those that are all of a text."""
    widths = sorted(widths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for begin, _, chunk in TextBatch.from_arrow(rows.column("text")).chunks():
                words = template(chunk).words
                for width in widths:
                    first, value = words.shingles(width)
                    text = np.searchsorted(words.word_bounds, first, side="right") - 1
                    wanted = np.ones(len(first), dtype=bool) if only is None else only.may_hold(value)
                    if whole:
                        wanted &= np.diff(words.word_bounds)[text] == width
                    text, value = text[wanted], value[wanted]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(key).take(pa.array(begin + text)), pa.array(np.full(len(text), width)),
                         pa.array(value.view(np.int64))], [key, "width", "hash"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(run, f"{key} bigint, width bigint, hash bigint")


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of questions too short for a window; None if there are no such questions."""
    asked = stored(_runs(benchmark, "item_id", range(LEAST_WHOLE, WINDOW), whole=True))
    widths = [r["width"] for r in asked.select("width").distinct().collect()]
    if not widths:
        return None
    said = _runs(docs, "doc_id", widths, whole=False, only=sieve_of(asked, "hash"))
    return said.distinct().join(asked.distinct(), ["width", "hash"]).select("doc_id", "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, changed): questions of ``benchmark`` that documents hold.

    ``coverage`` is the share of the question's windows in the document.  It is
    ``least`` or more, unless the document holds a long run or most words of the
    question; ``changed`` tells that slots have other values.  Questions of four to seven
    words are reported where a document holds them word by word.  Shorter ones, which chance
    brings about, are never reported, and neither are null texts.  Repeated rows are reported once.
    """
    items = stored(template_windows(benchmark, "item_id"))
    asked = items.select("item_id", "hash", "literal", "n_windows", F.col("at").alias("asked_at"),
                         F.col("slots").alias("asked_slots")).distinct()
    hits = template_windows(docs, "doc_id", sieve_of(items, "hash")).drop("n_windows")
    said = F.when(F.col("literal"), F.col("asked_slots")).otherwise(F.col("slots"))
    values = F.zip_with("asked_slots", said, lambda a, s: F.struct(a.alias("asked"), s.alias("said")))
    occurrences = (hits.join(asked, ["hash", "literal"])
                   .groupBy("doc_id", "item_id", "n_windows", (F.col("at") - F.col("asked_at")).alias("shift"))
                   .agg(F.array_sort(F.collect_set("asked_at")).alias("windows"),
                        F.array_distinct(F.flatten(F.collect_set(values))).alias("slots")))
    consistent = F.expr("size(slots) = size(array_distinct(slots.asked))")
    changed = F.exists("slots", lambda s: s.asked != s.said)
    run = F.exists("windows", lambda w: F.size(F.array_intersect("windows", F.sequence(w, w + RUN - 1))) == RUN)
    windows = F.array_distinct(F.flatten(F.collect_set("windows")))
    words = F.size(F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(w, w + WINDOW - 1)))))
    enough = (F.col("coverage") >= least) | F.col("run") | (words >= LEAST_WORDS * (F.col("n_windows") + WINDOW - 1))
    long = (occurrences.where(consistent).withColumn("changed", changed).withColumn("run", run)
            .groupBy("doc_id", "item_id", "n_windows")
            .agg(windows.alias("windows"), F.min("changed").alias("changed"), F.max("run").alias("run"))
            .withColumn("coverage", F.size("windows") / F.col("n_windows")).where(enough)
            .select("doc_id", "item_id", "coverage", "changed"))
    short = _short_leaks(docs, benchmark)
    if short is None:
        return long
    return long.unionByName(short.select("*", F.lit(1.0).alias("coverage"), F.lit(False).alias("changed")))


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question that a document holds, as it is or with other values."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without questions of ``benchmark``, with their own columns."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
