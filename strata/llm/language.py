"""Language identification with interpolated Kneser-Ney models of characters.

One trigram model per language is counted over all labelled documents.  A text
gets the language whose model needs the fewest bits per character.  The score is
calibrated on labelled documents, and text that no model predicts about as well
as the documents it learned from can be rejected.

A model is a set of sorted arrays of hashes with their counts.  Hashes stay below
``HASH_SIZE``, so a model's size is bounded whatever the corpus; letters of large
scripts then share entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.stored import stored

UNKNOWN = "und"
HASH_SIZE = 1_048_573  # a prime
DISCOUNT = 0.75
CALIBRATION_ROWS = 2000
#: Share of the documents it learned from that a language may reject.
REJECTED_SHARE = 0.002
_BITS = 21  # of a code point
_PAIR = (1 << 2 * _BITS) - 1
_ONE = (1 << _BITS) - 1
_BLANK = 32
_CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for anything but letters."""
    out = np.full(0x110000, _BLANK, dtype=np.uint32)
    for i in range(0x20000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    out[0x20000:0x40000] = np.arange(0x20000, 0x40000)  # further ideographs
    return out


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(code of each letter or gap with the two before it, bounds of each text in them).

    Runs of anything but letters count as one blank, and each text begins with one.
    """
    joined = " " + " ".join(t or "" for t in texts) + " "
    symbols = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)]
    sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != _BLANK) | (symbols[:-1] != _BLANK)
    keep[starts[:-1]] = True
    keep[-1] = True
    bounds = np.concatenate(([0], np.cumsum(keep)))[starts]
    s = symbols[keep].astype(np.int64)
    before = np.concatenate(([_BLANK], s[:-1]))
    first = np.concatenate(([_BLANK], before[:-1]))
    opens = bounds[:-1]
    before[opens] = _BLANK
    after = opens + 1
    first[opens] = _BLANK
    first[after[after < len(s)]] = _BLANK
    return (first << 2 * _BITS) | (before << _BITS) | s, bounds


def _batches(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Whole texts in runs of about a megabyte, each with the position of its first."""
    texts, first, size = [], 0, 0
    for i, text in enumerate(column):
        value = text.as_py()
        if texts and size + len(value or "") > _CHUNK:
            yield first, texts
            texts, first, size = [], i, 0
        texts.append(value)
        size += len(value or "")
    if texts:
        yield first, texts


#: Tables of a model: what is counted of which characters.
TABLES = ("trigram", "pair", "pair_followers", "ending", "middle", "middle_followers", "last", "all")


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, table, hash, n): what the models know of ``labelled`` (``text``, ``lang``).

    Kneser-Ney counts how often a trigram occurs, but how many different
    characters stand before a shorter one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs = np.array(rows.column("lang").to_pylist(), dtype=object)
            for first, texts in _batches(rows.column("text")):
                codes, bounds = trigrams(texts)
                owner = langs[first:first + len(texts)]
                for lang in sorted(set(owner)):
                    own = np.repeat(owner == lang, np.diff(bounds))
                    gram, n = np.unique(codes[:bounds[-1]][own], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})

    grams = stored(labelled.select("lang", "text")
                   .mapInArrow(count, "lang string, gram bigint, n bigint")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    endings = grams.groupBy("lang", F.col("gram").bitwiseAND(_PAIR).alias("gram")).agg(
        F.count(F.lit(1)).alias("n"))
    one = F.lit(1).cast("long")

    def table(name: str, source: DataFrame, gram: Column, n: Column | str = "n") -> DataFrame:
        n = F.col(n) if isinstance(n, str) else n
        return (source.groupBy("lang", F.pmod(gram, F.lit(HASH_SIZE)).alias("hash"))
                .agg(F.sum(n).alias("n")).select("lang", F.lit(name).alias("table"), "hash", "n"))

    gram = F.col("gram")
    parts = [table("trigram", grams, gram), table("pair", grams, F.shiftright(gram, _BITS)),
             table("pair_followers", grams, F.shiftright(gram, _BITS), one),
             table("ending", endings, gram), table("middle", endings, F.shiftright(gram, _BITS)),
             table("middle_followers", endings, F.shiftright(gram, _BITS), one),
             table("last", endings, gram.bitwiseAND(_ONE), one),
             table("all", endings, F.lit(0).cast("long"), one)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class Counts(NamedTuple):
    """Sorted hashes and the count of each."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, codes: np.ndarray) -> np.ndarray:
        wanted = codes % HASH_SIZE
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, self.counts[at], 0)


class Models(NamedTuple):
    """Models of ``langs``, and how scores of the documents that they learned from spread."""

    langs: list[str]
    tables: list[dict[str, Counts]]
    sharpness: float = 1.0
    most_bits: tuple[float, ...] = ()

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each model needs for each trigram's last character: (trigram, language)."""
        out = np.empty((len(grams), len(self.langs)))
        pair, ending = grams >> _BITS, grams & _PAIR
        middle, last = ending >> _BITS, grams & _ONE
        for i, t in enumerate(self.tables):
            kinds = max(1, len(t["last"].hashes))
            total = int(t["all"].counts.sum())
            base = (np.maximum(t["last"].of(last) - DISCOUNT, 0)
                    + DISCOUNT * kinds / (kinds + 1)) / total
            for gram, context, gram_n, context_n, followers in (
                    (ending, middle, "ending", "middle", "middle_followers"),
                    (grams, pair, "trigram", "pair", "pair_followers")):
                n = t[context_n].of(context)
                held = np.maximum(t[gram_n].of(gram) - DISCOUNT, 0)
                mixed = (held + DISCOUNT * t[followers].of(context) * base) / np.maximum(n, 1)
                base = np.where(n > 0, mixed, base)
            out[:, i] = -np.log2(np.minimum(base, 1.0))
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and the number of characters."""
        codes, bounds = trigrams(texts)
        known, place = _distinct(codes)
        bits = self.bits(known)
        n = np.diff(bounds)
        out = np.empty((len(texts), len(self.langs)))
        for i in range(len(self.langs)):
            sums = np.concatenate(([0.0], np.cumsum(bits[:, i][place])))
            out[:, i] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(n, 1)
        letters = np.concatenate(([0], np.cumsum((codes & _ONE) != _BLANK)))
        return out, letters[bounds[1:]] - letters[bounds[:-1]]

    def predict(self, texts: list[str | None], reject: bool = False) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; the first language wins ties."""
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits, letters = self.entropies(texts)
        best = bits.argmin(axis=1)
        lead = (bits - bits.min(axis=1, keepdims=True)) * letters[:, None] * self.sharpness
        score = 1 / np.exp2(-np.minimum(lead, 1000.0)).sum(axis=1)
        unknown = letters == 0
        if reject and self.most_bits:
            unknown |= bits.min(axis=1) > np.array(self.most_bits)[best]
        names = [UNKNOWN if u else self.langs[i] for u, i in zip(unknown, best, strict=True)]
        return names, np.where(unknown, 0.0, score)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = np.unique(codes)
    return known, np.searchsorted(known, codes)


def _calibrated(models: Models, sample: list[tuple[str, str | None]]) -> Models:
    """Fit how far leads are trusted, and the most bits that a language's own texts need."""
    texts, truth = [t for _, t in sample], np.array([models.langs.index(x) for x, _ in sample])
    if not len(texts):
        return models
    bits, letters = models.entropies(texts)
    own = bits[np.arange(len(texts)), truth]
    lead = (bits - own[:, None]) * letters[:, None]

    def loss(sharpness: float) -> float:
        return float(np.log2(np.exp2(np.clip(-lead * sharpness, -1000, 1000)).sum(axis=1)).mean())

    sharpness = min((2.0 ** -k for k in range(10)), key=loss)
    overall = float(np.quantile(own, 1 - REJECTED_SHARE))
    most = [max(overall, float(np.quantile(own[truth == i], 1 - REJECTED_SHARE)))
            if (truth == i).any() else math.inf for i in range(len(models.langs))]
    return models._replace(sharpness=sharpness, most_bits=tuple(most))


def learn(labelled: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> Models:
    """Models from every row of ``labelled`` that has a text and a language.

    Only the calibration uses a sample, of ``calibration_rows`` documents at most.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = count_grams(known).toPandas()
    langs, tables = sorted(counts["lang"].unique()), []
    for lang in langs:
        own = counts[counts["lang"] == lang].sort_values("hash")
        parts = {name: own[own["table"] == name] for name in TABLES}
        tables.append({name: Counts(p["hash"].to_numpy(), p["n"].to_numpy())
                       for name, p in parts.items()})
    return _calibrated(Models(langs, tables),
                       [(r["lang"], r["text"]) for r in known.take(calibration_rows)])


def identify(docs: DataFrame, models: Models, reject: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, and so is any
    text if nothing was learned.  With ``reject``, so is text unlike all learned
    languages.  Repeated rows get equal results.  Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, texts in _batches(rows.column("text")):
                names, scores = shared.value.predict(texts, reject)
                part = rows.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                    [*rows.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that learned from two thirds of them.

    ``held_out`` marks the documents that no model has seen, for a fair error rate.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), models).drop("text")
