"""Secrets in documents: known formats, and strings too random to be text.

Passwords in assignments, cloud access keys and long hex strings are found by
their format.  Any other long token made of letters and digits goes through a
battery of randomness tests: chi-squared uniformity over the alphabet of its
encoding, runs above and below the middle symbol, and serial correlation.  A
token that no test tells from random data is reported if ordinary text would
hardly ever look as even; how rarely is set by Benjamini-Hochberg control of
false discoveries over the whole corpus, in bands of token length, because short
tokens say less.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textbatch import TextBatch

KINDS = ("assign", "access", "hex", "random")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
FALSE_DISCOVERIES = 0.01
MIN_TOKEN = 20
PLACEHOLDER = "[secret removed]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Says which texts are worth the exact patterns.
_WORTH_A_LOOK = (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"
                 r"|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
_SOME_DIGIT = re.compile("[0-9]")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def formatted_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of secrets that have a known format, ends exclusive."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


class Encoding(NamedTuple):
    """``alikeness``: the chance that two symbols of an ordinary token in it are equal."""

    alphabet: str
    alikeness: float


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: From the narrowest to the widest; a token has the first one that holds all its symbols.
ENCODINGS = (Encoding(_DIGITS + "abcdef", 0.1), Encoding(_DIGITS + "ABCDEF", 0.1),
             Encoding(_UPPER + "234567", 0.065), Encoding(_DIGITS + _LOWER, 0.065),
             Encoding(_DIGITS + _UPPER, 0.065), Encoding(_DIGITS + _UPPER + _LOWER, 0.065),
             Encoding(_DIGITS + _UPPER + _LOWER + "+/", 0.065),
             Encoding(_DIGITS + _UPPER + _LOWER + "-_", 0.065))
_TOKEN_BYTE = np.zeros(256, dtype=bool)
_TOKEN_BYTE[list((_DIGITS + _LOWER + _UPPER + "+/-_").encode())] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True


def _tail(z: float) -> float:
    """Chance of a standard normal value above ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness_tests(symbols: np.ndarray, size: int) -> tuple[float, float, float]:
    """P-values of uniformity, runs and serial correlation, if ``symbols`` below ``size`` are random."""
    n = len(symbols)
    chi = size / n * float((np.bincount(symbols, minlength=size) ** 2.0).sum()) - n
    uniform = _tail((chi - (size - 1)) / math.sqrt(2 * (size - 1)))
    high = symbols >= size / 2
    n1 = int(high.sum())
    n2 = n - n1
    if not n1 or not n2:
        return uniform, 0.0, 0.0
    expected = 2 * n1 * n2 / n + 1
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = int((high[1:] != high[:-1]).sum()) + 1
    by_runs = 2 * _tail(abs(runs - expected) / math.sqrt(spread)) if spread > 0 else 0.0
    level = symbols - symbols.mean()
    serial = float((level[1:] * level[:-1]).sum() / (level ** 2).sum())
    return uniform, by_runs, 2 * _tail(abs(serial) * math.sqrt(n))


def chance_as_text(token: str) -> float:
    """How likely an ordinary token of this length is at least as even as this one.

    1.0 where a test tells the token from random data, or where it is an identifier.
    """
    if _UUID.fullmatch(token):
        return 1.0
    known = next((e for e in ENCODINGS if not set(token) - set(e.alphabet)), None)
    if known is None:
        return 1.0
    size, n = len(known.alphabet), len(token)
    symbols = np.array([known.alphabet.index(c) for c in token])
    if min(randomness_tests(symbols, size)) < 0.001:
        return 1.0
    chi = size / n * float((np.bincount(symbols, minlength=size) ** 2.0).sum()) - n
    excess = n * (size * known.alikeness - 1)
    return _tail((size - 1 + excess - chi) / math.sqrt(2 * (size - 1) + 4 * excess))


class Token(NamedTuple):
    text: int
    start: int
    end: int
    band: int
    level: int


def tokens_to_test(batch: TextBatch) -> Iterator[Token]:
    """Long tokens with letters, and with digits or both cases, as random ones have.

    Each with its place in bytes, its length band, and -4 log2 of the chance.
    """
    inside = _TOKEN_BYTE[batch.data]
    edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[batch.data])))
    n_digits = digits[end] - digits[start]
    worth = (end - start >= MIN_TOKEN) & (n_digits < end - start)
    for s, e in zip(start[worth].tolist(), end[worth].tolist(), strict=True):
        first, last = np.searchsorted(batch.offsets, [s, e - 1], side="right") - 1
        for i in range(first, last + 1):  # a token of one text may touch that of the next
            lo, hi = max(s, int(batch.offsets[i])), min(e, int(batch.offsets[i + 1]))
            token = batch.data[lo:hi].tobytes().decode()
            if hi - lo >= MIN_TOKEN and (_SOME_DIGIT.search(token) or token not in (token.lower(), token.upper())):
                chance = chance_as_text(token)
                yield Token(i, lo, hi, (hi - lo).bit_length(),
                            min(400, int(-4 * math.log2(max(chance, 1e-300)))))


def discovery_levels(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length band, the lowest level at which tokens are reported.

    Benjamini-Hochberg over every tested token of ``docs``, from counts by band
    and level (400 levels at most, so what reaches the driver stays small).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for _, _, chunk in TextBatch.from_arrow(rows.column(0)).chunks():
                found = list(tokens_to_test(chunk))
                yield pa.RecordBatch.from_pydict(
                    {"band": pa.array([t.band for t in found], pa.int64()),
                     "level": pa.array([t.level for t in found], pa.int64())})

    counts = (docs.select("text").mapInArrow(count, "band bigint, level bigint")
              .groupBy("band", "level").count().collect())
    levels = {}
    for band in {r["band"] for r in counts}:
        own = sorted(((r["level"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, above = sum(n for _, n in own), 0
        for level, n in own:
            above += n
            if 2.0 ** (-level / 4) * total <= rate * above:
                levels[band] = level
    return levels


def _random_spans(batch: TextBatch, levels: dict[int, int]) -> dict[int, list[tuple[int, str, int]]]:
    found: dict[int, list[tuple[int, str, int]]] = {}
    for t in tokens_to_test(batch):
        if t.level >= levels.get(t.band, 1 << 30):
            before = batch.data[batch.offsets[t.text]:t.start]
            start = int(((before & 0xC0) != 0x80).sum())
            found.setdefault(t.text, []).append((start, "random", start + t.end - t.start))
    return found


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in code points, exclusive) by start.

    Spans of one kind never overlap; those of different kinds may.  A random
    token inside a span of known format is not reported again.  A null or empty
    text has none.  Each of repeated rows gets the same spans.  A column of
    ``docs`` named ``secrets`` is replaced.
    """
    levels = discovery_levels(docs, rate)
    kept = docs.drop("secrets")
    schema = T.StructType([*kept.schema.fields, T.StructField("secrets", SPANS)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows.column("text").fill_null("")
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            found = {int(i): formatted_spans(texts[i].as_py()) for i in
                     np.flatnonzero(pc.match_substring_regex(texts, _WORTH_A_LOOK).to_numpy(False))}
            for first, _, chunk in TextBatch.from_arrow(texts).chunks():
                for i, extra in _random_spans(chunk, levels).items():
                    own = found.setdefault(first + i, [])
                    own += [x for x in extra
                            if not any(s <= x[0] and x[2] <= e for s, _, e in own)]
            for i, own in found.items():
                own.sort(key=lambda x: (x[0], KINDS.index(x[1])))
                spans[i] = [{"kind": k, "start": s, "end": e} for s, k, e in own]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(spans, arrow)],
                                             [*rows.schema.names, "secrets"])

    return kept.mapInArrow(scan, schema)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with their places, and a digest of those of known format."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s.kind != "random")

    def n(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[n(kind) for kind in KINDS],
                        F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))


def redacted(text: F.Column, spans: F.Column) -> F.Column:
    """``text`` with every stretch of overlapping ``spans`` replaced by one placeholder."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done"))

    def step(so_far: F.Column, span: F.Column) -> F.Column:
        gap = F.substring(text, so_far.done + 1, F.greatest(span.start - so_far.done, F.lit(0)))
        out = F.when(span.start >= so_far.done, F.concat(so_far.out, gap, F.lit(PLACEHOLDER)))
        return F.struct(F.coalesce(out, so_far.out).alias("out"),
                        F.greatest(so_far.done, span.end).alias("done"))

    def finish(so_far: F.Column) -> F.Column:
        return F.concat(so_far.out, F.substring(text, so_far.done + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text``; ``n_chars``, where there is one, follows."""
    clean = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
