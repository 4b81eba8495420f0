"""Removal of long strings that occur more than once in a corpus, by suffix sorting.

Sorting every suffix of a corpus would cost many times its size.  Most never meet
an equal, and a sparse sample shows which: each string of the given length picks
one short stretch inside it by content alone (the one with the smallest hash), so
equal strings pick equal stretches at equal places.  Runs of strings with the same
pick form a piece.

- Pieces whose pick occurs once hold nothing repeated.
- Pieces that occur again as a whole are repeated as a whole.
- All others are suffix-sorted, one block of equal picks at a time.  A block's
  long ties are resolved by ranks of a difference-cover sample: two positions
  always have a sampled one at the same small distance.

Blocks too large for one task are split into their single strings and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.sieve import Sieve, sieve_of
from strata.llm.stored import stored
from strata.llm.textbatch import TextBatch, repeated

LENGTH = 200
#: Share of a string that its pick takes.
PICK = 0.4
#: Blocks with more different pieces than this are split.
MOST_PIECES = 5000
#: Blocks are sorted together up to about so many pieces.
_AT_ONCE = 2000
#: Every distance below ``PERIOD`` is a difference of two of its members, modulo ``PERIOD``.
COVER, PERIOD = (0, 1, 3), 7
_PLACE = np.uint64((1 << 24) - 1)
_PLACED = "doc_id bigint, version bigint, first bigint, end bigint"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _least_places(drawn: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbours is, by their upper bits; the first of equal ones.

    The lower bits hold places, so longer arrays are taken in overlapping windows.
    """
    step, found = int(_PLACE) + 2 - width, []
    for first in range(0, len(drawn) - width + 1, step):
        part = drawn[first:first + step + width - 1]
        placed = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        found.append((_least(placed, width) & _PLACE).astype(np.int64) + first)
    return np.concatenate(found)


class Pieces(NamedTuple):
    """Runs of strings with the same pick: bytes ``start`` to ``end`` of text ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    pick: np.ndarray
    content: np.ndarray


def pieces(batch: TextBatch, length: int = LENGTH) -> Pieces:
    """The pieces of every text; each string of ``length`` bytes starts in one of them."""
    n, pick = len(batch.data), int(PICK * length)
    if n < length:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none, none)
    every = np.arange(n - pick + 1)
    drawn = batch.hashes(every, every + pick)
    chosen = _least_places(drawn, length - pick + 1)
    at = every[:len(chosen)]
    text = np.repeat(np.arange(len(batch)), np.diff(batch.offsets))[:len(at)]
    whole = at + length <= batch.offsets[text + 1]
    opens = np.ones(len(at) + 1, dtype=bool)
    opens[1:-1] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(opens)
    start, end = edges[:-1], edges[1:]
    start, end = start[whole[start]], end[whole[start]] - 1 + length
    return Pieces(text[start], start, end, drawn[chosen[start]].view(np.int64),
                  batch.hashes(start, end).view(np.int64))


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal another one of them.

    Sampled suffixes are sorted once, to ``length`` less the longest distance.
    Two strings are equal if their first and last eight bytes are, and the ranks
    of the sampled suffixes at the distance where both have one.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(data)]
    in_cover = np.isin(np.arange(PERIOD), COVER)
    depth = length - PERIOD + 1
    sampled = np.zeros(len(data), dtype=bool)
    for distance in range(PERIOD):
        at = starts + distance
        sampled[at[in_cover[at % PERIOD]]] = True
    sample = np.flatnonzero(sampled)
    keys = [words[sample + k] for k in (*range(0, depth - 8, 8), depth - 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(sample), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.zeros(len(data), dtype=np.int64)
    ranks[sample[order]] = np.cumsum(new)
    found = np.zeros(len(starts), dtype=bool)
    for distance in range(PERIOD):
        i = np.flatnonzero(in_cover[(starts + distance) % PERIOD])
        rank = ranks[starts[i] + distance]
        shared = np.bincount(rank)[rank] > 1 if len(i) else np.zeros(0, bool)
        i, rank = i[shared], rank[shared]
        head, tail = words[starts[i]], words[starts[i] + length - 8]
        order = np.lexsort((tail, head, rank))
        same = np.ones(max(len(i) - 1, 0), dtype=bool)
        for key in (rank, head, tail):
            same &= key[order[1:]] == key[order[:-1]]
        found[i[order[1:][same]]] = True
        found[i[order[:-1][same]]] = True
    return found


def _each_piece(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, TextBatch, Pieces]]:
    for rows in batches:
        for first, end, chunk in TextBatch.from_arrow(rows.column("text")).chunks():
            yield rows.slice(first, end - first), chunk, pieces(chunk, length)


def _place(rows: pa.RecordBatch, chunk: TextBatch, found: Pieces, which: np.ndarray) -> dict[str, pa.Array]:
    """``doc_id``, ``version`` and the bytes in their text of the pieces in ``which``."""
    text = found.text[which]
    base = chunk.offsets[text]
    return {"doc_id": rows.column("doc_id").take(pa.array(text)),
            "version": rows.column("version").take(pa.array(text)),
            "first": pa.array(found.start[which] - base), "end": pa.array(found.end[which] - base)}


def _picks(docs: DataFrame, length: int) -> DataFrame:
    """(pick): that of every piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _each_piece(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(found.pick)], ["pick"])

    return docs.select("text").mapInArrow(run, "pick bigint")


def _placed_pieces(docs: DataFrame, length: int, shared: Sieve) -> DataFrame:
    """Place, pick, content and ``times`` of the pieces whose pick may be in ``shared``.

    Pieces that a text holds more than once give one row (``times`` is 2) and, without
    a pick, one for each stretch that they cover.  So a text that repeats itself all
    along, such as a million blanks, gives a few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk, found in _each_piece(batches, length):
            which = np.flatnonzero(shared.may_hold(found.pick))
            again, before = repeated(found.text[which], found.content[which])
            own = which[~before]
            yield pa.RecordBatch.from_pydict({
                **_place(rows, chunk, found, own), "pick": pa.array(found.pick[own]),
                "content": pa.array(found.content[own]), "times": pa.array(1 + again[~before].astype(np.int64))})
            sure = which[again]
            opens = np.ones(len(sure) + 1, dtype=bool)
            opens[1:-1] = ((found.start[sure[1:]] > found.end[sure[:-1]])
                           | (found.text[sure[1:]] != found.text[sure[:-1]]))
            edges = np.flatnonzero(opens)
            stretch = _place(rows, chunk, found, sure[edges[:-1]])
            stretch["end"] = _place(rows, chunk, found, sure[edges[1:] - 1])["end"]
            none = pa.nulls(len(edges) - 1, pa.int64())
            yield pa.RecordBatch.from_pydict({**stretch, "pick": none, "content": none, "times": none})

    return docs.mapInArrow(run, f"{_PLACED}, pick bigint, content bigint, times bigint")


def _piece_texts(docs: DataFrame, length: int, picks: Sieve, places: Sieve) -> DataFrame:
    """Place, pick and bytes of the pieces that may be in both sieves.

    A place is known by its text's version and its first byte.  Pieces that pass
    by chance do no harm: what they repeat is repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk, found in _each_piece(batches, length):
            version = rows.column("version").to_numpy()[found.text]
            place = version ^ (found.start - chunk.offsets[found.text])
            which = np.flatnonzero(picks.may_hold(found.pick) & places.may_hold(place))
            data = chunk.data.tobytes()
            texts = [data[s:e] for s, e in zip(found.start[which], found.end[which], strict=True)]
            yield pa.RecordBatch.from_pydict({
                **_place(rows, chunk, found, which), "pick": pa.array(found.pick[which]),
                "bytes": pa.array(texts, pa.binary())})

    return docs.mapInArrow(run, f"{_PLACED}, pick bigint, bytes binary")


def _joined(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces' bytes in a row; the start of every string, and which piece it is of."""
    column = rows.column("bytes")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    base = (offsets - offsets[0]).astype(np.int64)
    counts = np.diff(base) - length + 1
    piece = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    return data, base[piece] + within, piece


def _sorted_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``texts`` are repeated within their block."""
    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, piece = _joined(rows, length)
        hit = np.flatnonzero(repeated_strings(data, starts, length))
        opens = np.ones(len(hit) + 1, dtype=bool)
        opens[1:-1] = (np.diff(hit) > 1) | (np.diff(piece[hit]) > 0)
        edges = np.flatnonzero(opens)
        left, right = hit[edges[:-1]], hit[edges[1:] - 1]
        own = piece[left]
        first = rows.column("first").to_numpy()[own] - starts[np.searchsorted(piece, own)]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(own)), rows.column("version").take(pa.array(own)),
             pa.array(first + starts[left]), pa.array(first + starts[right] + length)],
            ["doc_id", "version", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for rows in batches:
            if not len(rows):
                continue
            rows = pa.concat_batches([*held, rows])
            picks = rows.column("pick").to_numpy()
            edges = np.flatnonzero(np.diff(picks)) + 1  # the last block may go on
            start = 0
            while len(edges) and start < edges[-1]:
                end = int(edges[min(np.searchsorted(edges, start + _AT_ONCE), len(edges) - 1)])
                yield spans(rows.slice(start, end - start))
                start = end
            held = [rows.slice(start)]
        if held:
            yield spans(held[0])

    return texts.repartition("pick").sortWithinPartitions("pick").mapInArrow(run, _PLACED)


def _counted_strings(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``texts`` are repeated, by counting them one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 1000):
                part = rows.slice(at, 1000)
                data, starts, piece = _joined(part, length)
                batch = TextBatch(data, np.array([0, len(data)]))
                own = pa.array(piece)
                first = part.column("first").to_numpy()[piece] + starts - starts[np.searchsorted(piece, piece)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(own), part.column("version").take(own), pa.array(first),
                     pa.array(first + length), pa.array(batch.hashes(starts, starts + length).view(np.int64))],
                    ["doc_id", "version", "first", "end", "string"])

    strings = stored(texts.mapInArrow(run, f"{_PLACED}, string bigint"))
    again = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(again, "string").drop("string")


def repeated_spans(docs: DataFrame, length: int = LENGTH, most_pieces: int = MOST_PIECES) -> DataFrame:
    """(doc_id, version, first, end): bytes of ``docs`` covered by repeated strings; they may overlap.

    ``docs`` has ``doc_id``, ``version`` (a hash of ``doc_id`` and ``text``) and ``text``.
    """
    shared = sieve_of(_picks(docs, length).groupBy("pick").count().where("count > 1"), "pick")
    placed = stored(_placed_pieces(docs, length, shared))
    contents = stored(placed.where("pick IS NOT NULL").groupBy("pick", "content").agg(
        F.sum("times").alias("n"), F.min(F.col("version").bitwiseXOR(F.col("first"))).alias("place")))
    blocks = (contents.groupBy("pick").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
              .where("kinds > 1 and least = 1"))
    unsure = stored(contents.join(blocks, "pick").select("pick", "place", "kinds"))
    texts = stored(_piece_texts(docs, length, sieve_of(unsure, "pick"), sieve_of(unsure, "place")))
    large = stored(unsure.where(F.col("kinds") > most_pieces).select("pick").distinct())
    whole = placed.join(contents.where("n > 1").select("pick", "content"), ["pick", "content"])
    return (whole.select("doc_id", "version", "first", "end")
            .unionByName(placed.where("pick IS NULL").select("doc_id", "version", "first", "end"))
            .unionByName(_sorted_blocks(texts.join(large, "pick", "left_anti"), length))
            .unionByName(_counted_strings(texts.join(large, "pick", "left_semi"), length)))


def cut_out(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[dict[str, int]]]:
    """``text`` without ``spans``, and the maximal runs that they form."""
    runs: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_pieces: int = MOST_PIECES) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): each text without the strings that occur elsewhere too.

    Every byte covered by a string of ``length`` bytes (14 or more) that also
    starts anywhere else in ``docs`` goes, the first occurrence included.  ``kept``
    holds the bytes that are left, and ``removed`` the maximal runs of the others.
    A null text is empty.  Repeated rows repeat each other, so each loses all but
    what is shorter than ``length``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(texts, length, most_pieces).groupBy("doc_id", "version")
             .agg(F.collect_set(F.struct("first", "end")).alias("spans")))
    own = spans.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "spans")
    both = texts.join(own, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [x.as_py().encode() for x in rows.column("text")]
            cut = [cut_out(t, [(s["first"], s["end"]) for s in own.as_py() or ()])
                   for t, own in zip(texts, rows.column("spans"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([k for k, _ in cut], pa.binary()), pa.array([r for _, r in cut], arrow)],
                ["doc_id", "n_bytes", "kept", "removed"])

    return both.select("doc_id", "text", "spans").mapInArrow(run, schema)


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
