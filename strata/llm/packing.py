"""Packing documents into as few sequences of equal size as possible.

Every document becomes its tokens and an end mark.  Longer documents than a
sequence are cut into whole sequences and a rest.  The pieces are dealt to parts
of bounded size, and each part is packed by best-fit decreasing.  Dual-feasible
functions tell how many sequences a part needs at least.  Parts that took more, and
the last sequence of every other part, give up what isn't full: these pieces are
dealt anew and packed again, for as long as their own bound promises fewer sequences.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.tokens import byte_level

CAPACITY = 2048
#: Parts have about so many pieces.
PART = 1 << 16
#: How often pieces are exchanged between parts at most.
ROUNDS = 6
END = 0
_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def least_sequences(counts: np.ndarray) -> int:
    """How many sequences pieces need at least, given how many there are of each length.

    ``counts`` has a place for every length from 0 to the capacity.  Dual-feasible
    functions change lengths so that what fits together still does; the sum of
    changed lengths is then a bound.  Three families are tried with all parameters:
    lengths near the capacity count whole and short ones not; lengths are rounded
    down to multiples; and lengths count by how many of a given one fit beside them.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    best = -(-int(counts @ length) // capacity)
    for least in range(1, capacity // 2 + 1):
        middle = slice(least, capacity - least + 1)
        whole = int(counts[capacity - least + 1:].sum())
        best = max(best, whole - (-int(counts[middle] @ length[middle]) // capacity))
        times = capacity // least
        beside = np.where(2 * length > capacity, times - (capacity - length) // least, length >= least)
        best = max(best, -(-int(counts @ beside) // times))
    for k in range(1, min(capacity, 100)):
        steps = (k + 1) * length
        rounded = np.where(steps % capacity == 0, k * length, steps // capacity * capacity)
        best = max(best, -(-int(counts @ rounded) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: longest first, each where the least room is left.

    Sequences are listed by their room; a bit for every room that exists finds the
    smallest one that is large enough.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0
    sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, opened
            opened += 1
        sequence[i], offset[i] = at, capacity - room
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizers: str | None = None) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``); a null text is empty.

    Only documents longer than ``capacity`` have several, the first of which may be shorter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(tokenizers, special=True).encode
        for rows in batches:
            found = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"), strict=True):
                ids = array("I", encode(text.as_py() or ""))
                ids.append(END)
                data = ids.tobytes()
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends if len(ids) > capacity else [len(ids)]):
                    found.append((doc_id, piece, start, end - start, zlib.crc32(data[4 * start:4 * end])))
                    start = end
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECE)


def _counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    """How many pieces there are of each length."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    return counts


def _packed_in_parts(pieces: DataFrame, n: int, capacity: int, turn: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, and ``loose`` where they may be packed again."""
    def fill(part: pa.Table) -> pa.Table:
        lengths = part.column("length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        used = np.bincount(sequence, weights=lengths).astype(np.int64)
        bound = least_sequences(np.bincount(lengths, minlength=capacity + 1))
        loose = used < capacity if len(used) > bound else used == used.min()
        base = (turn << 56) + (part.column("part")[0].as_py() << 24)
        return (part.drop_columns(["part"]).append_column("sequence_id", pa.array(base + sequence))
                .append_column("offset", pa.array(offset)).append_column("loose", pa.array(loose[sequence])))

    parts = -(-n // PART)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(
        fill, f"{_PIECE}, row bigint, sequence_id bigint, offset bigint, loose boolean")


def packed(docs: DataFrame, capacity: int = CAPACITY, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of ``docs`` goes: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    Each row is a document of its own, also if its ``doc_id`` is null or repeated.
    Without rows the result is empty.  Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizers).withColumn("row", F.monotonically_increasing_id()))
    whole = F.col("length") == capacity
    results = [pieces.where(whole).withColumn("sequence_id", -1 - F.col("row"))
               .withColumn("offset", F.lit(0).cast("long"))]
    left = pieces.where(~whole)
    n = left.count()
    if n:
        now = stored(_packed_in_parts(left, n, capacity, 0))
        for turn in range(1, ROUNDS + 1):
            loose = now.where("loose")
            taken = loose.select("sequence_id").distinct().count()
            counts = _counts(loose, capacity)
            if taken <= least_sequences(counts):
                break
            again = stored(_packed_in_parts(loose.select(*left.columns), int(counts.sum()), capacity, turn))
            if again.select("sequence_id").distinct().count() >= taken:
                break
            results.append(now.where("not loose"))
            now = again
        results.append(now)
    wanted = [*pieces.drop("row").columns, "sequence_id", "offset"]
    result = results[0].select(*wanted)
    for more in results[1:]:
        result = result.unionByName(more.select(*wanted))
    return result


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2,048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
