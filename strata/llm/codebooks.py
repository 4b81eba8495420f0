"""Compression of vectors to short codes: one codebook for each part of a vector.

The nearest entry of a codebook is found by equal-average search.  Entries are
sorted by the sum of their components.  The squared gap between two sums, over the
number of components, is never more than the squared distance, so the search starts
at a part's own sum and goes outwards until that gap alone exceeds the best distance.

All arithmetic is on whole numbers, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors with larger components have no code: their squares can't be added up in 64 bits.
LARGEST = 1 << 24


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest entry for each row; of equally near ones the first."""
    size = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, entries = entries.sum(axis=1)[order], entries[order]
    own = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(size, 1))
    index = np.full(len(parts), len(entries))
    start = np.searchsorted(sums, own)
    for step, at in ((1, start), (-1, start - 1)):
        rows = np.arange(len(parts))
        while True:
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= size * best[rows]
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], order[at[better]]
            at = at + step
    return index, best


def whole_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(complete, size, start, components): whole components of all vectors in one row.

    A vector is complete if it and all its components are there and finite.  The
    size of one with components that are too large is -1.
    """
    size = column.value_lengths().fill_null(0).to_numpy(False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(False)
    owner = np.repeat(np.arange(len(column)), size)
    complete = column.is_valid().to_numpy(False)
    complete[owner[~np.isfinite(flat)]] = False
    start = np.cumsum(size) - size
    large = ~(np.abs(flat) * SCALE < LARGEST)
    size[owner[large]] = -1
    return complete, size, start, np.floor(np.where(large, 0, flat) * SCALE).astype(np.int64)


def _of_size(column: pa.ListArray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors of that size, and their whole components."""
    complete, size, start, flat = whole_vectors(column)
    rows = np.flatnonzero(complete & (size == wanted))
    return rows, flat[start[rows, None] + np.arange(wanted)]


def first_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The whole vectors of the smallest ids, in their order, among those of the commonest size.

    Of several vectors with one id the smallest is taken.  Sizes that can't be cut
    into ``parts`` don't count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("vec_id")
            complete, size, _, _ = whole_vectors(rows.column("embedding"))
            for length in np.unique(size[complete & (size > 0) & (size % parts == 0)]).tolist():
                at, whole = _of_size(rows.column("embedding"), length)
                n = len(at)
                named = ids.is_valid().to_numpy(False)[at]
                own, whole = ids.fill_null(0).to_numpy(False)[at[named]], whole[named]
                few = own <= np.unique(own)[:entries].max(initial=np.iinfo(np.int64).min)
                order = np.lexsort((*whole[few].T[::-1], own[few]))
                own, first = np.unique(own[few][order], return_index=True)
                counts = np.zeros(len(own) + 1, dtype=np.int64)
                counts[-1] = n
                found = [*whole[few][order][first].tolist(), None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), length)), pa.array(counts),
                     pa.array([*own.tolist(), None], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                    ["size", "n", "vec_id", "vector"])

    firsts = stored(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, "size bigint, n bigint, vec_id bigint, vector array<bigint>"))
    commonest = firsts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return np.zeros((0, parts), dtype=np.int64)
    chosen = (firsts.where((F.col("size") == commonest["size"]) & F.col("vec_id").isNotNull())
              .groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries))
    return np.array([r["vector"] for r in chosen.collect()], dtype=np.int64).reshape(-1, commonest["size"])


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), dtype=np.int64)
        sums = np.zeros(books.shape, dtype=np.int64)
        for rows in batches:
            _, whole = _of_size(rows.column("embedding"), parts * width)
            for i, part in enumerate(np.split(whole, parts, axis=1)):
                index, _ = nearest(part, books[i])
                counts[i] += np.bincount(index, minlength=entries)
                for k in range(width):
                    sums[i, :, k] += np.bincount(index, part[:, k], entries).astype(np.int64)
        i, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(entry), pa.array(counts[i, entry]),
             pa.array(sums[i, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    found = (vectors.select("embedding").mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")
             .groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")))
    books = books.copy()
    for row in found.collect():
        books[row["part"], row["entry"]] = [total // row["n"] for total in row["sums"]]
    return books


def trained(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each part of the ``vectors``: an array of parts, entries and components."""
    firsts = first_vectors(vectors, parts, entries)
    books = firsts.reshape(len(firsts), parts, -1 if len(firsts) else 1).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = _improved(vectors, books)
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every complete vector.

    ``code`` has two hexadecimal digits for each part, the index of the nearest entry.
    ``error`` is the squared distance to what the code stands for.  Both are null for
    vectors of another size than the codebooks', or with components over 65,535.
    """
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            column = rows.column("embedding")
            at, whole = _of_size(column, parts * width) if books.size else (np.zeros(0, int), np.zeros((0, parts)))
            indexes, error = np.zeros((len(at), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for i, part in enumerate(np.split(whole, parts, axis=1) if len(at) else []):
                indexes[:, i], distance = nearest(part, books[i])
                error[at] += distance
            digits = indexes.tobytes().hex()
            codes = np.full(len(rows), None, dtype=object)
            codes[at] = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            without = np.ones(len(rows), dtype=bool)
            without[at] = False
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array(codes, pa.string()),
                 pa.array(error, mask=without)], ["vec_id", "label", "code", "error"],
            ).filter(pa.array(whole_vectors(column)[0]))

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(
        run, f"vec_id bigint, label {label}, code string, error bigint")


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of ``vectors`` (vec_id, embedding, label).

    Rows whose vector is null, or has null or non-finite components, are left out.
    ``label_error`` adds up the errors of all vectors with the same label; null is a
    label too.  Rows without ``vec_id`` are coded, but start no entry.  Repeated rows
    have equal results, and other columns are ignored.
    """
    books = trained(vectors, parts, entries, rounds)
    told = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(encoded(vectors, books))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(told).alias("codebooks_sha256")))


def codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, and what each loses by them."""
    return compressed(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
