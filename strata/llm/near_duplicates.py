"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles, and two are linked when their
sets overlap by three quarters or more.  Documents with equal sets are
represented by one of them.  The signatures of the representatives are sorted in
several orders; documents that share a prefix there are candidates.  Where many
do, each is compared with its neighbours, which share the longest prefixes, and
then with the region's hubs, the documents most like all others there.  Copies that
were changed in different places are less like each other than like those that
were hardly changed, so hubs find the links that neighbours miss.

Candidates are confirmed on the full sets in steps.  Direct neighbours in a few
orders come first and already join most of a large group.  After that only
candidates from different groups can change anything, so that even a group that
holds much of the corpus forms few pairs.

Pages from one template crowd together too, but only some of them are linked, and
neither neighbours nor hubs tell which.  So at last all documents of crowded regions
that are still in different groups are compared with each other, in cells of
bounded size that are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sieve import sieve_of
from strata.llm.stored import stored
from strata.llm.textbatch import TextBatch, mix

WIDTH = 5
SIMILARITY = 0.75
#: A pair of similarity 0.75 shares two leading values in none of 24 orders about once in two million.
ORDERS = 24
LEAST_DEPTH = 2
MOST_DEPTH = 6
VALUES = 40
#: Regions with more documents than this have so many hubs.
REGION, HUBS = 32, 6
#: Documents that are all compared with each other are dealt to cells of up to about twice as many,
#: with about twice as many shingles.
CELL, CELL_SIZE = 2000, 1 << 20
#: Orders whose direct neighbours are confirmed first.
FIRST_ORDERS = 6
#: Candidates that agree in less of their signature are over four standard errors below 0.75.
LEAST_AGREEMENT = 0.45
_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
#: For each order, which signature values it is sorted by; no two orders begin with the same pair.
_PLACES = np.array([[(t + 7 * d) % VALUES for d in range(MOST_DEPTH)] for t in range(ORDERS)])


def signatures(batch: TextBatch, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set sizes, 128-bit digests of the sets, MinHash values) of every text."""
    text, value = batch.shingle_sets(width)
    sizes = np.bincount(text, minlength=len(batch))
    digest = np.zeros((len(batch), 2), dtype=np.uint64)
    values = np.zeros((len(batch), VALUES), dtype=np.uint32)
    some = np.flatnonzero(sizes)
    if len(some):
        starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
        for i in range(2):
            digest[some, i] = np.add.reduceat(mix(value + np.uint64(i)), starts)
        for i, factor in enumerate(_MULTIPLIERS):
            drawn = ((value * factor) >> np.uint64(32)).astype(np.uint32)
            values[some, i] = np.minimum.reduceat(drawn, starts)
    return sizes, digest, values


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column."""
    data = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(data),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    """The reverse of ``_fixed``: a row of ``width`` bytes for each value."""
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[start:start + len(column) * width].reshape(len(column), width)


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, signature) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, chunk in TextBatch.from_arrow(rows.column("text"), fold_case=True).chunks():
                sizes, digest, values = signatures(chunk)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(first, end - first), pa.array(sizes, pa.int64()),
                     _fixed(digest), _fixed(values)],
                    ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, signature binary")


def _in_orders(representatives: DataFrame, orders: int) -> DataFrame:
    """(key, doc_id, component, sketch) for each order: its leading values, and a byte of every value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            values = _bytes(rows.column("signature"), 4 * VALUES).view(np.uint32)
            sketch = _fixed(values.astype(np.uint8))
            for t, places in enumerate(_PLACES[:orders]):
                key = np.ascontiguousarray(values[:, places], ">u4").view(np.uint8)
                key = np.concatenate((np.full((len(key), 1), t, np.uint8), key), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [_fixed(key), rows.column("doc_id"), rows.column("component"), sketch],
                    ["key", "doc_id", "component", "sketch"])

    return representatives.select("doc_id", "component", "signature").mapInArrow(
        run, "key binary, doc_id bigint, component bigint, sketch binary")


def hubs(ids: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Positions of the sketches that agree most with the commonest value of each place.

    Ties go to the smallest id, so that regions of a group have the same hubs in all orders.
    """
    common = [np.bincount(column).argmax() for column in sketches.T]
    return np.lexsort((ids, -(sketches == common).sum(axis=1)))[:HUBS]


def neighbours(keys: np.ndarray, ids: np.ndarray, components: np.ndarray, sketches: np.ndarray,
               first_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in the sorted ``keys`` that may be similar.

    They share two leading values or more, their components differ, and they agree
    in enough of their sketches.  In crowded regions one of them is a hub.  With
    ``first_only`` direct neighbours are taken everywhere, and no others but hubs.
    """
    lead = keys[:, :1 + 4 * LEAST_DEPTH]
    opens = np.ones(len(keys), dtype=bool)
    opens[1:] = (lead[1:] != lead[:-1]).any(axis=1)
    region = np.cumsum(opens) - 1
    sizes = np.bincount(region)
    crowded = sizes[region] > REGION
    left, right = [], []
    for step in range(1, min(2 if first_only else REGION, len(keys))):
        together = region[step:] == region[:-step]
        if not first_only:
            together &= ~crowded[step:]
        left.append(np.flatnonzero(together))
        right.append(left[-1] + step)
    for start in np.flatnonzero(opens & crowded):
        end = start + sizes[region[start]]
        centres = start + hubs(ids[start:end], sketches[start:end])
        left.append(np.tile(np.arange(start, end), len(centres)))
        right.append(np.repeat(centres, end - start))
    i, j = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
    apart = components[i] != components[j]
    i, j = i[apart], j[apart]
    alike = (sketches[i] == sketches[j]).mean(axis=1) >= LEAST_AGREEMENT
    return i[alike], j[alike]


def candidates(representatives: DataFrame, orders: int = ORDERS, first_only: bool = False) -> DataFrame:
    """(a, b): pairs of different ``component`` that share a region of an order, ``a`` below ``b``.

    A region on the edge between two tasks may lose pairs in that order; the
    others have them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def pairs(keys: np.ndarray, ids: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
            i, j = neighbours(keys, ids, *rest, first_only)
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])),
                                               pa.array(np.maximum(ids[i], ids[j]))], ["a", "b"])

        for rows in batches:
            if not len(rows):
                continue
            now = [_bytes(rows.column("key"), 1 + 4 * MOST_DEPTH), rows.column("doc_id").to_numpy(),
                   rows.column("component").to_numpy(), _bytes(rows.column("sketch"), VALUES)]
            if held:
                now = [np.concatenate(both) for both in zip(held, now, strict=True)]
            lead = now[0][:, :1 + 4 * LEAST_DEPTH]
            last = int(np.argmax((lead == lead[-1]).all(axis=1)))  # its region may go on
            if last:
                yield pairs(*[x[:last] for x in now])
                now = [x[last:].copy() for x in now]
            elif len(lead) > 1 << 16:
                yield pairs(*now)
                now = [x[-REGION:].copy() for x in now]
            held = now
        if held:
            yield pairs(*held)

    ordered = (_in_orders(representatives, orders).repartitionByRange("key", "doc_id")
               .sortWithinPartitions("key", "doc_id"))
    return ordered.mapInArrow(run, "a bigint, b bigint").where("a <> b").distinct()


def shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles): the full set of each document in ``ids``, or several if its id has several texts."""
    wanted = sieve_of(ids, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.filter(pa.array(wanted.may_hold(rows.column("doc_id").to_numpy())))
            for first, end, chunk in TextBatch.from_arrow(rows.column("text"), fold_case=True).chunks():
                text, value = chunk.shingle_sets(WIDTH)
                offsets = np.searchsorted(text, np.arange(len(chunk) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(first, end - first), sets], ["doc_id", "shingles"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sets = named.mapInArrow(run, "doc_id bigint, shingles array<bigint>")
    return (sets.join(ids, "doc_id", "left_semi").withColumn("digest", F.xxhash64("shingles"))
            .dropDuplicates(["doc_id", "digest"]).drop("digest"))


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    pairs = stored(pairs)
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = stored(shingles(docs, ids))
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * shared >= round(100 * SIMILARITY) * union).select("a", "b").distinct())


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of what ``links`` (``src``, ``dst``) connects: the smallest id of each part.

    In every round each node joins its first neighbour in a random order, and
    links within the joined parts go, so later rounds have ever fewer of them.
    """
    ends = links.select("src", "dst").union(links.select("dst", "src"))
    left = stored(ends.where("src <> dst").distinct())
    parts = stored(left.select(F.col("src").alias("id"), F.col("src").alias("part")).distinct())
    salt = 0
    while not left.isEmpty():
        salt += 1
        rank = [F.struct(F.xxhash64(F.lit(salt), c).alias("h"), F.col(c).alias("to")) for c in ("src", "dst")]
        joined = stored(left.groupBy("src").agg(F.least(F.first(rank[0]), F.min(rank[1])).alias("at"))
                        .select(F.col("src").alias("of"), "at.to"))
        parts = stored(parts.join(joined, F.col("part") == F.col("of"), "left")
                       .select("id", F.coalesce("to", "part").alias("part")))
        left = stored(left.join(joined.toDF("src", "a"), "src").join(joined.toDF("dst", "b"), "dst")
                      .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    least = parts.groupBy("part").agg(F.min("id").alias("component"))
    return stored(parts.join(least, "part").select("id", "component"))


def _in_cells(rows: DataFrame, group: str, above: int = 1, size: str | None = None) -> DataFrame:
    """``rows`` with ``own``, ``low``, ``high`` and ``home``: two rows of a ``group`` share a cell.

    Only rows of different components have to meet.  So those of a group's largest
    component are dealt to parts of their own, which meet all other parts but not each
    other.  Cells hold two parts, and every row has one cell that is its ``home``.
    Parts have up to about ``CELL`` rows, and ``CELL_SIZE`` in their ``size`` column.
    Groups of one component, or without more than ``above`` rows, are left out.
    """
    weight = F.col(size).cast("double") * CELL / CELL_SIZE if size else F.lit(0.0)
    owned = rows.groupBy(group, "component").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    sizes = (owned.withColumn("load", F.greatest("n", "weight")).groupBy(group)
             .agg(F.sum("n").alias("n"), F.sum("load").alias("all"), F.max(F.struct("load", "component")).alias("most"),
                  F.count(F.lit(1)).alias("components"))
             .where((F.col("n") > above) & (F.col("components") > 1))
             .select(group, F.col("most.component").alias("main"),
                     F.ceil(F.col("most.load") / CELL).cast("int").alias("mains"),
                     F.ceil((F.col("all") - F.col("most.load")) / CELL).cast("int").alias("others")))
    of_main = F.col("component") == F.col("main")
    own = F.when(of_main, F.col("others") + F.pmod(F.xxhash64("doc_id"), "mains")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "others")).cast("int")
    met = F.when(of_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    return (rows.join(sizes, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).where("own <> other")
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("home", F.col("other") == F.when(F.col("own") == 0, 1).otherwise(0))
            .drop("main", "mains", "others", "other"))


def _roots(alike: np.ndarray) -> np.ndarray:
    """For each place the first one that ``alike`` places lead to, or -1 if it is like none."""
    root = np.full(len(alike), -1)
    for start in np.flatnonzero(alike.any(axis=1)):
        reached = np.array([start]) if root[start] < 0 else np.zeros(0, np.int64)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(alike[reached].any(axis=0) & (root < 0))
    return root


def families(ids: np.ndarray, components: np.ndarray, sketches: np.ndarray, own: np.ndarray,
             home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, another id of its family): what pairs of different components with similar sketches connect.

    Each part of the cell (``own``) has families of its own, known by their smallest
    id.  Their members are told in the ``home`` cell alone; all cells tell which
    families belong together.
    """
    order = np.argsort(ids, kind="stable")
    ids, components, sketches, own, home = (x[order] for x in (ids, components, sketches, own, home))
    agreeing = np.zeros((len(ids), len(ids)), dtype=np.uint8)
    for column in sketches.T:
        agreeing += column[:, None] == column
    alike = (agreeing >= LEAST_AGREEMENT * sketches.shape[1]) & (components[:, None] != components)
    root = _roots(alike)
    within = _roots(alike & (own[:, None] == own))
    first = np.where(within < 0, np.arange(len(ids)), within)
    tell = np.flatnonzero((root >= 0) & (first == np.arange(len(ids))))
    member = np.flatnonzero((within >= 0) & home)
    return ids[np.concatenate((tell, member))], ids[np.concatenate((root[tell], within[member]))]


def linked_components(components: np.ndarray, sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``components`` that join all those with similar enough ``sets``, by comparing all of them."""
    sizes = sets.value_lengths().to_numpy(False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    kinds, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    joined = components.copy()
    left, right = [], []
    for i in range(len(sizes) - 1):
        own = np.zeros(len(kinds), dtype=bool)
        own[codes[starts[i]:starts[i + 1]]] = True
        shared = np.add.reduceat(own[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1], dtype=np.int64)
        near = 100 * shared >= round(100 * SIMILARITY) * (sizes[i] + sizes[i + 1:] - shared)
        for other in np.unique(joined[i + 1:][near & (joined[i + 1:] != joined[i])]).tolist():
            left.append(joined[i])
            right.append(other)
            joined[joined == other] = joined[i]
    return np.array(left, np.int64), np.array(right, np.int64)


def crowded_links(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """(src, dst): components with similar documents in a crowded region of any order.

    Families of similar sketches are found first, so that the full sets are
    compared once and not in every order.
    """
    def related(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sketches = _bytes(cell.column("sketch").chunk(0), VALUES)
        ids, others = families(*(cell.column(c).to_numpy() for c in ("doc_id", "component")), sketches,
                               *(cell.column(c).to_numpy() for c in ("own", "home")))
        return pa.table({"src": ids, "dst": others})

    def linked(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        src, dst = linked_components(cell.column("component").to_numpy(), cell.column("shingles").chunk(0))
        return pa.table({"src": src, "dst": dst})

    region = F.xxhash64(F.substring("key", 1, 1 + 4 * LEAST_DEPTH)).alias("region")
    placed = stored(_in_orders(grouped, ORDERS).select(region, "doc_id", "component", "sketch"))
    related_ids = (_in_cells(placed, "region", REGION).groupBy("region", "low", "high")
                   .applyInArrow(related, "src bigint, dst bigint"))
    family = _components(related_ids).toDF("doc_id", "family")
    members = stored(family.join(grouped.groupBy("doc_id", "component").agg(
        F.sum("n_shingles").alias("n_shingles")), "doc_id"))
    sets = shingles(docs, stored(members.select("doc_id")))
    return (_in_cells(members, "family", size="n_shingles").join(sets, "doc_id").groupBy("family", "low", "high")
            .applyInArrow(linked, "src bigint, dst bigint").distinct())


def _merged(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """``grouped`` after joining the components that ``links`` (``src``, ``dst``) connect."""
    merged = _components(links).toDF("component", "merged")
    return stored(grouped.join(merged, "component", "left")
                  .withColumn("component", F.coalesce("merged", "component")).drop("merged"))


def link_groups(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """(doc_id, component) of the ``representatives``: the smallest id that links lead to."""
    alone = representatives.withColumn("component", F.col("doc_id"))
    tried = stored(candidates(alone, FIRST_ORDERS, first_only=True))
    near = confirmed(docs, tried)
    grouped = _merged(alone, near.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    component = grouped.select("doc_id", "component")
    more = (confirmed(docs, candidates(grouped).join(tried, ["a", "b"], "left_anti"))
            .join(component.toDF("a", "src"), "a").join(component.toDF("b", "dst"), "b"))
    grouped = _merged(grouped, more.select("src", "dst"))
    return (_merged(grouped, crowded_links(docs, grouped))
            .groupBy("doc_id").agg(F.min("component").alias("component")))


def find_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of near duplicates of every document.

    Groups are named by their smallest ``doc_id``, and that document is kept.  A
    document without words is a group of its own.  One without ``doc_id`` is kept
    and belongs to no group.  Repeated rows get equal results.  Rows with one id and
    different texts are one document, linked with whatever any of them is linked with.
    """
    all_signed = stored(signed(docs))
    named = all_signed.where("doc_id is not null and n_shingles > 0")
    representatives = stored(named.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    same_set = (representatives.select("digest", "n_shingles", "doc_id")
                .join(link_groups(docs, representatives), "doc_id").drop("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (all_signed.drop("signature").join(stored(same_set), ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and whether it stands for it."""
    return find_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    groups = stored(find_groups(docs))
    dropped = stored(groups.where("not kept").select("doc_id").distinct())
    left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeats = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    again = stored(repeats.select("doc_id"))
    if again.isEmpty():
        return left
    once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(
        once.select(*docs.columns))
