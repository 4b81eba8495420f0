"""Which tokens of two tokenizers cover the same text, and how often they do in a corpus.

The byte ranges of all tokens are sorted by their start, with the farthest end so far
beside them.  Where a start reaches it, no token lies across: there a new group of
tokens begins.  Within a group every token is linked with those that it overlaps.

Neither tokenizer joins bytes across a blank that follows a visible character, so the
texts are cut there and each different word of a batch is encoded and aligned once.

How many documents link two ids is counted over the corpus.  The most frequent links,
a bounded number, are sent to every task, and the documents' other links are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.textbatch import TextBatch
from strata.llm.tokens import byte_level, marked_pieces

#: Texts are aligned in runs of about so many bytes.
AT_ONCE = 3 << 20
#: At most so many links are sent to every task: about 20 MB.
FREQUENT = 1 << 18
_FOUND = ("doc_id bigint, n_a int, n_b int, n_groups int, groups_sha256 string, "
          "a array<int>, b array<int>, times array<int>")


class Groups(NamedTuple):
    """For each group its first A and B token, with the totals at the end; and the linked tokens."""

    first_a: np.ndarray
    first_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> Groups:
    """Groups and links of two rows of tokens, given where each token ends; both rows leave no gaps."""
    ends = np.concatenate((ends_a, ends_b))
    starts = np.concatenate(([0], ends_a[:-1], [0], ends_b[:-1])) if len(ends) else ends
    of_b = np.arange(len(ends)) >= len(ends_a)
    order = np.lexsort((of_b, starts))
    starts, ends, of_b = starts[order], ends[order], of_b[order]
    reached = np.maximum.accumulate(ends)
    opens = np.flatnonzero(np.concatenate(([True] * bool(len(ends)), starts[1:] >= reached[:-1])))
    seen_a, seen_b = np.cumsum(~of_b), np.cumsum(of_b)
    # A token overlaps the latest one of the other side if that ends after it starts.
    a, b = seen_a - 1, seen_b - 1
    both = (a >= 0) & (b >= 0)
    both[both] = np.where(of_b[both], ends_a[a[both]], ends_b[b[both]]) > starts[both]
    before_a, before_b = (np.append((seen - own)[opens], seen[-1:]) for seen, own in ((seen_a, ~of_b), (seen_b, of_b)))
    return Groups(before_a, before_b, a[both], b[both])


def words(texts: TextBatch) -> pa.BinaryArray:
    """The bytes of all ``texts`` in order, cut at text starts and at blanks after visible characters."""
    data = texts.data
    cut = data == 32
    cut[1:] &= (data[:-1] > 32) & (data[:-1] < 127)
    cut[:1] = True
    firsts = texts.offsets[:-1]
    cut[firsts[firsts < len(data)]] = True
    bounds = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1,
                                       [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])


class Words:
    """Different words, each starting with a blank, with their tokens of both kinds aligned."""

    def __init__(self, found: pa.Array, tokenizers: str | None):
        one, other = byte_level(tokenizers), marked_pieces(tokenizers)
        texts = found.cast(pa.string()).to_pylist()
        a = list(map(one.encode, texts))
        # The other tokenizer adds the blank itself, but not to nothing.
        b = [ids or [other.blank] for ids in other.encode([t[1:] for t in texts])]
        self.whole = np.ones(len(texts), dtype=bool)
        if b"".join(map(other.token_bytes.__getitem__, chain.from_iterable(b))) != b"".join(found.to_pylist()):
            for i, word in enumerate(found.to_pylist()):
                if b"".join(map(other.token_bytes.__getitem__, b[i])) != word:
                    self.whole[i], a[i], b[i] = False, [], []
        self.n_a, self.n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        flat_a, flat_b = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        ids_a, ids_b = np.array(flat_a, np.int64), np.array(flat_b, np.int64)
        groups = coalesce(np.cumsum(one.token_sizes[ids_a]), np.cumsum(other.token_sizes[ids_b]))
        tokens = np.concatenate(([0], np.cumsum(self.n_a)))
        first = np.searchsorted(groups.first_a, tokens)
        self.n_groups = np.diff(first)
        self.n_links = np.diff(np.searchsorted(groups.link_a, tokens))
        self.link_a, self.link_b = ids_a[groups.link_a], ids_b[groups.link_b]
        self.told = np.array(_told(flat_a, flat_b, groups, first), dtype=object)


def _told(ids_a: list[int], ids_b: list[int], groups: Groups, first: np.ndarray) -> list[str]:
    """The groups of each word in writing: ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    last_a[groups.first_a[1:] - 1] = last_b[groups.first_b[1:] - 1] = True
    names_a = [f"{i}|" if last else f"{i}," for i, last in zip(ids_a, last_a.tolist(), strict=True)]
    names_b = [f"{i};" if last else f"{i}," for i, last in zip(ids_b, last_b.tolist(), strict=True)]
    # All names in order: those of a group's A tokens, then those of its B tokens.
    group_a = np.cumsum(last_a) - last_a
    group_b = np.cumsum(last_b) - last_b
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    names = np.array([*names_a, *names_b], dtype=object)[order].tolist()
    bounds = (groups.first_a + groups.first_b)[first].tolist() if len(names) else [0] * len(first)
    return ["".join(names[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts`` and have ``counts`` items."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _align(texts: TextBatch, tokenizers: str | None) -> list[pa.Array]:
    """Token, group and link columns of ``texts``, which are empty or begin with a blank."""
    coded = words(texts).dictionary_encode()
    known = Words(coded.dictionary, tokenizers)
    code = coded.indices.to_numpy().astype(np.int64)
    sizes = pc.binary_length(coded.dictionary).to_numpy(False)[code] if len(code) else code
    bounds = np.searchsorted(np.cumsum(sizes), texts.offsets, side="right")
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = np.bincount(text[~known.whole[code]], minlength=len(texts)) == 0
    kept = whole[text]
    told = known.told[code].tolist()
    digests = [sha256("".join(told[i:j])[:-1].encode()).hexdigest() if ok and i < j else "" for ok, i, j in zip(
        whole.tolist(), bounds.tolist(), bounds[1:].tolist(), strict=False)]
    totals = [np.bincount(text[kept], of[code[kept]], len(texts)).astype(np.int32)
              for of in (known.n_a, known.n_b, known.n_groups)]
    # Repeated words of a text first, then the links they share.
    uses, times = np.unique(text[kept] * len(known.told) + code[kept], return_counts=True)
    text, code = np.divmod(uses, max(len(known.told), 1))
    n = known.n_links[code]
    at = _places((np.cumsum(known.n_links) - known.n_links)[code], n)
    text, times = np.repeat(text, n), np.repeat(times, n)
    a, b = known.link_a[at], known.link_b[at]
    link = (a << 31) | b
    order = np.lexsort((link, text))
    text, link, times = text[order], link[order], times[order]
    new = np.flatnonzero(np.concatenate(([True] * bool(len(link)), (link[1:] != link[:-1]) | (text[1:] != text[:-1]))))
    summed = np.add.reduceat(times, new) if len(new) else new
    edges = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32)))
             for x in (link[new] >> 31, link[new] & ((1 << 31) - 1), summed)]
    return [*map(pa.array, totals), pa.array(digests, pa.string()), *lists]


def token_links(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` (``doc_id``, ``text``).

    ``a``, ``b`` and ``times`` list the ids that are linked, and how often.  A text
    that is null or empty, or that the tokens of either side don't spell out again,
    has no tokens.
    """
    names = [field.split()[0] for field in _FOUND.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, part in TextBatch.from_arrow(rows.column("text")).chunks(AT_ONCE):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").slice(first, end - first), *_align(part, tokenizers)], names)

    blank_first = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), blank_first).mapInArrow(run, _FOUND)


def link_counts(found: DataFrame) -> DataFrame:
    """(a, b, n_docs, best): how many rows of ``found`` link two ids; ``best`` if no other ``b`` has more."""
    counts = stored(found.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b")
                    .agg(F.count(F.lit(1)).alias("n_docs")))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _frequent_from(counts: DataFrame) -> int:
    """From how many documents on a link is among the ``FREQUENT`` most frequent ones."""
    step = F.floor(4 * F.log2("n_docs"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min("n_docs").alias("least"))
    least, total = (1 << 62), 0
    for row in sorted(sizes.collect(), key=lambda r: -r["step"]):
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["least"]
    return least


def aligned(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row of ``docs``.

    ``count_sum`` adds up, over all links of a document, how many documents link the
    same ids; ``n_best`` counts the links whose A token has no more frequent partner.
    Each row is a document of its own, also if its ``doc_id`` is null or repeated.
    """
    found = stored(token_links(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()))
    counts = stored(link_counts(found))
    least = _frequent_from(counts)
    links = found.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    common = F.broadcast(counts.where(F.col("n_docs") >= least))
    near = links.join(common, ["a", "b"], "left")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")]
    rare = near.where("n_docs is null").select("row", "a", "b", "times").join(
        counts.where(F.col("n_docs") < least), ["a", "b"])
    totals = (near.where("n_docs is not null").groupBy("row").agg(*sums)
              .unionByName(rare.groupBy("row").agg(*sums))
              .groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")]))
    whole = [F.col(c).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups")]
    some = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.join(totals, "row", "left").select("doc_id", *whole, *some, "groups_sha256")


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return aligned(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
