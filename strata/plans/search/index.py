"""A stored search index and exact ranked retrieval from it.

The index is one row per word and document that holds it, with the BM25 weight that
the word adds to the document's score, and one row per word with its greatest and
its tenth greatest weight.  Rows are partitioned by a hash of the word, so a search
opens only the partitions of the words asked for.

A search deals the documents into blocks, and each block gives its ten best documents
for a request, so the scores of all others stay where they are computed.  Not every
block need be scored.  Ten documents reach at least the tenth greatest weight of any
word asked for, so the greatest of these is a score that the answers reach too.  A
block is passed over if its documents can't get there with the greatest weights that
the words have in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.search.words import words
from strata.sinks.tables import work_path
from strata.tables import Catalog

#: How fast repeats of a word stop counting, and how much long texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75
ANSWERS = 10
PARTITIONS = 32
#: Scores are rounded to six decimals, so a document may rise by this much.
ROUNDING = 1e-6
#: About so many rows of the index, and so many requests, are searched at a time.
BLOCK_ROWS, BLOCK_REQUESTS = 1_000_000, 20_000


def _partition(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTITIONS)).cast("int")


def _stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The index's table ``name``, also if it has no rows and so no files."""
    ids = spark.read.parquet(f"{path}/counts").schema["id"].dataType.simpleString()
    columns = {"postings": f"word string, id {ids}, weight double, part int",
               "words": "word string, greatest double, tenth double, part int"}
    return spark.read.schema(columns[name]).parquet(f"{path}/{name}")


def build_index(texts: DataFrame, path: str) -> None:
    """Index ``texts`` (``id`` and ``words``, an array) below ``path``."""
    held = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = (held.groupBy("id", "word").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length")))
    counts.write.parquet(f"{path}/counts")
    counts = texts.sparkSession.read.parquet(f"{path}/counts")
    documents, all_words = counts.groupBy("id").agg(F.sum("times").alias("n")).agg(F.count("id"), F.sum("n")).first()
    mean_length = (all_words or 1) / max(documents, 1)
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.lit(documents) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    size = F.lit(1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(mean_length)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)
    (counts.join(holders, "word")
     .select("word", "id", weight.alias("weight"), _partition("word").alias("part"))
     .repartitionByRange("part", "word", "id").sortWithinPartitions("part", "word", "id")
     .write.partitionBy("part").parquet(f"{path}/postings"))
    best = Window.partitionBy("word").orderBy(F.desc("weight"))
    (_stored(texts.sparkSession, path, "postings")
     .withColumn("place", F.row_number().over(best)).where(F.col("place") <= ANSWERS)
     .groupBy("part", "word")
     .agg(F.max("weight").alias("greatest"),
          F.max(F.when(F.col("place") == ANSWERS, F.col("weight"))).alias("tenth"))
     .repartition("part").write.partitionBy("part").parquet(f"{path}/words"))


def _best_of_block(requests: pa.Table, postings: pa.Table) -> pa.Table:
    """The ten best documents of a block for each request (``asked``, ``goal``) that may reach its goal there."""
    ids, document = np.unique(postings["id"].to_numpy(), return_inverse=True)
    held = postings["word"].combine_chunks().dictionary_encode()
    number = held.indices.to_numpy()
    order = np.argsort(number, kind="stable")
    ends = np.cumsum(np.bincount(number, minlength=len(held.dictionary)))[:-1]
    lists = dict(zip(held.dictionary.to_pylist(), zip(np.split(document[order], ends),
                                                      np.split(postings["weight"].to_numpy()[order], ends))))
    greatest = {word: weights.max() for word, (_, weights) in lists.items()}
    rows, found, scores = [], [], []
    for row, (asked, goal) in enumerate(zip(requests["asked"].to_pylist(), requests["goal"].to_pylist())):
        asked = [word for word in asked if word in lists]
        if not asked or sum(greatest[word] for word in asked) < goal:
            continue
        total = np.zeros(len(ids))
        for word in asked:
            documents, weights = lists[word]
            total[documents] += weights
        best = np.flatnonzero(total >= max(goal, np.nextafter(0, 1)))
        if len(best) > ANSWERS:  # all that may be among them once scores are rounded
            best = best[total[best] >= np.partition(total[best], -ANSWERS)[-ANSWERS] - ROUNDING]
        rounded = total[best].round(6)
        first = np.argsort(-rounded, kind="stable")[:ANSWERS]
        rows.append(np.full(len(first), row))
        found.append(best[first])
        scores.append(rounded[first])
    rows, found = (np.concatenate([np.empty(0, int), *x]).astype(int) for x in (rows, found))
    return pa.table({"asked": requests["asked"].take(pa.array(rows)),
                     "id": pa.array(ids[found], postings["id"].type),
                     "score": np.concatenate([np.empty(0), *scores])})


def search(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """The ten best documents for each request (``request_id`` and ``words``, an array).

    Requests for the same words are answered once.  Equal scores go by the smaller id.
    """
    asked = requests.select("request_id", F.sort_array(F.array_distinct("words")).alias("asked"))
    words_asked = asked.select("asked").distinct().select("asked", F.explode("asked").alias("word"))
    goals = (words_asked.withColumn("part", _partition("word")).join(_stored(spark, path, "words"), ["part", "word"])
             .groupBy("asked").agg((F.coalesce(F.max("tenth"), F.lit(0.0)) - ROUNDING).alias("goal")))
    postings = _stored(spark, path, "postings")
    blocks, shares = -(-postings.count() // BLOCK_ROWS) or 1, -(-goals.count() // BLOCK_REQUESTS) or 1
    dealt = (goals.withColumn("share", F.pmod(F.xxhash64("asked"), F.lit(shares)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))
    known = words_asked.select(_partition("word").alias("part"), "word").distinct()
    held = (postings.where(F.col("id").isNotNull()).join(known, ["part", "word"], "left_semi")
            .select("word", "id", "weight", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                    F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<bigint>")).alias("share")))
    ids = held.schema["id"].dataType.simpleString()
    scored = (dealt.groupBy("block", "share").cogroup(held.groupBy("block", "share"))
              .applyInArrow(_best_of_block, f"asked array<string>, id {ids}, score double"))
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    best = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= ANSWERS)
    return asked.join(best, "asked").select("request_id", F.col("position").cast("bigint"), "id", "score")


def game_search_top10(spark: SparkSession, root: str) -> DataFrame:
    """Index names and summaries of the current games, and search it for every franchise's name."""
    catalog, path = Catalog(spark, root), work_path(spark, "search")
    build_index(catalog.games.select("id", F.concat(words("name"), words("summary")).alias("words")), path)
    requests = catalog.current("franchises").select(F.col("id").alias("request_id"), words("name").alias("words"))
    return search(spark, path, requests).withColumnRenamed("id", "game_id")
