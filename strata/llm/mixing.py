"""Mix sources to target weights by hash thresholds.

Every document draws a fixed number from its content.  A source takes the
documents that drew less than its threshold, so a larger budget always takes a
superset.  Thresholds come from histograms: words are summed by source and
leading bits of the draw, and only the bucket in which a budget runs out is
split further.  Nothing is sorted, and the corpus is never gathered by source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2
_DRAW_BITS = 60
_STEP_BITS = 10


def _source_key() -> Column:
    """A join key that also holds a missing source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``draw`` (a fixed pseudo-random number of 60 bits)."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _DRAW_BITS)
    return docs.withColumns({"size": words.cast("long"), "draw": draw})


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sources`` with ``weight``: those given, repeating, by code point of ``source``, null last.

    Places are counted within sorted partitions and shifted by the number of
    rows before each, so that even a great many sources need no single task.
    """
    by_name = F.col("source").asc_nulls_last()
    placed = stored(sources.repartitionByRange(by_name).sortWithinPartitions(by_name)
                    .withColumn("_at", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_at", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("_part").count()
             .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    place = (F.col("_before") + F.col("_at") - F.shiftleft(F.col("_part"), 33)) % len(weights)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (placed.join(parts, "_part")
            .withColumn("weight", F.element_at(cycle, place.cast("int") + 1))
            .drop("_at", "_part", "_before"))


def targets(sources: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sources`` with ``target``: ``share`` of all words dealt by weight, none above ``most`` times its size.

    What a full source can't take is dealt to the others by weight, again and
    again until none is above; every round reads only two sums.
    """
    full = F.lit(float(most)) * F.col("source_size")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, n_full = 0.0, -1
    while True:
        is_full = full <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(is_full).alias("n"),
                          F.sum(F.when(is_full, full)).alias("taken"),
                          F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if row["n"] == n_full or not row["weight"]:
            return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))
        n_full = row["n"]
        level = (budget - (row["taken"] or 0.0)) / row["weight"]


def _narrowed(drawn: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """Move each open source's threshold to the bucket in which its budget runs out.

    Buckets are the values of ``draw`` without its last ``shift`` bits.
    """
    region = 1 << min(_DRAW_BITS, shift + _STEP_BITS)
    inside = (F.col("draw") >= F.col("below")) & (F.col("draw") < F.col("below") + region)
    sums = (drawn.join(state.where("open").select("_source", "below", "rest"), "_source")
            .where(inside).groupBy("_source", "rest", F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")))
    upto = (Window.partitionBy("_source").orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = (sums.withColumn("total", F.sum("words").over(upto)).where("total > rest")
            .groupBy("_source").agg(F.min(F.struct("bucket", "total", "words", "n")).alias("at")))
    rest = F.col("rest") - (F.col("at.total") - F.col("at.words"))
    last = (F.col("at.n") == 1) | F.lit(shift == 0)
    takes_last = last & (2 * rest >= F.col("at.words"))
    below = F.shiftleft(F.col("at.bucket") + takes_last.cast("long"), shift)
    found = F.col("at").isNotNull()
    return state.join(over, "_source", "left").select(
        "_source", "source_size", "target", "copies",
        F.when(found, below).when(F.col("open"), F.col("below") + region)
        .otherwise(F.col("below")).alias("below"),
        F.when(found, rest).otherwise(F.col("rest")).alias("rest"),
        (F.col("open") & found & ~last).alias("open"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: int = MOST) -> DataFrame:
    """``docs`` (as ``measured``) with ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included: 0 to ``most`` times its size.  Each source's total differs from its
    target by half a document at most.  The same rows give the same mix on every
    run.  Repeated rows draw the same number and are taken together.  A missing
    source is a source of its own; a document without words takes nothing.
    """
    docs = docs.drop("source_size", "target", "taken").withColumn("_source", _source_key())
    drawn = stored(docs.select("_source", "source", "size", "draw"))
    sources = drawn.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    wanted = targets(stored(cycled_weights(sources, weights)), share, most)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = stored(wanted.withColumn("copies", copies)
                   .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
                   .select("_source", "source_size", "target", "copies",
                           F.lit(0).cast("long").alias("below"), "rest",
                           (F.col("rest") > 0).alias("open")))
    for shift in range(_DRAW_BITS - _STEP_BITS, -1, -_STEP_BITS):
        if state.where("open").isEmpty():
            break
        state = stored(_narrowed(drawn, state, shift))
    chosen = state.select("_source", "source_size", "target", "copies", "below")
    taken = F.col("size") * (F.col("copies") + (F.col("draw") < F.col("below")).cast("long"))
    return docs.join(chosen, "_source").withColumn("taken", taken).drop("_source", "copies", "below")


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of 150% of the corpus takes, by source weight."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    narrow = stored(measured(docs).drop("text"))
    return mix(narrow).select("doc_id", "size", "source_size", "target", "taken")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mixture takes, with ``taken``, ``size`` and their source's figures."""
    return mix(measured(docs)).where("taken > 0").drop("draw")
