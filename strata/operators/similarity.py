"""Near-duplicate text: word shingles, MinHash signatures, LSH banding.

Everything runs as built-in Spark expressions (array functions, xxhash64
and aggregates), so signatures are computed in the JVM without Python UDFs.

Pipeline for a similarity join at Jaccard threshold ``t``:

1. shingle sets: consecutive ``k``-word sequences of the lower-cased text, stored
   once as 64-bit hashes;
2. identical sets are grouped first (their pairs are exact answers);
3. for each distinct set, ``bands * rows`` MinHash values; the set goes to
   one bucket per band keyed by that band's values;
4. sets sharing a bucket are candidates; every candidate is verified with
   the exact Jaccard of the shingle sets, so no false pair is returned.

With 20 bands of 5 rows a pair at Jaccard 0.8 shares a bucket with
probability 1 - (1 - 0.8^5)^20 > 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sinks.tables import published, work_path

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5


def words(text: Column) -> Column:
    """Lower-cased words of a text split on white space (no empty words)."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: F.length(w) > 0)


def shingles(word_list: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct k-word shingles of a word array; NULL with fewer than ``k`` words.

    Shingle ``i`` joins words ``i .. i+k-1``: the ``k`` shifted slices of
    the word array are zipped together, so every lambda sees only its own
    elements and the work stays linear in the text length even when the
    optimizer copies the word expression into a filter.
    """
    n = F.size(word_list) - k + 1
    grams = F.slice(word_list, 1, n)
    for j in range(1, k):
        grams = F.zip_with(grams, F.slice(word_list, j + 1, n),
                           lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(n >= 1, F.array_distinct(grams))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(docs: DataFrame, threshold: float, bands: int = BANDS,
                  rows: int = ROWS_PER_BAND) -> DataFrame:
    """(id_a, id_b, jaccard) for id_a < id_b with shingle-set Jaccard >= threshold.

    ``docs`` has ``id`` and ``shingles`` (NULL or empty rows are skipped).
    MinHash values are computed on exploded (set, shingle) rows as plain
    ``min(xxhash64(seed, shingle))`` aggregates, which compile into
    whole-stage code, with partial aggregation per set.
    """
    # The sets are made once and stored as sorted 64-bit hashes of their shingles:
    # every later step reads these instead of taking the texts apart again.
    hashed = F.sort_array(F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s))))
    sets = published(docs.select("id", hashed.alias("set")), work_path(docs.sparkSession, "shingles"))
    # Identical sets collapse to one representative, keyed by two
    # independent 64-bit hashes of the sorted set; members of a group pair
    # with each other at Jaccard 1.
    keyed = (sets.where(F.size("set") > 0)
             .select("id", "set", F.xxhash64("set").alias("k1"), F.xxhash64(F.lit(-1), "set").alias("k2")))
    reps = keyed.groupBy("k1", "k2").agg(F.min("id").alias("rep"), F.first("set").alias("set"))
    members = (keyed.select("id", "k1", "k2").join(reps.select("k1", "k2", "rep"), ["k1", "k2"])
               .select("id", "rep"))

    tokens = reps.select("rep", F.explode("set").alias("sh"))
    n = bands * rows
    sig = tokens.groupBy("rep").agg(*[F.min(F.xxhash64(F.lit(i), "sh")).alias(f"h{i}")
                                      for i in range(n)])
    band_keys = F.array(*[F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)])
                          for b in range(bands)])
    banded = sig.select("rep", F.posexplode(band_keys).alias("band", "bucket"))
    left = banded.select("band", "bucket", F.col("rep").alias("a"))
    right = banded.select("band", "bucket", F.col("rep").alias("b"))
    candidates = (left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b"))
                  .select("a", "b").dropDuplicates())
    sets_a = reps.select(F.col("rep").alias("a"), F.col("set").alias("set_a"))
    sets_b = reps.select(F.col("rep").alias("b"), F.col("set").alias("set_b"))
    verified = (candidates.join(sets_a, "a").join(sets_b, "b")
                .select("a", "b", jaccard(F.col("set_a"), F.col("set_b")).alias("jaccard"))
                .where(F.col("jaccard") >= threshold))
    # Pairs of representatives expand to their members; members of one
    # representative pair with each other at Jaccard 1.
    ma = members.select(F.col("rep").alias("a"), F.col("id").alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col("id").alias("y"))
    across = (verified.join(ma, "a").join(mb, "b")
              .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                      "jaccard"))
    within = (ma.join(ma.select(F.col("a"), F.col("x").alias("y")), "a")
              .where(F.col("x") < F.col("y"))
              .select(F.col("x").alias("id_a"), F.col("y").alias("id_b"),
                      F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)
