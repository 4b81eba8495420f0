"""Prepare a text corpus for training: clean it, and mix its sources.

Each stage takes the documents that the one before it left (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and the folder of the tables.  Stages are
written and read back in between, so that lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.contamination import drop_leaks
from strata.llm.mixing import mixed
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.quality import keep_good
from strata.llm.secrets import redact_secrets
from strata.llm.stored import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are full of symbols."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return redact_secrets(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight; ``taken`` tells how many words the mixture takes of each."""
    return mixed(docs)


STAGES = [("quality rules", good_quality), ("near duplicates", one_of_each),
          ("benchmark questions", without_benchmark), ("secrets", without_secrets),
          ("source mixture", source_mixture)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
