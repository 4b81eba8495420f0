"""Name matching: groups of current records whose normalized names collide.

Normalization (Unicode NFKC, simple lower-case mapping, trimmed, inner runs of
spaces and tabs collapsed) has no Spark built-in, so it runs as an
Arrow-batched pandas UDF; grouping and collecting stay in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from strata.tables import Catalog

_INNER_BLANKS = re.compile(r"[ \t]+")
# Letters that lower() maps otherwise than one by one: a dotted capital I to two
# characters, a capital sigma by its place in the word.
_SIMPLE_LOWER = str.maketrans({"\u0130": "i", "\u03a3": "\u03c3"})


def normalize_name_text(name: str | None) -> str | None:
    """NFKC, simple lower-case mapping, trimmed, inner blanks collapsed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    text = text.translate(_SIMPLE_LOWER).lower()
    return _INNER_BLANKS.sub(" ", text.strip(" \t\r\n\f\v"))


@pandas_udf(StringType())
def _normalize_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(col: Column | str) -> Column:
    """Column expression of the normalized name."""
    return _normalize_udf(F.col(col) if isinstance(col, str) else col)


def name_groups(records: DataFrame, id_alias: str) -> DataFrame:
    """Normalized names shared by two or more distinct ids, with sorted ids."""
    norm = (records.where(F.col("name").isNotNull())
            .select("id", normalized_name("name").alias("normalized_name")))
    return (norm.groupBy("normalized_name")
            .agg(F.sort_array(F.collect_list("id")).alias(id_alias),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def game_name_collisions_report(games: DataFrame) -> DataFrame:
    return name_groups(games, "game_ids").select("normalized_name", "game_ids",
                                                  F.col("n").alias("games"))


def company_name_dedup_report(companies: DataFrame) -> DataFrame:
    groups = name_groups(companies, "company_ids")
    return groups.select("normalized_name", "company_ids",
                         F.col("company_ids")[0].alias("survivor_id"),
                         F.col("n").alias("companies"))


def game_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Current games whose names match after normalization."""
    return game_name_collisions_report(Catalog(spark, root).current("games"))


def company_name_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Current companies whose names match after normalization, with a survivor id."""
    return company_name_dedup_report(Catalog(spark, root).current("companies"))
