"""The words of texts, alike for whatever is indexed and for requests."""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from strata.plans.analytics.names import normalize_name_text
from strata.tables import Catalog

_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_ASCII_WORD = re.compile(r"[0-9a-z]+")


def text_words(text: str | None) -> list[str]:
    """Runs of letters, marks and numbers in Unicode NFKC form and lower case; none for None."""
    if text is None:
        return []
    if text.isascii():
        return _ASCII_WORD.findall(text.lower())
    return _WORD.findall(normalize_name_text(text))


@pandas_udf(ArrayType(StringType()))
def _words_udf(texts: pd.Series) -> pd.Series:
    return texts.map(text_words)


def words(col: Column | str) -> Column:
    """The words of a text, in their order and with repeats."""
    return _words_udf(F.col(col) if isinstance(col, str) else col)


def search_terms_report(games: DataFrame) -> DataFrame:
    """Each game's distinct name words with how often they occur and how rare they are."""
    named = games.select(F.col("id").alias("game_id"), words("name").alias("words")).where(F.size("words") > 0)
    terms = (named.select("game_id", F.explode("words").alias("term"))
             .groupBy("game_id", "term").agg(F.count(F.lit(1)).alias("term_count")))
    holders = terms.groupBy("term").agg(F.count(F.lit(1)).alias("game_count"))
    all_games = named.agg(F.count(F.lit(1))).scalar()
    return (terms.join(holders, "term")
            .select("game_id", "term", "term_count", "game_count",
                    F.log(all_games / F.col("game_count")).alias("idf")))


def game_catalog_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Name words of the current games with their inverse document frequency."""
    return search_terms_report(Catalog(spark, root).games)
