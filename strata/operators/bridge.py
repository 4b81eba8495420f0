"""Many-to-many bridges stored as id arrays.

Catalog records list related ids in arrays (a game's genres, a franchise's
titles).  These helpers turn such arrays into rows and resolve them against
a named dimension, keeping the plan narrow: the explode runs on the fact's own
partitions, and the dimension join is left to the planner, which broadcasts
the small fixed dimensions (their size is known from the scan) and falls back
to a shuffle join when a dimension is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_ids(df: DataFrame, array_col: str, as_name: str,
                carry: Sequence[str | Column] = ()) -> DataFrame:
    """One row per entry of ``array_col`` (NULL and empty arrays give none).

    A repeated entry gives repeated rows; ``carry`` columns are kept.
    """
    return df.select(*carry, F.explode(F.col(array_col)).alias(as_name))


def explode_distinct_ids(df: DataFrame, array_col: str, as_name: str,
                         carry: Sequence[str | Column] = ()) -> DataFrame:
    """Like ``explode_ids`` but each distinct entry of a row once."""
    return df.select(*carry, F.explode(F.array_distinct(F.col(array_col))).alias(as_name))


def non_empty_or_null(arr: Column) -> Column:
    """An array, or NULL when it has no entries."""
    return F.when(F.size(arr) > 0, arr)


def empty_if_null(arr: Column, element_type: str = "string") -> Column:
    """An array, or a typed empty array when it is NULL."""
    return F.coalesce(arr, F.array().cast(f"array<{element_type}>"))
