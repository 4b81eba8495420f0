"""Current-row views: one row per key, the newest by a sequence column.

Landing tables are append-only and carry re-sent rows: exact copies and newer
versions of the same key, in any order.  Everything downstream of bronze reads
the *current* row per key.  Rows equal in key and sequence are copies, so
``row_number`` over (key, sequence desc) picks a well-defined row.

Plan shape: Spark plans ``row_number() ... = 1`` as a WindowGroupLimit, which
keeps only the top row per key inside each map partition before the shuffle,
so a key re-sent millions of times reaches its reducer as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__strata_rn"


def keep_latest(df: DataFrame, keys: Sequence[str], sequence: Sequence[str] | str | None,
                tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``sequence``.

    ``tiebreak`` orders rows that share key and sequence (descending for
    columns given by name); without it such rows must be copies of each other.
    With no ``sequence`` the distinct rows are returned.
    """
    if sequence is None:
        return df.dropDuplicates()
    seq = [sequence] if isinstance(sequence, str) else list(sequence)
    order = [F.col(c).desc_nulls_last() for c in seq]
    order += [F.col(t).desc_nulls_last() if isinstance(t, str) else t for t in tiebreak]
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RN, F.row_number().over(window))
              .where(F.col(_RN) == 1)
              .drop(_RN))
