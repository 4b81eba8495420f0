"""A fixed-size set of bits that tells which values can't be in a column.

Tasks use it to leave out rows before a join, whatever the size of the other
side: the more values it holds, the more rows pass, but none is wrongly dropped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two megabytes.
BITS = 24


class Sieve(NamedTuple):
    """A bit for each value of the lower bits of 64-bit numbers."""

    words: np.ndarray

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        low = values.view(np.uint64) & np.uint64((1 << BITS) - 1)
        return (self.words[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1


def sieve_of(rows: DataFrame, column: str) -> Sieve:
    """A sieve for the values of ``column``, a bigint; the bits are joined on the executors."""
    low = F.col(column).bitwiseAND((1 << BITS) - 1)
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    bits = (rows.where(F.col(column).isNotNull())
            .select(F.shiftright(low, 6).alias("word"), bit.alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return Sieve(words)
