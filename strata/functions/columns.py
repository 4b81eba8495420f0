"""Scalar column helpers.

Every helper returns a built-in Spark ``Column`` expression, so it compiles
into whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text(c: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in the session zone (UTC).

    NULL stays NULL.
    """
    return F.from_unixtime(_col(c), "yyyy-MM-dd HH:mm:ss")


def epoch_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant, independent of the zone)."""
    return F.timestamp_seconds(_col(c))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` places, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 gives
    1.01 and 2.675 gives 2.68, unlike binary rounding.
    """
    return F.round(_col(c), digits)


def md5_key(*parts: Column | str, sep: str = "_") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``, NULL parts as ''."""
    text = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(sep, *text))


def size_or_zero(c: Column | str) -> Column:
    """Number of entries of an array, 0 for NULL."""
    return F.coalesce(F.size(_col(c)), F.lit(0)).cast("bigint")


def true_flag(c: Column | str) -> Column:
    """True only when the flag is true; NULL counts as not true."""
    return F.coalesce(_col(c), F.lit(False))
