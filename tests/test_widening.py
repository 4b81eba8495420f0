"""Columns that later deliveries bring in another type."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T
from strata.sinks.widening import wider


def test_types_only_widen():
    whole, fraction, text = T.LongType(), T.DoubleType(), T.StringType()
    assert wider(T.IntegerType(), whole) == whole
    assert wider(fraction, whole) == wider(whole, fraction) == fraction
    assert wider(text, fraction) == wider(T.BooleanType(), whole) == text
    assert wider(T.ArrayType(whole), T.ArrayType(fraction)) == T.ArrayType(fraction)
