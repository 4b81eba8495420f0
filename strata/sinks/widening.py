"""Column types that only widen.

Deliveries of a table without declared columns may bring a column in another type:
a rating of 80 reads as a whole number, one of 80.5 doesn't.  Each delivery is
stored in its own types.  A column of the table has the narrowest type that takes
in those of all deliveries: whole numbers widen to fractions, anything else to text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = (*_WHOLE, T.FloatType, T.DoubleType, T.DecimalType)


def wider(one: T.DataType, other: T.DataType) -> T.DataType:
    """The narrowest type that values of both types can be cast to."""
    if one == other or isinstance(other, T.NullType):
        return one
    if isinstance(one, T.NullType):
        return other
    if isinstance(one, _WHOLE) and isinstance(other, _WHOLE):
        return T.LongType()
    if isinstance(one, _NUMBERS) and isinstance(other, _NUMBERS):
        return T.DoubleType()
    if isinstance(one, T.ArrayType) and isinstance(other, T.ArrayType):
        return T.ArrayType(wider(one.elementType, other.elementType))
    return T.StringType()


def widest(schemas: Iterable[T.StructType]) -> T.StructType:
    """The columns of all ``schemas``, in the order they came, each in its widest type."""
    found: dict[str, T.DataType] = {}
    for schema in schemas:
        for field in schema.fields:
            found[field.name] = wider(found.get(field.name, T.NullType()), field.dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in found.items()])


def cast_sql(name: str, own: T.StructType, to: T.DataType) -> str:
    """SQL that gives the column ``name`` of a delivery with the ``own`` types in type ``to``."""
    quoted = f"`{name}`"
    if name not in own.names:
        return f"CAST(NULL AS {to.simpleString()}) AS {quoted}"
    kind = own[name].dataType
    if isinstance(to, T.StringType) and isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        return f"to_json({quoted}) AS {quoted}"
    return f"CAST({quoted} AS {to.simpleString()}) AS {quoted}"


def union_sql(sources: Iterable[tuple[str, T.StructType]]) -> str:
    """One query over Parquet folders of different types, given as (path or glob, schema)."""
    sources = list(sources)
    table = widest(schema for _, schema in sources)
    return " UNION ALL ".join(
        f"SELECT {', '.join(cast_sql(f.name, own, f.dataType) for f in table.fields)} FROM parquet.`{path}`"
        for path, own in sources)


def by_schema(folders: Iterable[tuple[str, T.StructType]]) -> list[tuple[list[str], T.StructType]]:
    """Folders with equal schemas together, so that a table is one scan for each set of types."""
    def add(groups: dict[str, tuple[list[str], T.StructType]], item: tuple[str, T.StructType]) -> dict:
        groups.setdefault(item[1].json(), ([], item[1]))[0].append(item[0])
        return groups

    return list(reduce(add, folders, {}).values())
