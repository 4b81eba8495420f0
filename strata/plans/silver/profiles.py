"""What silver adds to a table's columns, from the roles declared in ``tables``.

Added columns are SQL expressions in groups with a numeric prefix
(``"10-run"``, ``"20-columns"``), as settings documents list them.  Groups run in
prefix order and keep every existing column, so a later group may use a column
that an earlier one made.  Catalyst folds them into one projection.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from strata.tables import table_spec

RUN_STAMP = "current_timestamp() AS _silver_created_at"


def added_columns(entity: str) -> dict[str, list[str]]:
    """The expression groups of one entity's bronze-to-silver step."""
    spec = table_spec(entity)
    by_role = [
        *(f"from_unixtime({column}) AS {text}" for column, text in spec.times.items()),
        *(f"round({column}, {digits}) AS {name}" for column, (name, digits) in spec.rounded.items()),
        *(f"{column} / 3600 AS {column}_hours" for column in spec.durations),
    ]
    return {"10-run": [RUN_STAMP], "20-columns": by_role}


def _order(group: str) -> tuple[int, str]:
    number = re.match(r"\d+", group)
    if not number:
        raise ValueError(f"transformation group {group!r} has no numeric prefix")
    return int(number[0]), group


def apply_transformations(df: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """Apply expression groups in numeric-prefix order, keeping all columns."""
    for group in sorted(groups, key=_order):
        df = df.selectExpr("*", *groups[group])
    return df
