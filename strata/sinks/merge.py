"""Keyed tables that keep the newest row per key, without rewriting what is there.

Each delivery has its own folder below the table (``_delivery=<name>``), written
once.  Readers take, per key, the row with the greatest sequence; of rows with
equal ones that of the earlier delivery counts, by name.  So a merge leaves every
existing file as it is, whatever it delivers:

- a delivery that is written again replaces only its own folder, so a run that
  stopped halfway is repaired by running it again;
- delivering rows again under another name changes nothing;
- the order and the split of deliveries don't matter.

``compact`` writes the current rows to a new table once many deliveries slow
reading down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.current import keep_latest
from strata.sinks.tables import live_deliveries

DELIVERY = "_delivery"


def delivery_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{DELIVERY}=d{name}"


def write_delivery(df: DataFrame, path: str, name: str) -> None:
    """Write ``df`` as the delivery ``name`` of the table, in place of an earlier try."""
    df.write.mode("overwrite").parquet(delivery_path(path, name))


def merge_latest(delivered: DataFrame, path: str, keys: Sequence[str],
                 sequence: Sequence[str] | str, name: str) -> None:
    """Merge a delivery into the keyed table at ``path``, which may not exist yet."""
    write_delivery(keep_latest(delivered, keys, sequence), path, name)


def withdraw_delivery(spark: SparkSession, path: str, name: str) -> None:
    """Take a delivery's rows out of the table as if it had never arrived.

    Not possible once its files were merged with those of others.
    """
    folder = delivery_path(path, name)
    if folder.rsplit("/", 1)[-1] not in live_deliveries(spark, path):
        raise ValueError(f"delivery {name} of {path} is not there on its own")
    empty = spark.createDataFrame([], spark.read.parquet(folder).schema)
    empty.write.mode("overwrite").parquet(folder)


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str],
                     sequence: Sequence[str] | str) -> DataFrame:
    """The current row of each key, with the columns of all deliveries."""
    rows = spark.read.option("mergeSchema", True).parquet(path)
    return keep_latest(rows, keys, sequence, [F.col(DELIVERY).asc()]).drop(DELIVERY)


def compact(spark: SparkSession, path: str, new_path: str, keys: Sequence[str],
            sequence: Sequence[str] | str) -> None:
    """Write the current rows as the first delivery of a new table at ``new_path``."""
    write_delivery(read_keyed_table(spark, path, keys, sequence), new_path, "0-compacted")
