"""Micro-batch upserts into a keyed table (``foreachBatch`` sinks).

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same rows.  Each batch is a delivery of its own, named by the stream
and the batch id, so a replay replaces what the first attempt left and no other
file is touched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.sinks.merge import merge_latest, read_keyed_table, write_delivery


def _batch_name(checkpoint: str, batch_id: int) -> str:
    """Names of one stream sort by batch; another stream into the same table has its own."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:8]}-{batch_id:012d}"


def append_sink(source: DataFrame, path: str, checkpoint: str, stamp: str) -> DataStreamWriter:
    """A stream writer that appends each micro-batch to ``path`` exactly once, stamped."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_delivery(batch.withColumn(stamp, F.current_timestamp()), path,
                       _batch_name(checkpoint, batch_id))

    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)


DELETED = "_deleted"


def changes_sink(changes: DataFrame, path: str, keys: Sequence[str], sequence: Sequence[str],
                 is_delete: Column, checkpoint: str) -> DataStreamWriter:
    """Apply a stream of inserts, updates and deletes to the table at ``path``.

    Every change carries the whole row.  A delete stays in the table as a mark, so
    that older changes which arrive after it don't bring the row back.
    """
    return upsert_sink(changes.withColumn(DELETED, is_delete), path, keys, sequence, checkpoint)


def read_changed_table(spark: SparkSession, path: str, keys: Sequence[str],
                       sequence: Sequence[str]) -> DataFrame:
    """The rows of a ``changes_sink`` table whose newest change is not a delete."""
    return read_keyed_table(spark, path, keys, sequence).where(~F.col(DELETED)).drop(DELETED)


def upsert_sink(source: DataFrame, path: str, keys: Sequence[str], sequence: Sequence[str],
                checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                output_mode: str = "append", batch_column: str | None = None) -> DataStreamWriter:
    """A stream writer whose micro-batches are merged into the keyed table at ``path``.

    ``prepare`` shapes each micro-batch (as a batch DataFrame) before the merge.
    With ``batch_column`` each row also carries its micro-batch id under that
    name (use it as the sequence when a later batch's row must replace an
    earlier one, as for running aggregates in update mode).  The checkpoint
    records which batches committed, so a restarted query resumes after the last.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        if batch_column:
            rows = rows.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
        merge_latest(rows, path, keys, sequence, _batch_name(checkpoint, batch_id))

    return (source.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
