"""Streaming jobs over popularity measurements.

``daily_windows`` counts and sums measurements per game, popularity type and
UTC day of their event time (``calculated_at``).  Lateness is judged per row
against its own arrival time (``created_at``): a measurement that arrived
more than the allowed lateness after it was taken is dropped.  Because the
rule looks only at the row, the result is the same however the stream is
cut into micro-batches and in whatever order rows arrive; an engine
watermark, which advances with the largest event time seen so far, would
drop different rows for different batchings of an unordered stream.

Re-sent copies share an id; the stream keeps the ids it has seen in
checkpointed state (RocksDB-backed on a cluster) so each id counts once.
The window totals are kept current in an upsert table: every micro-batch
emits the new totals of the windows it touched, which replace the stored
ones by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.sinks.merge import read_keyed_table
from strata.streaming.upsert import upsert_sink

# Allowed delay between a measurement's event time and its arrival: 3 days in seconds.
ALLOWED_LATENESS_SECONDS = 259200

WINDOW_KEYS = ["game_id", "popularity_type", "window_start"]
LATEST_KEYS = ["game_id", "popularity_type"]
LATEST_SEQUENCE = ["calculated_at", "id"]
# Column carrying the micro-batch id in the window table.
BATCH = "_batch"


def daily_windows(stream: DataFrame,
                  allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Running (n, value_sum) per game, type and UTC event day of a popularity stream."""
    on_time = (stream
               .where(F.col("created_at") - F.col("calculated_at") <= allowed_lateness_seconds)
               .dropDuplicates(["id"]))
    day = F.window(F.timestamp_seconds("calculated_at"), "1 day")
    return (on_time
            .groupBy("game_id", "popularity_type", day.start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value_sum")))


def daily_windows_sink(stream: DataFrame, path: str, checkpoint: str,
                       allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS
                       ) -> DataStreamWriter:
    """Keep the daily window totals of ``stream`` current in the table at ``path``.

    The aggregate runs in update mode; each batch's rows carry the batch id
    as their sequence, so a later batch's total of a window replaces an
    earlier one and a replayed batch rewrites the same values.
    """
    totals = daily_windows(stream, allowed_lateness_seconds)
    return upsert_sink(totals, path, WINDOW_KEYS, [BATCH], checkpoint,
                       output_mode="update", batch_column=BATCH)


def read_daily_windows(spark: SparkSession, path: str) -> DataFrame:
    """The window totals held by a ``daily_windows_sink`` table."""
    return read_keyed_table(spark, path, WINDOW_KEYS, BATCH).drop(BATCH)


def latest_measurements(stream: DataFrame) -> DataFrame:
    """The columns of a popularity stream that the latest-per-key table keeps."""
    return stream.select("game_id", "popularity_type", "id", "value", "calculated_at")


def latest_measurements_sink(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Keep, per game and popularity type, the measurement with the greatest
    ``calculated_at`` (ties to the greatest id) in the table at ``path``."""
    return upsert_sink(latest_measurements(stream), path, LATEST_KEYS, LATEST_SEQUENCE, checkpoint)


def read_latest_measurements(spark: SparkSession, path: str) -> DataFrame:
    """The measurements held by a ``latest_measurements_sink`` table."""
    return read_keyed_table(spark, path, LATEST_KEYS, LATEST_SEQUENCE)
