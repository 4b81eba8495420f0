"""Intermediate results as tables in the cluster's shared folder.

Reading a result back cuts its lineage, survives lost executors and tells the
planner its true size, so that it is broadcast only while it is small enough.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the session's checkpoint folder and read it back.

    The folder stays until the checkpoint folder is cleared, as later results may read it.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
