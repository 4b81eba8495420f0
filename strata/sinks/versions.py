"""Tables whose readers see whole versions only.

Such a table is a folder of data folders, each written once.  A list beside them
names the data folders that make up the table.  A change writes new data folders
first and then publishes the next list in one step, by renaming a file.  So a run
that stops at any point leaves the table as it was, and readers never find it half
written.  Data folders that no list names any more stay where they are; whoever
looks after the storage may delete them once no reader needs an earlier version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_LISTS = "_published"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The path as Hadoop knows it, and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list:
    """The lists of a table, oldest first."""
    folder, fs = _file_system(spark, f"{path.rstrip('/')}/{_LISTS}")
    if not fs.exists(folder):
        return []
    files = [f.getPath() for f in fs.listStatus(folder)]
    return sorted((f for f in files if f.getName().isdigit()), key=lambda f: int(f.getName()))


def data_folders(spark: SparkSession, path: str) -> list[str]:
    """The data folders of the table's latest version, in their order; none if there is no table."""
    versions = _versions(spark, path)
    if not versions:
        return []
    _, fs = _file_system(spark, path)
    stream = fs.open(versions[-1])
    try:
        names = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [f"{path.rstrip('/')}/{name}" for name in names.split()]


def write_folder(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new data folder of the table, which no version holds yet."""
    folder = f"{path.rstrip('/')}/data-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def publish(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    """Make ``folders`` the table's latest version.  A table has one writer at a time."""
    versions = _versions(spark, path)
    number = int(versions[-1].getName()) + 1 if versions else 1
    lists = f"{path.rstrip('/')}/{_LISTS}"
    draft, fs = _file_system(spark, f"{lists}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray("\n".join(f.rsplit("/", 1)[-1] for f in folders).encode()))
    out.close()
    final, _ = _file_system(spark, f"{lists}/{number:09d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run has published version {number} of {path}")
