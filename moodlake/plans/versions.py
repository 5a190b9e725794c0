"""Tables that later runs replace or merge into, kept as numbered versions.

A run writes ``<path>/version=N`` and then publishes it with a marker file;
readers take the highest published version.  So a table can be read while its
successor is written, a failed run changes nothing, and no run deletes what an
earlier one wrote: old versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodlake.sources.tables import empty_table

PREFIX = "version="
MARKER = "_PUBLISHED"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _numbers(spark: SparkSession, path: str) -> list[int]:
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX))


def new_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of the table at ``path``; not yet visible to readers."""
    return f"{path}/{PREFIX}{max(_numbers(spark, path), default=0) + 1}"


def publish(spark: SparkSession, folder: str) -> None:
    """Make a fully written version the one that readers see."""
    fs, marker = _file_system(spark, f"{folder}/{MARKER}")
    fs.create(marker).close()


def published(spark: SparkSession, path: str) -> list[str]:
    """Folders of the published versions, oldest first."""
    folders = [f"{path}/{PREFIX}{n}" for n in _numbers(spark, path)]
    found = []
    for folder in folders:
        fs, marker = _file_system(spark, f"{folder}/{MARKER}")
        if fs.exists(marker):
            found.append(folder)
    return found


def current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version, or None before the first."""
    return next(reversed(published(spark, path)), None)


def read_current(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest published version of a Parquet table; empty before the first."""
    folder = current(spark, path)
    if folder is None:
        return empty_table(spark, schema)
    return spark.read.parquet(folder)
