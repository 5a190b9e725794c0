"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# How Spark reports a folder that is missing or holds no files yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def with_trigger(writer: DataStreamWriter, poll_seconds: int | None) -> DataStreamWriter:
    """Drain and stop when ``poll_seconds`` is None, else poll at that interval."""
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(poll_seconds)} seconds")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replayed batch rewrites it."""
    return f"{root}/batch={batch_id}"


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    return read_parquet_or_none(spark, path) is not None


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the micro-batches whose output folder below ``root`` was committed.

    Writers commit a folder as a whole, so the ``batch=N`` folders Spark's
    partition discovery finds hold only finished outputs.
    """
    table = read_parquet_or_none(spark, root)
    if table is None or "batch" not in table.columns:
        return []
    return sorted(r[0] for r in table.select("batch").distinct().collect())
