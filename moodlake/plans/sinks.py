"""Writers for stage outputs and CSV exports.

Stage outputs between jobs are Parquet; CSV is used only at the edges.  The
CSV dialect is the same everywhere: comma, double-quote quoting with doubled
inner quotes, a header, outer spaces kept, NULL written as an empty unquoted
field and the empty string as ``""`` so the two stay apart when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.plans import versions

CSV_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "encoding": "UTF-8",
}
# On read, an empty unquoted field is NULL and a quoted empty field is "".
# The NUL character stands in for "no null marker", as real text never holds it.
CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "nullValue": "\u0000", "emptyValue": "",
    "enforceSchema": "false", "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish ``df`` as the current version of the CSV table at ``path`` (one
    header per part file).

    ``single_file`` repartitions to one task just before the write, so the
    upstream plan stays parallel; use it only for outputs known to be small.
    """
    out = df.repartition(1) if single_file else df
    folder = versions.new_version(df.sparkSession, path)
    out.write.options(**CSV_WRITE_OPTIONS).csv(folder)
    versions.publish(df.sparkSession, folder)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV table: the current version written by ``write_csv``, or every
    file below ``path`` when it comes from elsewhere.

    Headers are checked against the schema by name, so files whose columns
    are in another order fail instead of swapping values.
    """
    return (spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
            .schema(schema).csv(versions.current(spark, path) or path))


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it as stored; an empty
    frame leaves an empty table."""
    spark = df.sparkSession
    folder = versions.new_version(spark, path)
    df.write.parquet(folder)
    versions.publish(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def overwrite_partitions(df: DataFrame, path: str, columns: str | list[str],
                         spread: bool = True, expected: int | None = None) -> DataFrame:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it holds.

    Each write fills a new version folder; an index then names the version that holds
    each partition now, so readers switch all at once and open current folders only.
    Rows are gathered by partition first, large ones split, unless ``spread`` is False
    because ``df`` is laid out already.  Values must be plain names, dates or numbers.
    Readers never see a write that does not hold the ``expected`` number of rows.
    Returns the index rows of the partitions written: ``columns``, version, rows, files.
    """
    spark = df.sparkSession
    by = [columns] if isinstance(columns, str) else columns
    folder = versions.new_version(spark, f"{path}/data")
    laid_out = df.hint("rebalance", *map(F.col, by)) if spread else df
    laid_out.write.partitionBy(*by).parquet(folder)
    written = (spark.read.schema(df.schema).parquet(folder)
               .groupBy(*by, F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))
               .groupBy(*by).agg(F.lit(int(folder.rsplit("=", 1)[1])).alias("version"),
                                 F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")))
    written = written.checkpoint()
    held = written.agg(F.sum("rows")).first()[0] or 0
    if expected is not None and held != expected:
        raise RuntimeError(f"{held} of {expected} rows were written; the table stays as it was")
    versions.publish(spark, folder)
    index = partition_index(spark, path)
    if index is None:
        return replace_parquet(written, f"{path}/index")
    same = F.lit(True)
    for column in by:
        same = same & index[column].eqNullSafe(written[column])
    replace_parquet(index.join(written, same, "left_anti").unionByName(written), f"{path}/index")
    return written


def partition_index(spark: SparkSession, path: str) -> DataFrame | None:
    """The current partitions of a table kept by ``overwrite_partitions``, or None before
    the first write."""
    folder = versions.current(spark, f"{path}/index")
    return spark.read.parquet(folder) if folder else None


def read_partitions(spark: SparkSession, path: str, columns: str | list[str], schema: str) -> DataFrame:
    """The table kept by ``overwrite_partitions``: each partition as last written.

    The index, one row per partition, is read on Spark's driver to name the folders.
    """
    by = [columns] if isinstance(columns, str) else columns
    index = partition_index(spark, path)
    folders = [] if index is None else [
        "/".join([f"{path}/data/version={r.version}", *(f"{c}={r[c]}" for c in by)])
        for r in index.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.option("basePath", f"{path}/data").schema(f"{schema}, version INT")
            .parquet(*folders).drop("version"))
