"""Reading the feed tables, in batch or as a file stream.

A table is ``<root>/<name>.parquet``, either one Parquet file or a folder of
part files.  Column pruning and filters reach the Parquet scan because the
readers return plain lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one feed table."""
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows: a Parquet table of no files.

    Unlike a frame made from an empty Python list, it starts no Python workers.
    """
    return spark.read.schema(schema).parquet()


def _is_single_file(table: DataFrame, path: str) -> bool:
    """Whether the table is one file rather than a folder of part files.

    One row's source file answers it; only an empty table falls back to its
    file list, which is then empty or tiny.
    """
    name = "/" + path.rstrip("/").split("/")[-1]
    first = table.select(F.input_file_name().alias("f")).limit(1).first()
    files = [first["f"]] if first is not None else table.inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(name)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed table as a file stream; new files become new micro-batches.

    A folder table is streamed as a folder.  A single-file table is streamed
    from its parent folder with a file-name filter, so only that table's file
    (and later files of the same name pattern) are picked up.
    """
    path = table_path(root, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_single_file(table, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root.rstrip("/"))


def register_tables(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Register feed tables as temporary views under their names, so they can be
    read by name with ``spark.table(name)`` or from SQL."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a table or view of the session catalog by (database and) name."""
    return spark.table(f"{database}.{name}" if database else name)


def keep_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """The Parquet files below ``path`` as the catalog table ``name``.

    The table is made on the first call; later ones see the files that have come since.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              "OPTIONS (path :path, recursiveFileLookup 'true')", {"path": path})
    spark.catalog.refreshTable(name)
    return catalog_table(spark, name)


def replace_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the catalog table ``name`` stand for the Parquet files below ``path`` from now on.

    Only the catalog's entry changes.  A table of that name that owns its files, which
    would go with the entry, is an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table with files of its own")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, source="parquet", schema=schema)
