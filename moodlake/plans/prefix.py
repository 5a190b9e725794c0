"""All CSV files below one folder, whatever feed they come from, as one table.

Files may differ in their columns and the order of these.  A first pass over their lines
finds each file's header; files with equal headers are then read together and their
columns matched by name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import dates
from moodlake.plans import sinks, versions
from moodlake.schemas import COMMON_COLUMNS

_COMMON = ", ".join(f"{name} STRING" for name in COMMON_COLUMNS)


def file_headers(spark: SparkSession, prefix: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``prefix`` by the column names of their first line; empty ones are left out.

    Like Spark's own file listing, this holds every file's name on Spark's driver.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(prefix).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0 AND value != ''").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found = defaultdict(list)
    for row in first.toLocalIterator():
        found[tuple(next(csv.reader([row.header.removeprefix("\ufeff")])))].append(unquote(row.file))
    return found


def read_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per CSV record below ``prefix``: url, text and date, by header name.

    A column that a file lacks is NULL, and so is an empty value.  A header must be on
    one line; where it repeats a name, the first such column counts.
    """
    tables = [spark.createDataFrame([], _COMMON)]
    for names, files in file_headers(spark, prefix).items():
        places = ", ".join(f"_{i} STRING" for i in range(len(names)))
        table = (spark.read.options(**sinks.CSV_READ_OPTIONS | {"enforceSchema": "true"}).schema(places)
                 .csv([re.sub(r"([\\*?\[\]{}])", r"\\\1", file) for file in files]))
        tables.append(table.select(*[
            (F.nullif(F.col(f"_{names.index(name)}"), F.lit("")) if name in names else F.lit(None).cast("string"))
            .alias(name) for name in COMMON_COLUMNS]))
    return reduce(DataFrame.unionByName, tables)


def combine_prefix(spark: SparkSession, prefix: str, out_dir: str) -> DataFrame:
    """Replace the combined table and CSV in ``out_dir`` by all records below ``prefix``,
    dates as yyyy/MM/dd; without any record, they stay.  Returns the combined table."""
    combined = read_prefix(spark, prefix)
    if not combined.isEmpty():
        table = sinks.replace_parquet(dates.format_dates(combined, "published_date"), f"{out_dir}/table")
        sinks.write_csv(table, f"{out_dir}/csv")
    return versions.read_current(spark, f"{out_dir}/table", _COMMON)
