"""Shards of nearly equal size, cut at sampled splitters.

A sample in which every row appears in proportion to its size gives boundaries that
cut the keys into ranges of about equal weight, many per shard.  Each range is then
weighed exactly.  A range that came out overfull, because of one frequent key or one
huge row, is subdivided: rows of a key too heavy to stay in one piece are spread one
by one, all others by their key.  Consecutive pieces fill one shard after the other.

Keys are hashed before they are cut, so a shard is a random mixture of all rows, rows of
one key stay together unless they outweigh a piece, and the same rows always give the
same shards.  Boundaries, heavy keys and pieces are small tables
whose size depends on the number of shards alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

SHARDS = 16
RANGES = 64           # ranges per shard
SAMPLES = 100         # expected sample entries per range
OVERFULL = 1.5        # a range is subdivided from this multiple of its fair weight on
KEY_BITS = 53         # bits of a hashed key, all of which a double can hold
CELL_BITS = 10        # leading bits of a key, which narrow the search for its range


def hashed(*columns: Column | str) -> Column:
    """An evenly spread key of ``KEY_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _ranges(records: DataFrame, total: int, ranges: int) -> DataFrame:
    """(cell, range, low, high) of about ``ranges`` key ranges of equal weight, one row
    for each cell that a range touches."""
    chance = hashed("_key", "_own") / float(1 << KEY_BITS)
    drawn = F.floor(F.col("_size") * (ranges * SAMPLES / total) + chance).cast("long")
    cuts = F.percentile("_key", [i / ranges for i in range(1, ranges)], F.col("times"))
    inner = F.transform(F.coalesce(cuts, F.array().cast("array<double>")), lambda cut: cut.cast("long"))
    low, high = F.col("_low"), F.lead("_low", 1, 1 << KEY_BITS).over(Window.orderBy("_low"))
    return (records.select("_key", drawn.alias("times")).where("times > 0").agg(inner.alias("inner"))
            .select(F.explode(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), "inner"))).alias("_low"))
            .select(low.alias("_range"), "_low", high.alias("_high"))
            .select("*", F.explode(F.sequence(_cell(low), _cell(F.col("_high") - 1))).alias("_cell")))


def _cell(key: Column) -> Column:
    return F.shiftright(key, KEY_BITS - CELL_BITS)


def shard(rows: DataFrame, size: Column, key: Column, own: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, without gaps).

    ``size`` is a row's weight, at least 1.  Rows of one ``key`` share a shard unless
    they are too heavy; ``own`` tells those rows apart and orders them within a piece.
    NULLs count as a value of their own.  Columns named ``shard`` or ``slot`` are replaced.
    """
    folder = run_dir(rows.sparkSession, "sharding")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    records = write_stage(rows.select(
        F.struct(*kept).alias("_row"), size.cast("long").alias("_size"), hashed(key).alias("_key"),
        own.alias("_own")), f"{folder}/records")
    total = records.agg(F.sum("_size")).first()[0] or 1
    ranges = shards * RANGES
    fair = total / ranges
    found = F.broadcast(write_stage(_ranges(records, total, ranges), f"{folder}/ranges"))
    placed = (records.withColumn("_cell", _cell(F.col("_key"))).join(found, "_cell")
              .where("_key >= _low AND _key < _high"))

    held = F.sum("_size").alias("held")
    overfull = F.broadcast(write_stage(
        placed.groupBy("_range").agg(held).where(F.col("held") > OVERFULL * fair)
        .select("_range", F.ceil(F.col("held") / fair).alias("_parts")), f"{folder}/overfull"))
    heavy = F.broadcast(write_stage(
        placed.join(overfull, "_range").groupBy("_key").agg(held).where(F.col("held") > fair / 2)
        .select("_key", F.lit(True).alias("_heavy")), f"{folder}/heavy"))
    spread = F.when(F.col("_heavy"), F.xxhash64("_own")).otherwise(F.xxhash64("_key"))
    pieces = (placed.join(overfull, "_range", "left").join(heavy, "_key", "left")
              .withColumn("_part", F.coalesce(F.pmod(spread, "_parts"), F.lit(0)))
              .select("_row", "_size", "_own", "_range", "_part"))

    in_order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    filled = (pieces.groupBy("_range", "_part").agg(held, F.count(F.lit(1)).alias("rows"))
              .withColumn("middle", F.coalesce(F.sum("held").over(in_order), F.lit(0)) + F.col("held") / 2)
              .withColumn("shard", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int")))
    in_shard = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("_range", "_part", "shard",
                           F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("_before"))
    in_piece = Window.partitionBy("_range", "_part").orderBy("_own")
    return (pieces.join(F.broadcast(filled), ["_range", "_part"])
            .select("_row.*", "shard", (F.col("_before") + F.row_number().over(in_piece) - 1).alias("slot")))


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document of ``documents`` goes among 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copies"))
    return shard(docs, F.col("size"), F.col("copies"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
