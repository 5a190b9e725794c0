"""Packing documents into training sequences that keep a source mixture.

Every source is a queue of documents, cut into packets of at most an eighth of a window.
In each round a source earns its share of a window in credit and sends the packets its
credit covers; what is left carries over.  So a source is never more than about a packet
away from its share, and a window's content differs from the target proportions by no
more than two packets of each source.

The schedule needs no loop.  A packet that ends e tokens into its source's queue is
sent in the first round r with r * share * window >= e, whatever the other sources do,
which holds across all partitions.  Packets in order of (round, source, e) form one
stream, cut into windows without gaps; only the last window can need padding.

Running totals are taken in two steps (within buckets, then over bucket totals), so
one source with most documents spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.vocabulary import encoder, token_ids, vocabulary_path
from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

WINDOW = 2048
END_ID = 1            # closes every document
PACKET = WINDOW // 8  # tokens that a source sends at once, at most
BUCKET_DOCS = 2_000   # documents per bucket of a source's queue, about
BUCKET_ROUNDS = 512   # rounds per bucket of the packed stream


def _running(rows: DataFrame, value: str, keys: list[str], bucket: str, order: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the same ``keys``."""
    totals = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [*keys, bucket])
            .withColumn("before", F.col("_inside") + F.col("_offset")).drop("_inside", "_offset"))


def plan_pieces(sizes: DataFrame, mixture: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, start, length, sequence_id, offset) of every piece.

    ``sizes`` has ``doc_id``, ``source`` and ``tokens`` (at least 1).  ``mixture``
    gives each source's weight; by default a source weighs what it holds, so all end
    together.  Sources it leaves out share the smallest given weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("held"))
    if mixture:
        weights = F.create_map(*(F.lit(x) for pair in mixture.items() for x in pair))
        totals = totals.withColumn("held", F.coalesce(F.try_element_at(weights, F.col("source")),
                                                      F.lit(min(mixture.values()))))
    everything = Window.partitionBy()
    shares = totals.select("source", (F.col("held") / F.sum("held").over(everything)).alias("share"))
    buckets = max(1, sizes.count() // BUCKET_DOCS)
    queued = _running(sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))),
                      "tokens", ["source"], "bucket", ["doc_id"]).join(F.broadcast(shares), "source")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(PACKET).cast("long")))
    packets = (queued.select("doc_id", "source", "share", "before", "tokens", start.alias("start"))
               .withColumn("length", F.least(F.lit(PACKET), F.col("tokens") - F.col("start")))
               .withColumn("end", F.col("before") + F.col("start") + F.col("length"))
               .withColumn("round", F.ceil(F.col("end") / (F.col("share") * WINDOW)))
               .drop("before", "tokens")
               .withColumn("part", F.floor(F.col("round") / BUCKET_ROUNDS)))
    stream = _running(packets, "length", [], "part", ["round", "source", "end"])
    first, last = (F.floor(x / WINDOW) for x in (F.col("before"), F.col("before") + F.col("length") - 1))
    cut = stream.select("*", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("before", F.col("sequence_id") * WINDOW)
    end = F.least(F.col("before") + F.col("length"), (F.col("sequence_id") + 1) * WINDOW)
    return cut.select("doc_id", (F.col("start") + begin - F.col("before")).alias("start"),
                      (end - begin).alias("length"), "sequence_id",
                      (begin - F.col("sequence_id") * WINDOW).alias("offset"))


def _halved(ids: Column) -> Column:
    """Packed 32-bit ids, all below 65,536, as 16-bit ids."""
    return F.pandas_udf(lambda packed: packed.map(
        lambda p: np.frombuffer(p, "<u4").astype("<u2").tobytes()), "binary")(ids)


def _doubled(ids: Column) -> Column:
    """Packed 16-bit ids as 32-bit ids: four hexadecimal digits each, then four zeros."""
    return F.unhex(F.regexp_replace(F.hex(ids), "(....)", "$10000"))


def pack(docs: DataFrame, vocabulary: str, mixture: dict[str, float] | None = None) -> DataFrame:
    """Every document's pieces: place in the document and in its sequence, ids and their CRC-32.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``.  A NULL or empty
    text is its end mark alone; documents without a source form a queue of their own.
    ``ids`` holds little-endian 32-bit token ids.
    """
    folder = run_dir(docs.sparkSession, "packing")
    width = 2 if encoder(vocabulary).plain.n_vocab < 1 << 16 else 4
    ids = token_ids("text", vocabulary)
    encoded = write_stage(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"),
        F.concat(_halved(ids) if width == 2 else ids, F.lit(END_ID.to_bytes(width, "little"))).alias("ids")),
        f"{folder}/ids")
    length = (F.octet_length("ids") / width).cast("long")
    sizes = write_stage(encoded.select("doc_id", "source", length.alias("tokens")), f"{folder}/sizes")
    pieces = plan_pieces(sizes, mixture).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    own = F.expr(f"substring(ids, cast(start * {width} + 1 as int), cast(length * {width} as int))")
    # Both sides grow with the documents, so neither is ever sent to every task.
    return (encoded.hint("merge").join(pieces, "doc_id")
            .select("doc_id", length.alias("doc_tokens"), "ids", F.inline("pieces"))
            .select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                    (_doubled(own) if width == 2 else own).alias("ids"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset", "ids"))


def run_pack(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed, as digests of the pieces."""
    return pack(read_table(spark, root, "documents"), vocabulary_path()).drop("ids")
