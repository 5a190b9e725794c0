"""The landed zone in few large files per topic and day.

Landing writes small files batch by batch.  Compaction stores the same messages anew by
topic and UTC day, in files of about 128 MB of text, and rewrites only those topics and
days that messages have reached since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import messages
from moodlake.plans import sinks
from moodlake.session import prepare, run_dir
from moodlake.streaming.landing import LANDED, run_topic_landing

FILE_BYTES = 128 << 20
GROUP = ["topic", "day"]


def compact(landed: DataFrame, path: str) -> DataFrame:
    """(topic, day, messages, body_bytes, files) of the compacted zone at ``path`` after
    taking in ``landed``, which holds every landed message once.

    A topic and day is rewritten when its number of messages has changed.  The zone
    switches to the new files only when they hold exactly the messages they should.
    """
    spark = landed.sparkSession
    dated = landed.withColumn("day", F.to_date("timestamp"))
    sizes = dated.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("messages"),
                                      F.sum(F.octet_length("body")).alias("body_bytes")).checkpoint()
    index = sinks.partition_index(spark, path)
    changed = sizes if index is None else (
        sizes.join(index.select(*GROUP, "rows"), GROUP, "left")
        .where(~F.col("rows").eqNullSafe(F.col("messages"))).drop("rows"))
    if not changed.isEmpty():
        files = 1 + F.floor(F.col("body_bytes") / FILE_BYTES)
        laid_out = (dated.join(changed, GROUP)
                    .withColumn("_file", F.pmod(F.xxhash64("landing_key"), files))
                    .repartition(*GROUP, "_file").select(*dated.columns))
        expected = changed.agg(F.sum("messages")).first()[0]
        sinks.overwrite_partitions(laid_out, path, GROUP, spread=False, expected=expected)
    return sizes.join(sinks.partition_index(spark, path).select(*GROUP, "files"), GROUP) if sizes.count() else (
        sizes.withColumn("files", F.lit(0).cast("long")))


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Every landed message, from the compacted files."""
    columns = [c.strip().split(" ")[0] for c in LANDED.split(",")]
    return sinks.read_partitions(spark, path, GROUP, f"{LANDED}, day DATE").select(*columns)


def run_landed_zone_compaction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land both topics and compact what has landed."""
    prepare(spark)
    landed = [run_topic_landing(spark, root, topic) for topic in (messages.NEWS_TOPIC, messages.POSTS_TOPIC)]
    return compact(landed[0].unionByName(landed[1]), f"{out_dir or run_dir(spark, 'compacted')}/zone")
