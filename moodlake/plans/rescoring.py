"""Stored predictions, completed only where a valid one is missing.

Predictions are stored in buckets by record key.  Merging new ones rewrites the buckets
they fall into and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import scoring
from moodlake.operators import messages
from moodlake.operators.predictions import DEFAULT_VERSION, labels_of_version
from moodlake.plans import sinks
from moodlake.session import prepare, run_dir, write_stage
from moodlake.sources.tables import read_table

PREDICTIONS = "record_key STRING, model_version STRING, scored_at TIMESTAMP, logits ARRAY<DOUBLE>"
BUCKETS = 64


def _bucketed(predictions: DataFrame) -> DataFrame:
    return (predictions.select("record_key", "model_version", "scored_at", "logits")
            .withColumn("bucket", F.pmod(F.xxhash64("record_key"), F.lit(BUCKETS)).cast("int")))


def store_predictions(predictions: DataFrame, path: str) -> None:
    """Replace the stored predictions at ``path`` with ``predictions``."""
    sinks.overwrite_partitions(_bucketed(predictions), path, "bucket")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_partitions(spark, path, "bucket", f"{PREDICTIONS}, bucket INT")


def merge_predictions(new: DataFrame, path: str) -> None:
    """Put ``new`` predictions, one per key and version, in the place of any stored ones."""
    spark, new = new.sparkSession, _bucketed(new)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if touched:
        kept = (read_predictions(spark, path).where(F.col("bucket").isin(touched))
                .join(new, ["record_key", "model_version"], "left_anti"))
        sinks.overwrite_partitions(kept.unionByName(new), path, "bucket")


def score_missing(articles: DataFrame, path: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """(record_key, Sentiments, source) of every article.

    ``source`` is ``stored`` for a label from the predictions at ``path``, ``new`` for
    one made now and merged into them, and ``none`` for an article without a text.
    """
    spark = articles.sparkSession
    labels = (labels_of_version(read_predictions(spark, path), version)
              .where("Sentiments IS NOT NULL").withColumnRenamed("Sentiments", "_stored"))
    missing = F.col("_stored").isNull()
    looked_up = articles.select("record_key", "description").join(labels, "record_key", "left")
    scored = write_stage(looked_up.select(
        "record_key", "_stored", F.when(missing, scoring.standin_logits("description")).alias("logits")),
        f"{run_dir(spark, 'score_missing')}/scored")
    merge_predictions(scored.where("logits IS NOT NULL").select(
        "record_key", F.lit(version).alias("model_version"), F.current_timestamp().alias("scored_at"), "logits"), path)
    source = (F.when(F.col("_stored").isNotNull(), "stored")
              .when(F.col("logits").isNotNull(), "new").otherwise("none"))
    return scoring.with_label(scored, "logits", "_new").select(
        "record_key", F.coalesce("_stored", "_new").alias("Sentiments"), source.alias("source"))


def run_score_missing_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every decodable news record with its stored or new label.

    The predictions start from the ``model_outputs`` table the first time ``out_dir`` is
    used, which by default is a fresh folder.
    """
    prepare(spark)
    path = f"{out_dir or run_dir(spark, 'score_missing')}/predictions"
    if sinks.partition_index(spark, path) is None:
        store_predictions(read_table(spark, root, "model_outputs"), path)
    return score_missing(messages.news_articles(read_table(spark, root, "topic_messages")), path)
