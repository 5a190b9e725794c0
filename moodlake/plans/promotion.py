"""Switching the published news labels to a new model version that has proved itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import messages, predictions
from moodlake.plans import sinks, versions
from moodlake.session import output_dir, prepare
from moodlake.sources.tables import read_table


def promote(articles: DataFrame, model_outputs: DataFrame, rated_texts: DataFrame, path: str,
            current: str = predictions.DEFAULT_VERSION, candidate: str = predictions.SECOND_VERSION) -> DataFrame:
    """(record_key, old_label, Sentiments, model_version) of every article.

    If the candidate wins, its labels take the place of the current ones, which stay where
    it has none, and the labels published at ``path`` are replaced.  If it loses, what is
    published stays; only a first run publishes the current labels.
    """
    spark = articles.sparkSession
    labels = predictions.labels_of_both(model_outputs, current, candidate)
    wins = predictions.candidate_wins(labels, rated_texts)
    chosen = F.col("new_label") if wins else F.lit(None).cast("string")
    labelled = articles.select("record_key").join(labels, "record_key", "left").select(
        "record_key", "old_label", F.coalesce(chosen, "old_label").alias("Sentiments"),
        F.when(chosen.isNotNull(), F.lit(candidate)).when(F.col("old_label").isNotNull(), F.lit(current))
        .alias("model_version"))
    if wins or versions.current(spark, path) is None:
        return sinks.replace_parquet(labelled, path)
    return labelled


def run_promote_model_version(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """News labels after the second model version was held against the first."""
    prepare(spark)
    return promote(messages.news_articles(read_table(spark, root, "topic_messages")),
                   read_table(spark, root, "model_outputs"), read_table(spark, root, "rated_texts"),
                   f"{out_dir or output_dir(spark, root)}/news_labels")
