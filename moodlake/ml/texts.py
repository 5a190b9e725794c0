"""Texts a model scores: news article descriptions and rated texts, keyed as
the model outputs are ('news_topic-{partition}-{offset}', 'rated-{text_id}')."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import scoring
from moodlake.ml import inference, tokenize
from moodlake.operators import messages
from moodlake.session import prepare
from moodlake.sources.tables import read_table


def model_texts(spark: SparkSession, root: str) -> DataFrame:
    """(record_key, text) of every news article and every distinct rated text."""
    news = messages.news_articles(read_table(spark, root, "topic_messages")).select(
        "record_key", F.col("description").alias("text"))
    rated = (read_table(spark, root, "rated_texts")
             .groupBy("text_id").agg(F.min("text").alias("text"))
             .select(F.concat(F.lit("rated-"), F.col("text_id").cast("string"))
                     .alias("record_key"), "text"))
    return news.unionByName(rated)


def run_tokenize_texts(spark: SparkSession, root: str, vocab_path: str | None = None,
                       vocab_size: int = 30000) -> DataFrame:
    """Token ids of every model text, with a vocabulary from ``vocab_path`` or
    learned from the texts."""
    prepare(spark)
    texts = model_texts(spark, root)
    vocab = (tokenize.read_vocab(vocab_path) if vocab_path
             else tokenize.build_vocab(texts, "text", vocab_size))
    ids = tokenize.tokenize(texts, "text", vocab)
    return texts.select("record_key", ids.alias("input_ids")).withColumn(
        "n_tokens", F.size("input_ids"))


def run_batch_inference(spark: SparkSession, root: str, model_path: str | None = None,
                        vocab_path: str | None = None, batch_size: int = 256) -> DataFrame:
    """Five logits per model text from the stand-in scorer or an ONNX model.

    Texts are spread over the shuffle partitions first, because a costly model
    on one input split would otherwise run in one task.
    """
    prepare(spark)
    texts = model_texts(spark, root).repartition("record_key")
    vocab = tokenize.read_vocab(vocab_path) if vocab_path else None
    logits = inference.predict_logits(F.col("text"), batch_size, model_path, vocab)
    out = texts.select("record_key", logits.alias("logits"))
    return scoring.with_label(out, "logits", "Sentiments")
