"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns what it keeps,
in the same columns; the last returns the packed pieces.  Tables between stages are
written to shared storage, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm import packing, repeats, secrets, simhash, toxicity
from moodlake.llm.vocabulary import vocabulary_path
from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``.

    Those ids are written first: Spark then knows how few they are and leaves the
    texts where they are, instead of shuffling them.
    """
    spark = docs.sparkSession
    ids = write_stage(dropped.select("doc_id"), f"{run_dir(spark, 'dropped')}/ids")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models accept."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences that hold the sources in proportion."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
