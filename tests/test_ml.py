"""Tokenizing, batch inference and the trained classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodlake.functions import scoring
from moodlake.ml import classifier, inference, tokenize
from moodlake.ml.texts import model_texts
from tests.conftest import data_root

VOCAB = list(tokenize.SPECIAL_TOKENS) + ["a", "b", "##b", "##a", "ab", "hello", "world"]


def test_tokenize_with_a_tiny_vocabulary(spark):
    df = spark.createDataFrame([("Hello world",), ("HELLO abab",), ("zzz",), (None,)], "t STRING")
    got = [r[0] for r in df.select(tokenize.tokenize(df, "t", VOCAB)).collect()]
    cls, sep, unk = VOCAB.index("[CLS]"), VOCAB.index("[SEP]"), VOCAB.index("[UNK]")
    assert got[0] == [cls, VOCAB.index("hello"), VOCAB.index("world"), sep]
    assert got[1] == [cls, VOCAB.index("hello"), VOCAB.index("ab"), VOCAB.index("##a"),
                      VOCAB.index("##b"), sep]
    assert got[2] == [cls, unk, sep]
    assert got[3] is None


def test_tokens_are_cut_at_512_with_special_tokens(spark):
    df = spark.createDataFrame([(" ".join(["hello"] * 2000),)], "t STRING")
    ids = df.select(tokenize.tokenize(df, "t", VOCAB)).first()[0]
    assert len(ids) == 512 and ids[0] == VOCAB.index("[CLS]") and ids[-1] == VOCAB.index("[SEP]")


def test_learned_vocabulary_covers_the_texts(spark):
    texts = model_texts(spark, data_root("sf0.01"))
    vocab = tokenize.build_vocab(texts, "text", 3000)
    assert vocab[:5] == list(tokenize.SPECIAL_TOKENS) and len(vocab) == len(set(vocab)) <= 3000
    ids = texts.select(tokenize.tokenize(texts, "text", vocab).alias("ids")).where("ids IS NOT NULL")
    unk = vocab.index("[UNK]")
    n_unk = ids.select(F.explode("ids").alias("i")).where(F.col("i") == unk).count()
    assert n_unk == 0


def test_batch_inference_stand_in_equals_the_sql_stand_in(spark):
    texts = model_texts(spark, data_root("odd"))
    out = texts.select("record_key", "text",
                       inference.predict_logits(F.col("text"), batch_size=64).alias("udf"),
                       scoring.standin_logits("text").alias("sql"))
    rows = out.collect()
    assert rows and all(r["udf"] == r["sql"] for r in rows)


def test_classifier_beats_the_quality_bar(spark, scratch):
    rated = spark.read.parquet(f"{data_root('sf0.01')}/rated_texts.parquet")
    model, labelled = classifier.train_and_label(rated, f"{scratch}/model")
    rows = labelled.collect()
    assert rows and all(r["predicted"] in scoring.LABELS for r in rows)
    accuracy = sum(r["gold"] == r["predicted"] for r in rows) / len(rows)
    assert accuracy >= 0.6
    again = classifier.load_classifier(f"{scratch}/model").transform(
        classifier.labeled_texts(rated).where(classifier.is_test()))
    assert again.count() == len(rows)
    train_ids = {r[0] for r in classifier.labeled_texts(rated).where(~classifier.is_test())
                 .select("text_id").collect()}
    assert not train_ids & {r["text_id"] for r in rows}
