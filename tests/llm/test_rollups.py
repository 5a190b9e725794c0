"""Token totals against a recount, with repeated and broken commits."""

from pyspark.sql import functions as F

from moodlake.llm import rollups
from moodlake.llm.vocabulary import vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, tokens string, documents string"


def summed(counts):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in counts.groupBy(*rollups.GROUP).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens")).collect()}


def kept(spark, folder):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in rollups.totals(spark, folder).collect()}


def test_changes_and_repeats(spark, scratch):
    texts = ["one two three", "", None, "word " * 20_000, "one two three", "é漢😀"]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]
    docs, folder = spark.createDataFrame(rows, DOCS), f"{scratch}/totals"
    old = rollups.count_tokens(docs, vocabulary_path(), "v1").cache()
    new = rollups.count_tokens(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"), "v2").cache()
    rollups.commit(rollups.inserted(old), folder, "1")
    assert kept(spark, folder) == summed(old)
    some = F.col("doc_id") < 3
    for _ in range(2):
        rollups.commit(rollups.revised(old.where(some), new.where(some)), folder, "2")
    assert kept(spark, folder) == summed(old.where(~some).unionByName(new.where(some)))
    rollups.commit(rollups.deleted(new.where(some)), folder, "3")
    rollups.commit(rollups.inserted(old.limit(0)), folder, "4")
    # An attempt that stored only one of its two groups does not count.
    spark.createDataFrame([("a", "en", "v1", 5, 5, 2, "5", "broken")], rollups._STORED).write.mode(
        "append").parquet(folder)
    assert kept(spark, folder) == summed(old.where(~some))


def test_the_first_attempt_of_a_batch_counts(spark, scratch):
    folder = f"{scratch}/totals"
    assert rollups.totals(spark, folder).count() == 0
    for tokens in range(9, 0, -1):
        counts = spark.createDataFrame([("a", "en", "v1", tokens)], "source string, lang string, tokenizer string, tokens long")
        rollups.commit(rollups.inserted(counts), folder, "same")
        assert kept(spark, folder) == {("a", "en", "v1"): (1, 9)}
