"""The corpus pipeline end to end, and over odd rows."""

import corpus_pipeline
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_keeps_the_columns(spark):
    root = data_root("sf0.01")
    docs = read_table(spark, root, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert kept.columns == docs.columns
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] < counts[0]
    assert counts[-1] > 0.7 * counts[0]
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == counts[-1]


def test_odd_rows(spark):
    root = data_root("odd")
    assert corpus_pipeline.run(spark, root).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], DOCS), root).count() == 0
