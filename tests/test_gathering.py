"""Schemas found in raw objects, CSV files of any feed, and the switch to a new model version."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from moodlake.operators import messages
from moodlake.plans import crawl, feeds, prefix, promotion, versions
from moodlake.sources.tables import catalog_table, read_table
from tests.conftest import data_root, multiset


def objects_of(spark, bodies):
    rows = spark.createDataFrame([(f"k{i}", b) for i, b in enumerate(bodies)], "record_key string, body string")
    return rows.select("record_key", F.parse_json("body").alias("object"))


def found(fields):
    return {".".join(f.path): (f.type, f.objects) for f in fields}


def test_schema_covers_every_shape(spark, scratch):
    """Made-up objects with fields of clashing types and names."""
    bodies = ['{"Url": "a", "n": 1, "x": 1, "source": {"Name": "s", "id": null}, "list": [{"inner": 1}]}',
              '{"url": null, "n": 2.5, "x": "1", "source": {"name": "t", "deep": {"b": true}}, "mixed": {"gone": 1}}',
              '{"URL": "b", "url": "c", "big": 9223372036854775808, "mixed": 3, "void": null, "exp": 1e2, "frac": 1.0}',
              '{"record_key": "own", "n": 9223372036854775807, "it\'s a [name]": "v", "none": {}}', "{}"]
    objects = objects_of(spark, bodies)
    fields = crawl.crawl(objects, "raw_test", f"{scratch}/raw")
    assert found(fields) == {
        "url": ("string", 3), "n": ("double", 3), "x": ("string", 2), "source": ("struct", 2),
        "source.name": ("string", 2), "source.id": ("string", 1), "source.deep": ("struct", 1),
        "source.deep.b": ("boolean", 1), "list": ("array", 1), "mixed": ("string", 2), "big": ("double", 1),
        "void": ("string", 1), "exp": ("double", 1), "frac": ("double", 1), "record_key": ("string", 1),
        "it's a [name]": ("string", 1), "none": ("struct", 1)}
    table = catalog_table(spark, "raw_test")
    rows = {r["_record_key"]: r for r in table.collect()}
    assert len(rows) == len(bodies) and rows["k0"].source.name == "s" and rows["k1"].source.deep.b is True
    assert [rows[f"k{i}"].x for i in range(3)] == ["1", "1", None] and rows["k3"].record_key == "own"
    assert {r.url for r in crawl.clean_table(table).collect()} >= {"a", None}

    more = objects_of(spark, [*bodies, '{"new": 1}'])
    assert found(crawl.crawl(more, "raw_test", f"{scratch}/raw")) == found(fields) | {"new": ("bigint", 1)}
    assert catalog_table(spark, "raw_test").where("new = 1").count() == 1
    assert crawl.crawl(objects.limit(0), "raw_test", f"{scratch}/raw") == []
    assert catalog_table(spark, "raw_test").columns == ["record_key"]


def test_tables_that_own_their_files_are_left(spark, scratch):
    spark.sql("CREATE DATABASE owned LOCATION :path", {"path": f"{scratch}/owned"})
    spark.range(1).write.saveAsTable("owned.news")
    with pytest.raises(ValueError):
        crawl.crawl(objects_of(spark, ["{}"]), "owned.news", f"{scratch}/raw")
    assert catalog_table(spark, "news", "owned").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawled_news_equals_the_cleaned_feed(spark, scratch, scale):
    topic = read_table(spark, data_root(scale), "topic_messages")
    good = messages.news_message_decode(topic).where("reason IS NULL").select("partition", "offset")
    held = {}
    for r in topic.where(F.col("topic") == messages.NEWS_TOPIC).join(good, ["partition", "offset"]).collect():
        held[r.partition, r.offset] = json.loads(bytes(r.value))
    counts = {}
    for body in held.values():
        below = {f"source.{k}" for k in body["source"]} if isinstance(body.get("source"), dict) else set()
        for name in {k.lower() for k in {*body, *below}}:
            counts[name] = counts.get(name, 0) + 1
    out = {r.column_name: r.objects for r in crawl.run_raw_zone_crawl(spark, data_root(scale), scratch).collect()}
    assert out == counts
    clean = spark.read.parquet(versions.current(spark, f"{scratch}/crawled/clean"))
    expected = feeds.clean_news(messages.news_articles(topic))
    assert multiset(clean.collect(), clean.columns) == multiset(expected.collect(), clean.columns)


def test_files_of_any_shape_become_one_table(spark, scratch):
    """Made-up CSV files, moved between folders in the second round."""
    text = ' a "b",\\\r\n,NA '
    files = {"news/a.csv": [["url", "public_post_comments", "published_date"],
                            ["u1", text, "2026-03-01T23:59:59Z"], ["u1", text, "2026-03-01T23:59:59Z"]],
             "x/y/z [1] {b} %20.csv": [["id", "published_date", "public_post_comments", "url"],
                                       ["7", "2026-04-02 00:00:00", "NA", "007"]],
             "links/part": [["public_post_comments", "url"], ["", "u3"]],
             "new feed/only a header.csv": [["url", "other"]], "empty.csv": []}
    expected = {("u1", text, "2026/03/01"): 2, ("007", "NA", "2026/04/02"): 1, ("u3", None, None): 1}
    for folder in ("first", "second/moved"):
        for name, rows in files.items():
            path = os.path.join(scratch, "in", folder, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            out = io.StringIO()
            csv.writer(out, lineterminator="\n").writerows(rows)
            with open(path, "w", newline="", encoding="utf-8") as fh:
                fh.write(out.getvalue())
        table = prefix.combine_prefix(spark, f"{scratch}/in/{folder.split('/')[0]}", f"{scratch}/out")
        assert multiset(table.collect(), table.columns) == expected
    os.makedirs(f"{scratch}/nothing")
    assert prefix.combine_prefix(spark, f"{scratch}/nothing", f"{scratch}/out").count() == 4


def test_only_a_better_version_takes_over(spark, scratch):
    good, bad = [0.0, 0.0, 0.0, 0.0, 9.0], [9.0, 0.0, 0.0, 0.0, 0.0]
    articles = spark.createDataFrame([("a",), ("b",), ("c",)], "record_key string")
    rated = spark.createDataFrame([(1, 5), (1, 5), (2, None)], "text_id long, stars int")

    def promoted(old, new):
        outputs = spark.createDataFrame(
            [("rated-1", "v1", old), ("rated-1", "v2", new), ("a", "v1", bad), ("a", "v2", good), ("a", "v2", good),
             ("b", "v1", bad), ("b", "v2", None)], "record_key string, model_version string, logits array<double>")
        got = promotion.promote(articles, outputs, rated, f"{scratch}/labels", "v1", "v2").collect()
        stored = spark.read.parquet(versions.current(spark, f"{scratch}/labels")).collect()
        return ({r.record_key: (r.old_label, r.Sentiments, r.model_version) for r in got},
                {r.record_key: r.Sentiments for r in stored})

    old = {"a": ("Negative", "Negative", "v1"), "b": ("Negative", "Negative", "v1"), "c": (None, None, None)}
    won = old | {"a": ("Negative", "Positive", "v2")}
    assert promoted(good, bad) == (old, {"a": "Negative", "b": "Negative", "c": None})
    assert promoted(good, None)[0] == old
    assert promoted(good, good) == (won, {"a": "Positive", "b": "Negative", "c": None})
    assert promoted(good, bad) == (old, {"a": "Positive", "b": "Negative", "c": None})
