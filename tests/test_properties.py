"""Properties: probabilities sum to one, labels follow the collapse-then-choose
rule for any logits, and results do not depend on partitioning."""

from __future__ import annotations

import math

import pytest

from hypothesis import given, settings, strategies as st

from moodlake.functions import scoring
from moodlake.operators import messages, posts
from moodlake.plans import feeds
from moodlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, multiset

FINITE = st.floats(min_value=-700, max_value=700, allow_nan=False, allow_infinity=False)


def python_label(logits):
    top = max(logits)
    es = [math.exp(x - top) for x in logits]
    total = sum(es)
    ps = [e / total for e in es]
    neg, neu, pos = ps[0] + ps[1], ps[2], ps[3] + ps[4]
    label = "Negative" if neg >= neu and neg >= pos else ("Neutral" if neu >= pos else "Positive")
    return neg, neu, pos, label, logits.index(top) + 1


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(FINITE, min_size=5, max_size=5), min_size=1, max_size=40))
def test_probabilities_and_labels_for_any_logits(spark, batch):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(batch)], "i INT, logits ARRAY<DOUBLE>")
    out = scoring.with_label(scoring.with_probabilities(df, "logits"), "logits", "label", "stars")
    rows = sorted(out.collect(), key=lambda r: r["i"])
    assert len(rows) == len(batch)
    for r, logits in zip(rows, batch):
        neg, neu, pos, label, stars = python_label(logits)
        assert r["Negative"] + r["Neutral"] + r["Positive"] == pytest.approx(1.0)
        assert abs(r["Negative"] - neg) < 1e-9 and abs(r["Positive"] - pos) < 1e-9
        if min(abs(neg - neu), abs(neg - pos), abs(neu - pos)) > 1e-12:
            assert r["label"] == label
        assert r["stars"] == stars


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=30))
def test_standin_scores_any_text(spark, texts):
    import hashlib
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(scoring.standin_logits("t")).collect()]
    for t, logits in zip(texts, got):
        if t == "":
            assert logits is None
        else:
            assert logits == [b / 64 for b in hashlib.md5(t.encode("utf-8")).digest()[:5]]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    topic = read_table(spark, root, "topic_messages")
    listings = read_table(spark, root, "post_listings")
    for parts in (1, 7):
        t = topic.repartition(parts)
        a = feeds.scored_rows(topic)
        b = feeds.scored_rows(t)
        assert_same_rows(multiset(b.collect(), a.columns), multiset(a.collect(), a.columns))
        x = posts.post_current_state(listings)
        y = posts.post_current_state(listings.repartition(parts, "listing_id"))
        assert_same_rows(multiset(y.collect(), x.columns), multiset(x.collect(), x.columns))
        d1 = messages.reject_summary(topic)
        d2 = messages.reject_summary(t)
        assert_same_rows(multiset(d2.collect(), d1.columns), multiset(d1.collect(), d1.columns))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=40)),
                          st.one_of(st.none(), st.text(alphabet=',"\r\n \\aé😀', max_size=12))),
                min_size=1, max_size=20))
def test_csv_lines_round_trip_any_text(spark, rows):
    from pyspark.sql import functions as F
    from moodlake.functions.csvdoc import csv_line, parse_csv_records
    df = spark.createDataFrame(rows, "a STRING, b STRING")
    lines = [r[0] for r in df.select(csv_line(F.col("a"), F.col("b"))).collect()]
    parsed = parse_csv_records("".join(line + "\n" for line in lines), 2)
    assert [tuple(p) for p in parsed] == [tuple(r) for r in rows]
