"""Shards: every row once, near-equal sizes whatever is frequent, gapless slots."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodlake.llm import sharding
from moodlake.sources.tables import read_table
from tests.conftest import data_root

ROWS = "doc_id long, text string, shard string, _key string"


def dealt(spark, rows, shards):
    frame = spark.createDataFrame(rows, ROWS)
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return sharding.shard(frame, size, F.col("text"), F.col("doc_id"), shards).collect()


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hot_text_is_split_and_small_groups_stay_together(spark):
    """A third of all rows share one text; other texts come in threes."""
    rows = [(i, "hot text " * 20 if i % 3 == 0 else f"text {i // 9} {i % 3} " * 20, "clash", "clash")
            for i in range(30_000)]
    got = dealt(spark, rows, 4)
    check_slots(got)
    assert sorted(r.doc_id for r in got) == list(range(30_000))
    weight, homes = defaultdict(int), defaultdict(set)
    for r in got:
        weight[r.shard] += len(r.text) + 1
        homes[r.text].add(r.shard)
    assert set(weight) == set(range(4))
    assert max(weight.values()) < 1.02 * sum(weight.values()) / 4
    assert len(homes.pop("hot text " * 20)) > 1
    assert all(len(shards) == 1 for shards in homes.values())


@pytest.mark.parametrize("texts", [[], [None], [None, "", None, "a"], ["x" * 3_000_000, "b", "c", "é"],
                                   [None] * 500])
def test_odd_tables(spark, texts):
    got = dealt(spark, [(None if i == 1 else i, t, None, None) for i, t in enumerate(texts)], 16)
    check_slots(got)
    assert sorted(len(r.text or "") for r in got) == sorted(len(t or "") for t in texts)
    assert all(0 <= r.shard < 16 for r in got)


def test_given_table(spark):
    root = data_root("sf0.1")
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, root, "documents").collect()}
    got = sharding.run_shards(spark, root).collect()
    check_slots(got)
    weight = defaultdict(int)
    for r in got:
        text = texts.pop(r.doc_id)
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        weight[r.shard] += r.size
    assert not texts and len(weight) == 16
    fair = sum(weight.values()) / 16
    assert all(abs(w - fair) < 0.05 * fair for w in weight.values())
