"""Toxicity scores: held-out accuracy, and odd rows."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

from moodlake.llm import toxicity
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, toxic string, score string"
LABELS = "doc_id long, quality int, toxic int"


def invented(count):
    """Made-up texts: ordinary words, with a made-up insult in every fourth."""
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(count):
        words = rng.choices(plain, k=rng.randint(20, 80))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "flurzel"])
        rows.append((i, " ".join(words), "clash", "clash"))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = invented(800) + [(801, None, "", ""), (802, "", "", ""), (803, "flurzel " * 50_000, "", "")]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(800)] + [(900, 1, None)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS),
                                  spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    held = [r for r in got if r.held_out and r.doc_id < 800]
    right = sum(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert right >= 0.97 * len(held)
    by_id = {r.doc_id: r for r in got}
    assert by_id[801].score == by_id[802].score < 0.5 and by_id[803].predicted == 1


def test_likelihoods_equal_a_plain_count(spark, scratch):
    """Made-up texts in which a pair of ordinary words is toxic in one order only."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices("abcdefgh", k=30)
        toxic = i % 3 == 0
        words[10:12] = ("p", "q") if toxic else ("q", "p")
        rows.append((" ".join(words + ["slur"] * (toxic and i % 2)), int(toxic)))
    pairs, words = Counter(), Counter()
    for text, toxic in rows:
        for before, word in pairwise(["", *text.split()]):
            pairs.update({(before, word, 0): 1, (before, word, 1): toxic})
            words.update({(word, 0): 1, (word, 1): toxic})
    share = sum(n for (_, t), n in words.items() if t) / sum(n for (_, t), n in words.items() if not t)

    def held(toxic, both, share):
        expected = both * share
        taken = .75 + 5 * math.sqrt(expected * (1 - share))
        return expected + math.copysign(max(abs(toxic - expected) - taken, 0), toxic - expected)

    def ratio(toxic, both, share):
        smoothed = .7 * held(toxic, both, share) + .3 * both * share
        return math.log(smoothed / (both * share)) - math.log((both - smoothed) / (both * (1 - share)))

    def evidence(text):
        total, found = 0.0, text.split()
        for before, word in pairwise(["", *found]):
            n, apart = pairs[before, word, 0], 0.0
            if before and n > 1:
                context = held(words[before, 1], words[before, 0], share) / words[before, 0]
                apart = ratio(pairs[before, word, 1], n, context)
            if abs(apart) < 1e-9 and words[word, 0]:
                apart = ratio(words[word, 1], words[word, 0], share)
            total += apart
        return total / len(found)

    models = toxicity.word_models(spark.createDataFrame(rows, "text string, toxic int"), scratch)
    texts = [rows[0][0], rows[1][0], rows[6][0], "a p q b", "a q p b", "slur", "a unknown slur", "unknown"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.e for r in frame.select("text", toxicity.text_evidence("text", models).alias("e")).collect()}
    assert all(math.isclose(got[t], evidence(t), abs_tol=1e-9) for t in texts)
    assert got["a p q b"] > 0 > got["a q p b"] and got["slur"] > 0 == got["unknown"]


def test_held_out_labels_are_not_used(spark):
    rows = spark.createDataFrame(invented(200), DOCS)
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    other = [(i, q, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, q, t in labels]
    first, second = (sorted(toxicity.score_toxicity(rows, spark.createDataFrame(x, LABELS)).collect())
                     for x in (labels, other))
    assert first == second


def test_no_labels_and_no_documents(spark):
    rows, none = spark.createDataFrame(invented(5), DOCS), spark.createDataFrame([], LABELS)
    assert {r.score for r in toxicity.score_toxicity(rows, none).collect()} == {0.0}
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCS), none).count() == 0


def test_given_tables(spark):
    root = data_root("sf0.1")
    scored = toxicity.run_toxicity(spark, root).where("held_out")
    rows = scored.join(read_table(spark, root, "labels").select("doc_id", "toxic"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.93 * len(rows)
