"""SentencePiece ids: best score over the uncut text, and exact round trips."""

import random

import numpy as np
import pytest

from moodlake.llm import pieces
from moodlake.llm.vocabulary import vocabulary_path
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, chunk string, ids string"
MODEL = vocabulary_path("piece_bpe_32k.model")


def total(known, ids):
    """Summed score of the ids; each run of bytes of one character costs one unknown."""
    text, score, at = {i: s for s, i in known.scores.values()}, 0.0, 0
    while at < len(ids):
        if ids[at] in text:
            score += text[ids[at]]
            at += 1
        else:
            first = known.bytes.index(ids[at])
            at += 1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4
            score += known.unknown
    return score


@pytest.mark.parametrize("chunk", [40, 1 << 16])
def test_chunks_make_no_difference(spark, monkeypatch, chunk):
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces ", "a\nb\tc", "▁ é漢😀 x", "internationalization" * 30,
             "the quick brown fox " * 20, "".join(rng.choices("abcdefg", k=500)), "x" * 39, "x" * 40, "漢" * 90,
             " " * 100, " ".join("".join(rng.choices("etaoin", k=rng.randint(1, 60))) for _ in range(60))]
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    docs = spark.createDataFrame([(i, t, "c", "c") for i, t in enumerate(texts)], DOCS)
    encoded = pieces.encode(docs, MODEL).cache()
    known, ids = pieces.pieces(MODEL), {}
    for r in sorted(encoded.collect(), key=lambda r: (r.doc_id, r.chunk)):
        assert r.restored
        ids.setdefault(r.doc_id, []).extend(r.ids)
    for i, text in enumerate(texts):
        shown = " " + (text or "")
        assert total(known, ids[i]) == pytest.approx(known.paths(shown, len(shown))[0][-1])
    assert {r.doc_id: r.text for r in pieces.decode(encoded, MODEL).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_no_segmentation_scores_better(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 5)
    known, rng = pieces.Pieces(MODEL), random.Random(3)

    def scores(text):
        """Scores of all segmentations of a short text."""
        if not text:
            yield 0.0
        for end in range(1, len(text) + 1):
            own = known.scores.get(text[:end], (known.unknown,))[0] if end == 1 or text[:end] in known.scores else None
            if own is not None:
                yield from (own + rest for rest in scores(text[end:]))

    words = ["".join(rng.choices(" theinrsé漢😀", k=rng.randint(1, 9))) for _ in range(60)]
    for word in words * 2:
        assert total(known, np.frombuffer(known.encode(word), "<i4").tolist()) == pytest.approx(max(scores(word)))


def test_matrices_multiply_associatively():
    known, text = pieces.pieces(MODEL), " internationalization" * 3 + "abcdefabcdef" * 9
    reach = known.reach

    def matrix(a, b):
        return known.transfer(text[a:b + reach - 1], b - a)

    def product(a, b):
        return (a[:, :, None] + b[None]).max(axis=1)

    a, b, c = matrix(0, 50), matrix(50, 90), matrix(90, len(text))
    assert np.allclose(product(product(a, b), c)[0], product(a, product(b, c))[0])


def test_tables(spark):
    assert pieces.encode(spark.createDataFrame([], DOCS), MODEL).count() == 0
    root = data_root("sf0.01")
    rows = pieces.run_encode(spark, root).collect()
    assert all(r.restored for r in rows)
    assert {r.doc_id for r in rows} == {r.doc_id for r in read_table(spark, root, "documents").collect()}
