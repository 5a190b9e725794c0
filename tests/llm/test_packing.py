"""Packed sequences: every id once, no gaps, and the source mixture in every window."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodlake.llm import packing, vocabulary
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, source string, ids string, length string"


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(vocabulary.vocabulary_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, texts, plain):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        ids, at = plain(text), 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            own = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(own)), doc_id
            at += r.length
        assert at == len(ids)
    for number in range(len(by_sequence)):
        at = 0
        for r in sorted(by_sequence[number], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 2048 or number == len(by_sequence) - 1


def test_odd_texts(spark, plain, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_DOCS", 3)
    monkeypatch.setattr(packing, "BUCKET_ROUNDS", 2)
    texts = [None, "", " ", "a  b", "a \n b\n\n  c ", "<|endoftext|> it's 12 é漢😀", "a <|endoftext|><|endoftext|>b  <|endoftext|> c", "x  y", " lead", "tail ",
             "word " * 9000, "word " * 9000, "tab\t tab", "\n\n\n"]
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    check(packing.pack(spark.createDataFrame(rows, DOCS), vocabulary.vocabulary_path()).collect(),
          dict(enumerate(texts)), plain)


def test_windows_keep_the_mixture(spark):
    """One source holds two thirds of the tokens, in documents of uneven length."""
    rng = np.random.default_rng(3)
    source = rng.choice(["a", "a", "a", "a", "b", "c"], 6000)
    sizes = [(i, str(s), int(n)) for i, (s, n) in enumerate(zip(source, rng.integers(1, 900, 6000)))]
    held = {s: sum(n for _, o, n in sizes if o == s) for s in "abc"}
    names = {i: s for i, s, _ in sizes}
    sent, total, windows = defaultdict(int), 0, defaultdict(Counter)
    frame = spark.createDataFrame(sizes, "doc_id long, source string, tokens long")
    for r in sorted(packing.plan_pieces(frame).collect(), key=lambda r: (r.sequence_id, r.offset)):
        sent[names[r.doc_id]] += r.length
        total += r.length
        for s in "abc":
            assert abs(sent[s] - total * held[s] / sum(held.values())) < packing.WINDOW
        windows[r.sequence_id][names[r.doc_id]] += r.length
    *full, _ = windows.values()
    for window in full:
        for s in "abc":
            assert abs(window[s] - packing.WINDOW * held[s] / sum(held.values())) <= 2 * packing.PACKET
    mixed = packing.plan_pieces(frame, {"a": 1.0, "b": 1.0}).where("sequence_id < 200").collect()
    share = {s: sum(r.length for r in mixed if names[r.doc_id] == s) / (200 * 2048) for s in "abc"}
    assert all(abs(v - 1 / 3) < 0.02 for v in share.values())


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), vocabulary.vocabulary_path()).count() == 0


def test_given_table(spark, plain):
    root = data_root("sf0.01")
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    check(packing.run_pack(spark, root).collect(), texts, plain)
