"""Removed passages against a dictionary of every 50-byte string."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from moodlake.llm import repeats
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, places string, copied string"


def brute_force(texts):
    """(bytes, removed, spans, kept) per doc_id, by looking up every string."""
    owner, out = {}, {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if owner.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def result(docs):
    rows = repeats.remove_repeats(docs).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}


def test_cover_differences():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("heavy", [10, repeats.HEAVY])
def test_odd_texts(spark, monkeypatch, heavy):
    monkeypatch.setattr(repeats, "HEAVY", heavy)
    rng = random.Random(1)
    letters = "abcé\n 漢"
    passages = ["".join(rng.choices(letters, k=k)) for k in (20, 37, 49, 50, 51, 80, 200, 700)]
    texts = {1: None, 2: "", 3: "x" * 49, 4: "x" * 49, 5: "x" * 50, 6: "x" * 50, 7: "x" * 5000}
    for i in range(10, 90):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices(letters, k=rng.randrange(90)))
                 for _ in range(rng.randrange(6))]
        texts[i * 7 % 1000] = "".join(parts)
    texts[2000] = texts[max(k for k in texts if k < 1000)]
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    rows = [(k, v, "clash", "clash") for k, v in texts.items()]
    assert result(spark.createDataFrame(rows, DOCS).repartition(3)) == brute_force(texts)


def test_common_passages_do_not_fill_a_bucket(spark, monkeypatch):
    passage = "".join(random.Random(2).choices("abcdefgh", k=60))
    texts = {i: f"{passage}{i}" for i in range(1000, 1400)}
    ties = repeats._ties

    def watched(later_only):
        sort_bucket = ties(later_only)

        def sort_small_bucket(rows):
            size = sum(len(hashes or b"") for hashes in rows.column("hashes").to_pylist())
            assert size < 5 * len(texts), "one entry per document"
            return sort_bucket(rows)

        return sort_small_bucket

    monkeypatch.setattr(repeats, "_ties", watched)
    monkeypatch.setattr(repeats, "HEAVY", 10)
    assert result(spark.createDataFrame([(k, v, "", "") for k, v in texts.items()], DOCS)) == brute_force(texts)


def test_cut_documents_keep_their_columns(spark):
    long = "".join(map(chr, range(200, 400)))
    rows = [(1, long, "a", "b"), (2, "é" + long[1:] + "!", "c", "d"), (3, long, "e", "f"), (4, None, "g", "h")]
    kept = {r.doc_id: r for r in repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(kept) == {1, 2, 4} and tuple(kept[1]) == rows[0] and tuple(kept[4]) == rows[3]
    assert tuple(kept[2]) == (2, "é!", "c", "d")


def test_empty_table(spark):
    assert result(spark.createDataFrame([], DOCS)) == {}


def test_given_table(spark):
    docs = read_table(spark, data_root("sf0.01"), "documents")
    assert result(docs) == brute_force({r.doc_id: r.text for r in docs.collect()})


def test_a_bucket_is_sorted_in_little_memory():
    # Made-up strings: 400,000 hashes in one bucket, of which few occur twice.
    count, rng = 400_000, np.random.default_rng(1)
    hashes = rng.permutation(np.r_[np.arange(count - 100), np.arange(100)]).astype(np.uint64)
    doc, place = np.repeat(np.arange(count // 100), 100), np.tile(np.arange(100), count // 100)
    rows = pa.Table.from_batches([repeats._rows([
        (0, repeats._planes(hashes[a:a + 4000], 5), int(doc[a]), 0, *repeats._runs(doc[a:a + 4000], place[a:a + 4000]))
        for a in range(0, count, 4000)])])
    tracemalloc.start()
    found = repeats._ties(False)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(repeats._unpacked(r)[0]) for r in found.to_pylist()) == 200
    assert peak < 40 * count


def test_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a" * 60), (2, "b" + "a" * 60)], "doc_id long, text string")
    plan = repeats.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") + plan.count("ArrowEvalPython(") == 1, plan


def test_only_chosen_strings_are_hashed():
    # Made-up text of 4 million letters with a single shared sample.
    size = 4_000_000
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7]), pa.array(["abcdefgh" * (size // 8)]), pa.array([[np.uint32(1000).tobytes()]])],
        ["doc_id", "text", "places"])
    tracemalloc.start()
    found = [*repeats._strings(repeats.LENGTH, repeats._near_samples)(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    (_, doc, place, ids, block_at), = found
    assert place.tolist() == list(range(1001 - repeats.PERIOD, 1001)) and set(doc) == {0}
    assert ids.tolist() == [7] and block_at == 0
    assert peak < size


def test_marked_texts_do_not_stay_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    rows = [(1, "a" * 60), (2, "b" + "a" * 60)]
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(dict(rows))
    assert not [p for p in tmp_path.rglob("*") if p.name in ("marked", "samples")]
