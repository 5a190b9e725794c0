"""Merkle manifests against a plain tree built level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest

from moodlake.llm import manifest

ROWS = "doc_id long, lang string, text string, digest string, tree string, place string"
FIELDS = ["doc_id", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """Root of ``digests`` and the digests beside each one's path, level by level."""
    beside, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for i, place in enumerate(at):
            beside[i] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], beside


def expected(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, h(field(doc_id), field(text))))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = [tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in langs]
    root, above = tree([subroot for subroot, _ in below])
    return {(doc_id if known else None, leaf, subroot, root, h(*proof, *rest))
            for lang, (subroot, beside), rest in zip(langs, below, above)
            for (known, doc_id, leaf), proof in zip(sorted(groups[lang]), beside)}


@pytest.mark.parametrize("levels", [1, 3, 11])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    """Groups of many sizes, NULL and empty values, repeated rows, a very long text."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {"a": 70, "b": 1, None: 9, "": 2, "é": 17, "z": 8}
    rows = [(i * 3 % 101 + 1000 * n, lang, None if i == 3 else "" if i == 4 else f"text {i}é", "c", "c", "c")
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "a", None, "c", "c", "c"), (5, "a", "long " * 100_000, "c", "c", "c"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, ROWS)
    got = manifest.manifest(docs, "doc_id", "lang", FIELDS)
    got = got.withColumn("proof_sha256", manifest.proof_digest("proof"))
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got.collect()} == expected(rows)
    assert got.count() == len(rows)


def test_changed_and_missing_rows_are_found(spark):
    rows = [(i, f"l{i % 3}", f"text {i}", "c", "c", "c") for i in range(50)]
    stored = manifest.manifest(spark.createDataFrame(rows, ROWS), "doc_id", "lang", FIELDS)
    changed = [(i, g, t + "!" if i == 7 else t, *c) for i, g, t, *c in rows if i != 8]
    checked = manifest.verify(stored, spark.createDataFrame(changed, ROWS), "doc_id", FIELDS).collect()
    assert {r.doc_id for r in checked if not r.verified} == {7, 8}
    assert {r.doc_id for r in checked if r.folded_root is None} == {8}


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], ROWS), "doc_id", "lang", FIELDS).count() == 0
