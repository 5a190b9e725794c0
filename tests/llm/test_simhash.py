"""SimHash groups against a brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from moodlake.llm import simhash
from tests.conftest import data_root

DOCS = "doc_id long, text string, simhash string, component string"


def plain_simhash(text):
    words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(prints):
    """Smallest reachable doc_id of each document, by comparing all pairs."""
    docs = sorted(prints)
    label = {d: d for d in docs}
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(docs):
            for b in docs[i + 1:]:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_odd_texts_and_repeats(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = ["", None, " \t\n", "One", "one", "a b", "a b c", "A B C", long, long + " end",
             long.replace("word7 ", "other "), "naïve É text é here", "x\x0by z w v"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == brute_force(prints)


def test_pieces_of_long_texts_join_up(monkeypatch):
    text = " ".join(f"w{i % 97} {i}" for i in range(3000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "_PIECE", 50)
    assert simhash.simhash(text) == whole == plain_simhash(text)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("block", [7, 2000])
def test_links_keep_every_group(spark, monkeypatch, block):
    """Dense balls, chains of near fingerprints and strangers, in small and large blocks."""
    rng = np.random.default_rng(5)
    prints = {int(v) for v in rng.integers(0, 2**64, 60, dtype=np.uint64)}
    for centre in list(prints)[:4]:
        value = centre
        for _ in range(40):
            for bit in rng.integers(0, 64, rng.integers(1, 4)):
                value ^= 1 << int(bit)
            prints.add(value)
            value = centre if rng.random() < 0.6 else value
    prints = dict(enumerate(sorted(prints)))
    monkeypatch.setattr(simhash, "BLOCK", block)
    rows = [(d, p - 2**64 if p >= 2**63 else p) for d, p in prints.items()]
    edges = simhash.links(spark.createDataFrame(rows, "doc_id long, simhash long"))
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    assert {d: found.get(d, d) for d in prints} == brute_force(prints)


def test_whole_table(spark):
    rows = simhash.run_near_duplicates(spark, data_root("sf0.01")).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(
        {r.doc_id: int(r.fingerprint, 16) for r in rows})
