"""Text digests: equal texts, odd texts, and order of likeness."""

import random

from moodlake.llm import digest


def test_likeness(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(2)]
    near = texts[0].replace(texts[0].split()[3], "new")
    rows = [(1, texts[0], texts[0]), (2, texts[0], near), (3, texts[0], texts[0][:1000] + texts[1][1000:]),
            (4, texts[0], texts[1]), (5, None, ""), (6, "", texts[0]), (7, "é", "é"), (8, "x" * 9_000_000, None)]
    frame = (spark.createDataFrame(rows, "id int, a string, b string")
             .withColumns({"da": digest.digest_column("a"), "db": digest.digest_column("b")}))
    got = {r.id: r for r in frame.withColumn("near", digest.likeness("da", "db")).collect()}
    assert got[1].near == got[5].near == got[7].near == 1.0
    assert 1 > got[2].near > got[3].near > got[4].near >= 0
    assert all(0 <= r.near <= 1 for r in got.values())
    assert len({len(r.da) for r in got.values()}) == 1


def test_counts_in_pieces(monkeypatch):
    text = " ".join(map(str, range(3000)))
    whole = digest.digest(text)
    monkeypatch.setattr(digest, "_PIECE", 1000)
    assert digest.digest(text) == whole
