"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits: every 3-word shingle is hashed and each bit takes the
majority vote of the hashes.  Documents whose fingerprints differ in at most
three bits are linked, and linked documents form groups.

Links are found by the pigeonring principle.  Seen as a ring of four 16-bit
segments, two fingerprints within three bits have a segment from which every
chain of 1, 2, 3 and 4 consecutive segments holds at most 0, 1, 2 and 3
differences.  The first two budgets become a join key: the first segment whole,
and three of the second segment's four nibbles (one stray bit spoils only one
nibble).  That makes 16 keys of 28 bits per fingerprint.  The longer chains then
prune the pairs of a key before the full distance is taken.

Equal fingerprints are merged first.  A key held by many fingerprints is cut into
blocks whose pairs of blocks are compared in separate tasks; each task returns a
spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from moodlake.operators.components import connected_components
from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BLOCK = 2000          # fingerprints per block of a key that many share
_PIECE = 1 << 20      # bytes of text split into words at a time
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded piece at a time."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end + 1


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 when it has no words."""
    votes, total, kept = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest

    def count(shingles: list[bytes]) -> None:
        nonlocal total
        hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        np.add(votes, bits.sum(axis=0, dtype=np.int64), out=votes)
        total += len(shingles)

    for words in _words((text or "").encode("utf-8", "surrogatepass").lower()):
        kept += words
        if len(kept) >= size:
            count([b" ".join(s) for s in zip(*(kept[i:] for i in range(size)))])
            kept = kept[len(kept) - size + 1:]
    if not total and kept:
        count([b" ".join(kept)])
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


@F.pandas_udf(LongType())
def _simhash_column(texts: pd.Series) -> pd.Series:
    values = np.fromiter((simhash(t) for t in texts), np.uint64, len(texts))
    return pd.Series(values.view(np.int64))


def _keys(fingerprint: str) -> F.Column:
    """The 16 join keys: rotation and spoiled nibble in the low bits, 28 bits above."""
    value, keys = F.col(fingerprint), []
    for turn in range(4):
        ring = value if not turn else F.shiftleft(value, 16 * turn).bitwiseOR(
            F.shiftrightunsigned(value, 64 - 16 * turn))
        for nibble in range(4):
            mask = 0xFFFFFFFF00000000 & ~(0xF << (32 + 4 * nibble))
            keys.append(ring.bitwiseAND(F.lit(mask - (1 << 64))).bitwiseOR(F.lit(4 * turn + nibble)))
    return F.array(*keys)


def _close(a: np.ndarray, b: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
    """Positions of pairs within MAX_DISTANCE; chains of segments are tried first."""
    shift = np.asarray(turn, np.uint64) * np.uint64(16)
    apart = a ^ b
    ring = (apart << shift) | np.where(shift > 0, apart >> ((np.uint64(64) - shift) % np.uint64(64)),
                                       np.uint64(0))
    left = np.arange(len(ring))
    for segments, budget in ((2, 1), (3, 2), (4, MAX_DISTANCE)):
        chain = ring[left] >> np.uint64(64 - 16 * segments)
        left = left[np.bitwise_count(chain) <= budget]
    return left


def _forest(prints: np.ndarray, turn: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect one block: each search step looks only at what is not reached yet."""
    unseen = np.arange(len(prints))
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            at = queue.pop()
            near = _close(prints[unseen], prints[at], turn)
            if len(near):
                found = unseen[near]
                yield at, found
                queue.extend(found)
                unseen = np.delete(unseen, near)


def _link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within runs of equal (key, cell); the input comes sorted by them."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (batch["key"] == batch["key"].iloc[-1]) & (batch["cell"] == batch["cell"].iloc[-1])
        rest = batch[last]
        yield _links(batch[~last])
    if rest is not None:
        yield _links(rest)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    key, cell = rows["key"].to_numpy(), rows["cell"].to_numpy()
    prints, docs = rows["simhash"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
    turns = (key & 15) >> 2
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])][:len(key)])
    sizes = np.diff(np.r_[starts, len(key)])
    a, b = [], []
    pairs = starts[sizes == 2]
    near = pairs[_close(prints[pairs], prints[pairs + 1], turns[pairs])]
    a.append(docs[near])
    b.append(docs[near + 1])
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        own = docs[start:start + size]
        for at, found in _forest(prints[start:start + size], int(turns[start])):
            a.append(np.full(len(found), own[at]))
            b.append(own[found])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within MAX_DISTANCE of each other.

    ``prints`` holds distinct fingerprints ``simhash`` with a ``doc_id`` each.
    """
    keyed = prints.select("doc_id", "simhash", F.explode(_keys("simhash")).alias("key"))
    shared = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (
        F.least(other, F.col("own")) * F.col("blocks") + F.greatest(other, F.col("own"))))
    members = (keyed.join(shared, "key").withColumn("own", own)
               .select("key", F.explode(cells).alias("cell"), "simhash", "doc_id"))
    return (members.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInPandas(_link_batches, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    A NULL text counts as empty; texts without words share fingerprint zero and
    are linked like any others.  ``component_id`` is the group's smallest
    doc_id, the document itself when it has no near copy.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    prints = write_stage(docs.select("doc_id", _simhash_column("text").alias("simhash")),
                         f"{folder}/prints")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(links(distinct)).withColumnRenamed("node", "doc_id")
    by_print = (distinct.join(groups, "doc_id", "left")
                .select("simhash", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(by_print, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
