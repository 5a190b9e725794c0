"""Removal of passages that earlier documents already hold.

Every byte covered by a LENGTH-byte string that also starts in a document with a
smaller doc_id is removed.  Equal strings are found as in a suffix array, by
bringing suffixes into order, but block by block and only where it can matter:

1. *Cover sample.*  COVER is a difference cover modulo PERIOD: for any two
   starts i and j there is an offset below PERIOD at which both i + offset and
   j + offset are sampled positions.  Two equal LENGTH-byte strings therefore
   share a sampled string of LENGTH - PERIOD + 1 bytes.  The samples are ranked
   once, as far as it matters: held by one document, or by several.
2. *Suffix buckets.*  Only suffixes that contain a shared sample can be tied over
   LENGTH bytes.  They are dealt to buckets by a hash of those bytes, and each
   bucket is sorted on its own, so a task holds one bucket at a time.  Within a run
   of ties the smallest doc_id keeps its text.

Both steps ship packed arrays of hashes instead of a row per position.  The number of
buckets follows the size of the texts, and the suffix buckets are sorted in
PASSES goes, so that the disks hold only a part of the suffixes at a time.  Strings
are compared by 64-bit hashes.

Strings that very many documents share would pile up in one bucket.  A sample of the
documents shows which these are.  The smallest and largest doc_id that hold them are
found by partial minima and maxima, and each task then settles its own occurrences.
Whole copies of an earlier document are recognised by their digest and left out of
both steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import drop_stage, run_dir, write_stage
from moodlake.sources.tables import read_table

LENGTH = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
SAMPLE = LENGTH - PERIOD + 1
PASSES = 3
BLOCK = 1 << 22       # bytes of text whose strings are packed together
TOGETHER = 1 << 14    # strings hashed at a time, few enough for a processor's cache
BUCKET = 1 << 24      # bytes of text whose strings make up a bucket, at most about
SEEN = 2_000          # documents, about, that are searched for common strings
HEAVY = 100_000       # expected occurrences that make a string common: some 5 MB in a bucket
OFTEN = 10            # occurrences seen that such an estimate takes at least

_COVERED = np.isin(np.arange(PERIOD), COVER)
_ODD, _MIXED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACES = ["docs", "starts", "counts", "gaps"]
_BLOCK = "block_doc long, block_at long, docs binary, starts binary, counts binary, gaps binary"
_PACKED = f"bucket int, hashes binary, {_BLOCK}"


def _string_hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position in ``at`` on."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    out = np.zeros(len(at), np.uint64)
    for start in range(0, len(at), TOGETHER):
        places, part = at[start:start + TOGETHER], out[start:start + TOGETHER]
        for step in (*range(0, size - 8, 8), size - 8):
            part ^= words[places + step]
            part *= _ODD
            part ^= part >> np.uint64(32)
            part *= _MIXED
            part ^= part >> np.uint64(29)
    return out


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, byte by byte, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.tobytes()


def _unplaned(data: bytes, count: int, kind: type) -> np.ndarray:
    out = np.zeros((count, np.dtype(kind).itemsize), np.uint8)
    planes = np.frombuffer(data, np.uint8).reshape(len(data) // max(count, 1), count)
    out[:, :len(planes)] = planes.T
    return out.reshape(-1).view(kind)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; NULL counts as empty."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def _strings(size: int, candidates: Callable, turn: int = 0, turns: int = 1) -> Callable:
    """Hash the strings at the positions that ``candidates`` chooses, block by block.

    Yields hashes, rows and places of the strings, the doc_ids of the rows, and where
    in the first one the block starts.  One of ``turns`` calls returns each string,
    always the same one for equal strings.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = _text_bytes(batch.column("text"))
            chosen = candidates(batch, offsets)
            for start in range(offsets[0], offsets[-1], BLOCK):
                end = min(start + BLOCK, offsets[-1])
                at = chosen[slice(*np.searchsorted(chosen, (start, end)))]
                first = np.searchsorted(offsets, start, "right") - 1
                last = np.searchsorted(offsets, end, "left")
                bounds = offsets[first:last + 1]
                doc = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(np.searchsorted(at, bounds)))
                fits = at + size <= bounds[1:][doc]
                at, doc = at[fits], doc[fits]
                if not len(at):
                    continue
                hashes = _string_hashes(data, at, size)
                if turns > 1:
                    own = np.flatnonzero(hashes % np.uint64(turns) == turn)
                    hashes, at, doc = hashes[own], at[own], doc[own]
                    if not len(at):
                        continue
                yield hashes, doc, at - bounds[doc], ids[first:last], int(start - bounds[0])

    return blocks


def _covered(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """The sampled positions of all texts."""
    sizes = np.diff(offsets)
    pattern = np.resize(_COVERED, sizes.max(initial=0))
    return offsets[0] + np.flatnonzero(np.concatenate([pattern[:0], *(pattern[:size] for size in sizes)]))


def _near_samples(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """The positions whose strings contain a shared sample."""
    places = [np.frombuffer(b"".join(parts), np.uint32) for parts in batch.column("places").to_pylist()]
    begin = np.repeat(offsets[:-1], [len(own) for own in places])
    at = np.sort(begin + np.concatenate([np.zeros(0, np.uint32), *places]))
    start = np.maximum(begin, at - PERIOD + 1)
    start[1:] = np.maximum(start[1:], at[:-1] + 1)
    counts = at - start + 1
    return np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)


def _common_strings(texts: DataFrame, size: int, candidates: Callable, one_in: int) -> Broadcast:
    """Sorted hashes of common strings, and the smallest and largest doc_id that hold each."""
    strings = _strings(size, candidates)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, *_ in strings(batches):
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    often = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).mapInArrow(single, "hash long")
             .groupBy("hash").count().where(F.col("count") >= max(OFTEN, HEAVY // one_in)).select("hash").toArrow())
    spark = texts.sparkSession
    common = np.sort(often.column("hash").to_numpy().view(np.uint64))
    if not len(common):
        return spark.sparkContext.broadcast((common, common, common))
    shared = spark.sparkContext.broadcast(common)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, doc, _, ids, _ in strings(batches):
            at, known = _looked_up(hashes, shared.value)
            at, doc = at[known], ids[doc[known]]
            least = np.full(len(shared.value), np.iinfo(np.int64).max)
            most = np.full(len(shared.value), np.iinfo(np.int64).min)
            np.minimum.at(least, at, doc)
            np.maximum.at(most, at, doc)
            own = np.unique(at)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(least[own]), pa.array(most[own])],
                                             ["at", "least", "most"])

    found = (texts.mapInArrow(holders, "at long, least long, most long").groupBy("at")
             .agg(F.min("least").alias("least"), F.max("most").alias("most")).toArrow().sort_by("at"))
    return spark.sparkContext.broadcast(
        (common, found.column("least").to_numpy(), found.column("most").to_numpy()))


def _looked_up(hashes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash would be in ``common``, and whether it is there."""
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return at, common[at] == hashes


def _deal(strings: Callable, width: int, buckets: int, common: Broadcast, later_only: bool) -> Callable:
    """Pack strings by bucket, block by block.

    Common strings are settled here as ``_ties`` does it for the others; their places
    are dealt out by block and have no hashes.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, least, most = common.value
        for hashes, doc, place, ids, block_at in strings(batches):
            if len(known):
                at, settled = _looked_up(hashes, known)
                tied = settled & (ids[doc] > least[at] if later_only else least[at] != most[at])
                if tied.any():
                    bucket = hash((int(ids[0]), block_at)) % buckets
                    yield _rows([(bucket, None, int(ids[0]), block_at,
                                  *_runs(ids[doc[tied]].astype(np.int64), place[tied]))])
                hashes, doc, place = hashes[~settled], doc[~settled], place[~settled]
            if len(hashes):
                yield _packed(hashes, doc, place, ids, block_at, width, buckets)

    return blocks


def _runs(doc: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Places in documents, as gaps within each run of one document."""
    own = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]][:len(doc)])
    gaps = np.diff(place.astype(np.int64), prepend=0)
    gaps[own] = 0
    return (doc[own].tobytes(), place[own].astype(np.uint32).tobytes(),
            np.diff(np.r_[own, len(doc)]).astype(np.uint32).tobytes(), _planes(gaps.astype(np.uint32), 4))


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The documents and places that ``_runs`` has packed."""
    counts = np.frombuffer(row["counts"], np.uint32)
    heads = np.cumsum(counts) - counts
    walked = np.cumsum(_unplaned(row["gaps"], int(counts.sum()), np.uint32), dtype=np.int64)
    start = np.frombuffer(row["starts"], np.uint32) - walked[heads]
    return np.repeat(np.frombuffer(row["docs"], np.int64), counts), walked + np.repeat(start, counts)


def _packed(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray, ids: np.ndarray, block_at: int,
            width: int, buckets: int) -> pa.RecordBatch:
    """One row per bucket of a block, which its first document and place name."""
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
    hashes, doc, place, bucket = hashes[order], ids[doc[order]].astype(np.int64), place[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    rows = [(int(bucket[a]), _planes(hashes[a:b], width), int(ids[0]), block_at, *_runs(doc[a:b], place[a:b]))
            for a, b in zip(cuts[:-1], cuts[1:])]
    return _rows(rows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["bucket", "hashes", "block_doc", "block_at", *_PLACES])


def _buffers(rows: pa.Table) -> list[dict[str, pa.Buffer]]:
    """Rows of binary columns without copying what they hold."""
    columns = [[value.as_buffer() for value in column] for column in rows.columns]
    return [dict(zip(rows.column_names, row)) for row in zip(*columns)]


def _ties(later_only: bool) -> Callable[[pa.Table], pa.Table]:
    """Sort one bucket and keep, row by row, the places of strings that several documents hold.

    With ``later_only`` the document with the smallest doc_id is left out.
    """

    def sort_bucket(rows: pa.Table) -> pa.Table:
        settled = rows.filter(pc.field("hashes").is_null()).select(["block_doc", "block_at", *_PLACES])
        rows = rows.filter(pc.field("hashes").is_valid())
        if not rows.num_rows:
            return settled
        blocks = rows.select(["block_doc", "block_at"])
        rows = _buffers(rows.select(["hashes", *_PLACES]))
        docs = [np.frombuffer(r["docs"], np.int64) for r in rows]
        counts = [np.frombuffer(r["counts"], np.uint32) for r in rows]
        ends = np.cumsum([c.sum(dtype=np.int64) for c in counts])
        key = np.empty(ends[-1], np.uint64)
        for row, begin, end in zip(rows, [0, *ends], ends):
            key[begin:end] = _unplaned(row["hashes"], end - begin, np.uint64)
        order = np.argsort(key)
        key = key[order]
        # Most strings occur once; only the others need their documents.
        same = key[1:] == key[:-1]
        several = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        key, order = key[several], order[several]
        tied = np.zeros(ends[-1], bool)
        if len(key):
            run_ends = np.cumsum(np.concatenate(counts), dtype=np.int64)
            doc = np.concatenate(docs)[np.searchsorted(run_ends, order, "right")]
            runs = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[runs, len(key)])
            least = np.minimum.reduceat(doc, runs)
            tied[order] = (doc > np.repeat(least, sizes) if later_only
                           else np.repeat(np.maximum.reduceat(doc, runs) != least, sizes))
        found = [_runs(*(part[own] for part in _unpacked(row))) if own.any() else (b"",) * len(_PLACES)
                 for row, own in zip(rows, np.split(tied, ends[:-1]))]
        for name, column in zip(_PLACES, zip(*found)):
            blocks = blocks.append_column(name, pa.array(column, pa.binary()))
        return pa.concat_tables([settled, blocks.filter(pa.array([bool(f[0]) for f in found]))])

    return sort_bucket


def _by_document(rows: pa.Table) -> pa.Table:
    """The places of one block's documents, put together from all buckets."""
    docs, places = map(np.concatenate, zip(*map(_unpacked, rows.select(_PLACES).to_pylist())))
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order].astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    return pa.table({"doc_id": docs[cuts], "places": pa.array(
        [part.tobytes() for part in np.split(places, cuts[1:])], pa.binary())})


def _shared_places(packed: DataFrame, later_only: bool, path: str) -> DataFrame:
    """(doc_id, places): where each document holds strings that others hold too."""
    found = (packed.groupBy("bucket").applyInArrow(_ties(later_only), _BLOCK)
             .groupBy("block_doc", "block_at").applyInArrow(_by_document, "doc_id long, places binary"))
    return write_stage(found.groupBy("doc_id").agg(F.collect_list("places").alias("places")), path)


def _repeated_places(marked: DataFrame, buckets: int, one_in: int, folder: str) -> DataFrame:
    """(doc_id, places): where each document holds strings of earlier ones."""
    common = _common_strings(marked, LENGTH, _near_samples, one_in)
    parts = [_shared_places(marked.mapInArrow(_deal(_strings(LENGTH, _near_samples, turn, PASSES), 8, buckets,
                                                    common, True), _PACKED),
                            True, f"{folder}/{turn}") for turn in range(PASSES)]
    return (reduce(DataFrame.unionByName, parts).groupBy("doc_id")
            .agg(F.flatten(F.collect_list("places")).alias("places")))


def _cut(text: str | None, places: np.ndarray | None, copied: bool) -> tuple[int, int, int, bytes]:
    """(bytes, bytes removed, runs removed, what stays) of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if copied and len(data) >= LENGTH:
        return len(data), len(data), 1, b""
    if places is None or not len(places):
        return len(data), 0, 0, data
    starts = np.sort(np.frombuffer(b"".join(places), np.uint32).astype(np.int64))
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    begins, ends = starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]] + LENGTH
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
    return len(data), len(data) - len(kept), len(begins), kept


def _cut_column(whole: bool) -> Callable[[pd.Series, pd.Series, pd.Series], pd.DataFrame]:
    """``_cut`` for Spark; with ``whole`` without the characters that a cut has split."""

    def cut(text: pd.Series, places: pd.Series, copied: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([_cut(*row) for row in zip(text, places, copied)],
                           columns=["n_bytes", "n_removed", "n_spans", "kept"])
        if whole:
            out["kept"] = out["kept"].map(lambda data: data.decode("utf-8", "ignore").encode())
        return out

    return cut


def _cut_documents(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``docs`` with a struct ``_cut``: n_bytes, n_removed, n_spans, kept (``whole``
    characters only, if asked for)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    texts = docs.select("doc_id", "text")
    digests = write_stage(texts.where("text IS NOT NULL")
                          .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size")),
                          f"{folder}/digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = write_stage(digests.join(first.where("n > 1").drop("n"), "digest").where("doc_id > first")
                         .select("doc_id", F.lit(True).alias("_copied")), f"{folder}/copies")
    held = digests.agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    one_in = held.texts // SEEN + 1
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), held.bytes // BUCKET + 1)
    texts = texts.join(copies, "doc_id", "left_anti")
    common = _common_strings(texts, SAMPLE, _covered, one_in)
    samples = texts.mapInArrow(_deal(_strings(SAMPLE, _covered), 5, buckets, common, False), _PACKED)
    shared = _shared_places(samples, False, f"{folder}/samples")
    marked = write_stage(texts.join(shared, "doc_id"), f"{folder}/marked")
    drop_stage(spark, f"{folder}/samples")
    places = _repeated_places(marked, buckets, one_in, f"{folder}/suffixes")
    drop_stage(spark, f"{folder}/marked")
    repeated = places.withColumnRenamed("places", "_places").join(copies, "doc_id", "full")
    cut = F.pandas_udf(_cut_column(whole), "n_bytes long, n_removed long, n_spans long, kept binary")
    # Marked nondeterministic so that a filter on the result does not cut every text again,
    # in Python workers of its own.
    cut = cut.asNondeterministic()
    return docs.join(repeated, "doc_id", "left").select(
        *(docs[c] for c in docs.columns),
        cut("text", "_places", F.coalesce("_copied", F.lit(False))).alias("_cut"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document.

    ``kept`` holds the remaining UTF-8 bytes.  ``docs`` needs ``doc_id`` (unique)
    and ``text``; NULL counts as empty, texts under LENGTH bytes stay whole, and
    repeats within one document stay.
    """
    return _cut_documents(docs.select("doc_id", "text")).select("doc_id", "_cut.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents left empty by it go.

    Characters that a cut has split are dropped.  Untouched texts, NULL included,
    and all other columns stay as they are.
    """
    text = F.when(F.col("_cut.n_removed") == 0, F.col("text")).otherwise(F.col("_cut.kept").cast("string"))
    return (_cut_documents(docs, whole=True).where("_cut.n_removed = 0 OR _cut.n_removed < _cut.n_bytes")
            .withColumn("text", text).select(docs.columns))


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each text of the whole ``documents`` table, as a digest."""
    return (remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
