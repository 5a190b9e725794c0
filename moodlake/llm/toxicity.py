"""Toxicity scores from class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary text, give each word a likelihood after the word
before it.  Both are counted from labelled documents and smoothed alike.  A count is
discounted towards what the shared counts of both classes lead to expect, by its
sampling error and a constant; a pair of words expects the share of its first word.  What
is taken, and a fixed part of the rest, is left to the shared counts.  Where a pair tells
the classes no further apart, both models back off to the word alone, and where that says
nothing either, to the shared counts, which are the same for both.  So rare expressions
are smoothed away instead of guessed from.

A document's evidence is the difference of its two log-likelihoods per word.  A logistic
curve, fitted on labelled documents that the models have not counted, turns it into a
score.  Only words and pairs that tell the classes apart are sent to the tasks, and no
text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import drop_stage, run_dir, write_stage
from moodlake.sources.tables import read_table

DISCOUNT = 0.75       # occurrences taken from each difference to the expected count
ERRORS = 5.0          # sampling errors taken besides
REPEATED = 2          # a pair seen less often always backs off to its word
BACKOFF = 0.3         # part of the rest that both models leave to the shared counts
FIT_DOCUMENTS = 1_000_000  # labelled documents counted at most, which bounds the models
FOLDS = 5             # labels of fold 0 are never read
CURVE = 8             # one in so many of the other labelled documents fits the curve, the rest are counted
TOGETHER = 500        # texts whose words a task counts at a time
_WORD = re.compile(r"\w+")


def fold(doc_id: str = "doc_id") -> F.Column:
    """The fold of a document, fixed by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def _pairs(text: str | None) -> np.ndarray:
    """One number per word: the hash of the word before it (0 at the start), then its own.

    Hashes have 32 bits, so few words in a billion are taken for a given other one.
    """
    words = np.fromiter((crc32(w.encode()) for w in _WORD.findall(text.lower())) if text else (), np.int64)
    pairs = words.copy()
    pairs[1:] |= words[:-1] << 32
    return pairs


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of word pairs in toxic and in all texts, added up over a few texts."""
    for batch in batches:
        for start in range(0, len(batch), TOGETHER):
            part = batch.iloc[start:start + TOGETHER]
            found = [_pairs(text) for text in part["text"]]
            if sum(map(len, found)):
                toxic = np.repeat(part["toxic"].to_numpy(), list(map(len, found)))
                pair, place = np.unique(np.concatenate(found), return_inverse=True)
                yield pd.DataFrame({"pair": pair, "t": np.bincount(place, toxic).astype(np.int64),
                                    "n": np.bincount(place)})


def discounted(toxic: Column, both: Column, share: Column | float) -> Column:
    """The part of ``both`` classes' occurrences held to be toxic: their ``toxic`` count,
    moved towards the expected ``share``."""
    expected = both * share
    apart = toxic - expected
    taken = ERRORS * F.sqrt(expected * (1 - share)) + DISCOUNT
    return expected + F.signum(apart) * F.greatest(F.abs(apart) - taken, F.lit(0.0))


def _evidence(toxic: Column, both: Column, share: Column | float) -> Column:
    """Log-likelihood in toxic text less that in ordinary text, 0 where counts say nothing."""
    expected = both * share
    smoothed = (1 - BACKOFF) * discounted(toxic, both, share) + BACKOFF * expected
    told_apart = F.abs(smoothed - expected) > 1e-9 * both
    return F.when(told_apart, F.log(smoothed / expected) - F.log((both - smoothed) / (both - expected))).otherwise(0.0)


def word_models(labelled: DataFrame, folder: str) -> DataFrame | None:
    """(key, evidence) of the words and word pairs that tell toxic from ordinary text, or
    None without text of both classes.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  A word's key is its hash, a pair's
    holds both hashes as ``_pairs`` gives them.
    """
    pairs = write_stage(labelled.select("text", "toxic").mapInPandas(_count, "pair long, t long, n long")
                        .groupBy("pair").agg(F.sum("t").alias("t"), F.sum("n").alias("n")), f"{folder}/pairs")
    words = write_stage(pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("word"))
                        .agg(F.sum("t").alias("t"), F.sum("n").alias("n")), f"{folder}/words")
    total = words.agg(F.sum("t").alias("t"), F.sum("n").alias("n")).first()
    if not total.t or total.t == total.n:
        return None
    share = total.t / total.n
    alone = words.select(F.col("word").alias("key"), _evidence(F.col("t"), F.col("n"), share).alias("evidence"))
    before = words.select(F.col("word").alias("_before"),
                          (discounted(F.col("t"), F.col("n"), share) / F.col("n")).alias("_share"))
    together = (pairs.where(F.col("n") >= REPEATED).hint("merge")
                .join(before, F.shiftrightunsigned("pair", 32) == F.col("_before"))
                .where("_share > 0 AND _share < 1")
                .select(F.col("pair").alias("key"), _evidence(F.col("t"), F.col("n"), F.col("_share")).alias("evidence")))
    return alone.unionByName(together).where("evidence != 0")


def text_evidence(text: str, models: DataFrame) -> Column:
    """Evidence per word of a text column; none for NULL and empty texts."""
    rows = models.toPandas().sort_values("key")
    keys, values = np.append(rows["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(rows["evidence"], 0.0)

    def look_up(wanted: np.ndarray) -> np.ndarray:
        place = np.searchsorted(keys, wanted)
        return np.where(keys[place] == wanted, values[place], 0.0)

    def weigh(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            pairs = _pairs(text)
            if len(pairs):
                together = look_up(pairs)
                out[i] = np.where(together != 0, together, look_up(pairs & 0xFFFFFFFF)).mean()
        return pd.Series(out)

    return F.pandas_udf(weigh, "double")(text)


def _fit_curve(rows: list) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over counted (position, toxic) rows."""
    x = np.array([[1.0, r.position] for r in rows])
    y, n = np.array([r.toxic for r in rows], float), np.array([r["count"] for r in rows], float)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - 1e-3 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def _predicted(docs: DataFrame, score: F.Column) -> DataFrame:
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The models count all labelled documents that are theirs, or an even sample of about
    ``fit_documents`` if there are more.

    ``labels`` has ``doc_id`` and ``toxic``; rows with NULL there are no labels,
    and labels of held-out documents (fold 0) are never read.  ``docs`` needs
    ``doc_id`` (unique) and ``text``; NULL and empty texts hold no evidence and get the
    curve's lowest score.  Without labels of both classes every score is 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    known = labels.where(F.col("toxic").isin(0, 1) & (fold() != 0)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(CURVE)) == 0).alias("curve"))
    texts = docs.select("doc_id", "text")
    part = min(1.0, fit_documents / max(1, known.count()))
    counted = known.where(~F.col("curve") & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)))
    # At most about ``fit_documents`` ids and labels, so the texts can stay where they are.
    models = word_models(texts.join(F.broadcast(counted.select("doc_id", "toxic")), "doc_id"), folder)
    if models is None or models.isEmpty():
        return _predicted(texts, F.lit(0.0))
    position = F.log1p(F.greatest(text_evidence("text", models), F.lit(0.0)) * 100)
    for counts in ("pairs", "words"):
        drop_stage(spark, f"{folder}/{counts}")
    placed = write_stage(texts.select("doc_id", position.alias("position")), f"{folder}/evidence")
    seen = (placed.join(known.where("curve"), "doc_id")
            .groupBy(F.round("position", 2).alias("position"), "toxic").count().collect())
    if len({r.toxic for r in seen}) < 2:
        return _predicted(placed, F.lit(0.0))
    start, slope = _fit_curve(seen)
    return _predicted(placed, 1 / (1 + F.exp(-(F.lit(start) + F.lit(slope) * F.col("position")))))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
