"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Three patterns find credentials with a telltale form.  Other credentials are just
long random strings, which two character models tell from ordinary identifiers: a
Markov model of random strings and one of ordinary identifiers, compared by their
log-likelihood ratio.  Both learn from labelled strings; ``labelled_strings`` takes
them from the corpus, where the patterns are the labels.

Everything is a DataFrame expression.  Spark returns no match positions, so they are
summed up from the lengths of the matches and of the gaps that splitting leaves.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

# Kinds in the order in which spans with one start are listed.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {
    "assign": ASSIGN,
    "access": r"(AKIA([A-Z0-9]{16,}))",
    "hex": r"(([0-9a-f]{24,}))",
    "random": r"(?<![A-Za-z0-9+/_=-])(([A-Za-z0-9+/_=-]{20,}+))",
}
BASE = ("assign", "access", "hex")
MIN_ASSIGNED = 6      # characters of an assigned value
MIN_RATIO = 15.0      # nats by which the random model must win over a whole string
MIN_MEAN = 0.5        # and per pair of characters
BACKOFF = 20.0
_FIRST, _SIZE = 33, 94    # printable ASCII
MASK = "[secret]"


def _candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end, value) of every pattern match; positions in code points."""
    text = F.coalesce("text", F.lit(""))
    kinds = []
    for number, pattern in enumerate(PATTERNS.values()):
        kinds.append(F.when(text.rlike(pattern), F.struct(
            F.lit(number).alias("kind"), F.arrays_zip(
                F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value")).alias("hits"))))
    found = (docs.select("doc_id", F.explode(F.array_compact(F.array(*kinds))).alias("k"))
             .select("doc_id", "k.kind", F.posexplode("k.hits").alias("at", "hit"))
             .select("doc_id", "kind", "at", "hit.*").where("size IS NOT NULL"))
    so_far = Window.partitionBy("doc_id", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (found.withColumn("end", end)
            .select("doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value")
            .where((F.col("kind") != 0) | (F.length("value") >= MIN_ASSIGNED)))


def _free_strings(found: DataFrame) -> DataFrame:
    """Long strings that no pattern span touches."""
    base = F.col("kind") < len(BASE)
    by_doc = Window.partitionBy("doc_id")
    before = by_doc.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = by_doc.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("left", F.max(F.when(base, F.col("end"))).over(before))
            .withColumn("right", F.min(F.when(base, F.col("start"))).over(after))
            .where(~base & (F.coalesce("left", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("right", F.col("end")) >= F.col("end")))
            .drop("left", "right"))


def labelled_strings(found: DataFrame, free: DataFrame) -> DataFrame:
    """(value, random): matches of the patterns as random strings, others as ordinary identifiers.

    A long random string nearly always holds a digit, so only strings without one
    count as ordinary; secrets that no pattern knows stay out of both samples.
    """
    return (found.where(F.col("kind") < len(BASE)).select("value", F.lit(1).alias("random"))
            .unionByName(free.where(~F.col("value").rlike("[0-9]"))
                         .select("value", F.lit(0).alias("random"))))


def _pairs(value: str) -> Column:
    return F.regexp_extract_all(F.col(value), F.lit("(?=(..))"), F.lit(1))


def pair_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of printable characters, random over ordinary.

    ``strings`` has ``value`` and ``random`` (1 or 0).  A transition's probability
    leans on how common its second character is, by BACKOFF pseudo-counts, and that in
    turn on one count for every character; without samples all are equally likely.
    """
    counts = (strings.select("random", F.explode(_pairs("value")).alias("pair"))
              .groupBy("random", "pair").count()
              .where(F.col("pair").rlike("^[!-~]{2}$")).collect())
    seen = [[[0] * _SIZE for _ in range(_SIZE)] for _ in range(2)]
    for row in counts:
        a, b = (ord(c) - _FIRST for c in row.pair)
        seen[row.random][a][b] = row["count"]

    def logs(model: list[list[int]]) -> list[float]:
        total = sum(map(sum, model)) + _SIZE
        common = [(sum(column) + 1) / total for column in zip(*model)]
        return [math.log((n + BACKOFF * common[b]) / (sum(row) + BACKOFF))
                for row in model for b, n in enumerate(row)]

    return [r - o for o, r in zip(*map(logs, seen))]


def find_secrets(docs: DataFrame, strings: DataFrame | None = None) -> DataFrame:
    """(doc_id, kind, start, end) of every secret; ends are exclusive.

    ``docs`` needs ``doc_id`` (unique) and ``text``; a NULL text holds none.
    ``strings`` are labelled samples for the character models, by default those
    of the corpus.  Spans of different patterns may overlap; a random string is
    only added where no pattern has matched.
    """
    found = write_stage(_candidates(docs), run_dir(docs.sparkSession, "secrets"))
    free = _free_strings(found)
    ratios = pair_ratios(labelled_strings(found, free) if strings is None else strings)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    ratio = F.aggregate(_pairs("value"), F.lit(0.0), lambda total, pair: total + F.get(
        table, (F.ascii(pair) - _FIRST) * _SIZE + F.ascii(F.substring(pair, 2, 1)) - _FIRST))
    random = free.withColumn("ratio", ratio).where(
        (F.col("ratio") >= MIN_RATIO) & (F.col("ratio") >= MIN_MEAN * (F.length("value") - 1)))
    names = F.array(*map(F.lit, PATTERNS))
    return (found.where(F.col("kind") < len(BASE)).unionByName(random.drop("ratio"))
            .select("doc_id", F.get(names, F.col("kind")).alias("kind"), "start", "end"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by MASK; other rows and columns stay.

    The spans are written first: Spark then knows how few they are and need not shuffle the texts.
    """
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    joined = (find_secrets(docs)
              .withColumn("reach", F.coalesce(F.max("end").over(earlier), F.lit(0)))
              .withColumn("group", F.sum(F.when(F.col("start") > F.col("reach"), 1).otherwise(0)).over(by_start))
              .groupBy("doc_id", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans")))
    joined = write_stage(joined, f"{run_dir(docs.sparkSession, 'secrets')}/spans")
    spans = F.col("_spans")
    pieces = F.transform(spans, lambda span, i: F.substring(
        F.col("text"), (F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"]) + 1).cast("int"),
        (span["start"] - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])).cast("int")))
    last = F.element_at(spans, -1)["end"]
    rest = F.substring(F.col("text"), (last + 1).cast("int"), F.length("text"))
    masked = F.concat(F.array_join(pieces, MASK), F.lit(MASK), rest)
    return (docs.join(joined, "doc_id", "left")
            .withColumn("text", F.when(spans.isNull(), F.col("text")).otherwise(masked)).select(docs.columns))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["name"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, a digest of their spans, and all spans.

    Spans read ``kind:start:end``, by start and then in the order of PATTERNS.
    """
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.col("kind").alias("name"), "end")
    spans = find_secrets(docs).groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE),
        F.collect_list(F.when(F.col("kind").isin(*BASE), span)).alias("base"),
        F.collect_list(span).alias("all"))
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in BASE),
        F.sha2(F.coalesce(_joined(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"))


def run_secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the whole ``documents`` table."""
    return secret_report(read_table(spark, root, "documents"))
