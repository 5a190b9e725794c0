"""Sentiment scoring expressions over five-class logits (1 to 5 stars).

The label is chosen *after* the five class probabilities are collapsed to
three: Negative = p0 + p1, Neutral = p2, Positive = p3 + p4.  Ties go to
Negative, then Neutral.  Logits that are NULL, not exactly five values, or
hold a NULL, NaN or infinite value give NULL everywhere, and the row stays.

The five values are indexed directly rather than through higher-order
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Three-way labels, in tie-break order.
LABELS = ("Negative", "Neutral", "Positive")
N_CLASSES = 5
_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _items(logits: Column) -> list[Column]:
    return [F.get(logits, i) for i in range(N_CLASSES)]


def logits_valid(logits: Column | str) -> Column:
    """True when the logits are five finite, non-NULL numbers."""
    logits = _col(logits)
    ok = logits.isNotNull() & (F.size(logits) == N_CLASSES)
    for x in _items(logits):
        ok = ok & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))
    return F.coalesce(ok, F.lit(False))


def probabilities(logits: Column | str) -> tuple[Column, Column, Column]:
    """Negative, Neutral and Positive probabilities of five logits.

    The softmax subtracts the largest logit first, so it cannot overflow.
    """
    logits = _col(logits)
    valid = logits_valid(logits)
    xs = _items(logits)
    top = F.greatest(*xs)
    es = [F.exp(x - top) for x in xs]
    total = es[0] + es[1] + es[2] + es[3] + es[4]
    ps = [e / total for e in es]
    negative = F.when(valid, ps[0] + ps[1])
    neutral = F.when(valid, ps[2])
    positive = F.when(valid, ps[3] + ps[4])
    return negative, neutral, positive


def label(negative: Column | str, neutral: Column | str, positive: Column | str) -> Column:
    """Label of the largest of three probabilities; ties to Negative, then Neutral."""
    neg, neu, pos = _col(negative), _col(neutral), _col(positive)
    return (F.when(neg.isNull() | neu.isNull() | pos.isNull(), F.lit(None).cast("string"))
            .when((neg >= neu) & (neg >= pos), F.lit(LABELS[0]))
            .when(neu >= pos, F.lit(LABELS[1]))
            .otherwise(F.lit(LABELS[2])))


def sentiment(logits: Column | str) -> Column:
    """Three-way label of five logits, NULL for invalid logits."""
    return label(*probabilities(logits))


def stars(logits: Column | str) -> Column:
    """1 + index of the largest of the five logits, the lowest index winning ties."""
    logits = _col(logits)
    xs = _items(logits)
    top = F.greatest(*xs)
    expr = F.when(xs[0] == top, F.lit(1))
    for i in range(1, N_CLASSES):
        expr = expr.when(xs[i] == top, F.lit(i + 1))
    return F.when(logits_valid(logits), expr).cast("int")


def standin_logits(text: Column | str) -> Column:
    """Deterministic stand-in for a sentiment model, checkable in SQL.

    Logit i (0 to 4) is byte i of the MD5 digest of the UTF-8 text divided by
    64; NULL or empty text gives NULL.  It says nothing about real sentiment;
    it lets the scoring path run and be verified without model weights.
    """
    text = _col(text)
    digest = F.md5(text)
    values = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("double") / F.lit(64.0)
              for i in range(N_CLASSES)]
    return F.when(text.isNotNull() & (text != ""), F.array(*values))


def _staged_probabilities(df: DataFrame, logits: Column | str) -> DataFrame:
    """Project logits, validity and maximum, then the exponentials and their
    sum, then the three probabilities, each as columns of their own, so every
    intermediate value is computed once per row."""
    staged = df.withColumn("_logits", _col(logits))
    xs = _items(F.col("_logits"))
    staged = (staged.withColumn("_valid", logits_valid("_logits"))
              .withColumn("_top", F.greatest(*xs)))
    staged = staged.withColumn("_exp", F.when(F.col("_valid"), F.array(
        *[F.exp(x - F.col("_top")) for x in xs])))
    es = [F.get(F.col("_exp"), i) for i in range(N_CLASSES)]
    staged = staged.withColumn("_sum", es[0] + es[1] + es[2] + es[3] + es[4])
    ps = [e / F.col("_sum") for e in es]
    return (staged.withColumn("_probs", F.struct((ps[0] + ps[1]).alias("n"), ps[2].alias("u"),
                                                  (ps[3] + ps[4]).alias("p")))
            .drop("_exp", "_sum", "_top"))


def with_probabilities(df: DataFrame, logits: Column | str, prefix: str = "") -> DataFrame:
    """Add Negative, Neutral and Positive probability columns computed from ``logits``."""
    staged = _staged_probabilities(df, logits)
    return (staged.withColumn(prefix + "Negative", F.col("_probs.n"))
            .withColumn(prefix + "Neutral", F.col("_probs.u"))
            .withColumn(prefix + "Positive", F.col("_probs.p"))
            .drop("_logits", "_valid", "_probs"))


def with_label(df: DataFrame, logits: Column | str, out_col: str = "Sentiments",
               stars_col: str | None = None) -> DataFrame:
    """Add the three-way label (and optionally the star rating) of ``logits``."""
    staged = _staged_probabilities(df, logits)
    out = staged.withColumn(out_col, label("_probs.n", "_probs.u", "_probs.p"))
    if stars_col:
        out = out.withColumn(stars_col, stars("_logits"))
    return out.drop("_logits", "_valid", "_probs")


def nested_probabilities(texts: Column | str) -> Column:
    """The stand-in model's three probabilities of every text in an array, in its order.

    Each step fills an array of its own, so a text is digested and its logits are
    exponentiated once however often the next step reads them.
    """
    logits = F.transform(_col(texts), standin_logits)
    return F.transform(logits, lambda x: F.struct(
        *(p.alias(name) for p, name in zip(probabilities(x), LABELS))))


def nested_labels(probs: Column) -> Column:
    """The label of every entry of ``nested_probabilities``; NULL where it has none."""
    return F.transform(probs, lambda p: label(*(p[name] for name in LABELS)))


def with_sentiment(df: DataFrame, text_col: str, out_col: str = "Sentiments",
                   logits_col: Column | None = None) -> DataFrame:
    """Add a label column right after ``text_col``; all other columns are kept.

    ``logits_col`` defaults to the stand-in scorer applied to ``text_col``.
    """
    logits = standin_logits(text_col) if logits_col is None else logits_col
    others = [c for c in df.columns if c != out_col]
    labelled = with_label(df.select(*others), logits, out_col)
    cols = []
    for name in others:
        cols.append(name)
        if name == text_col:
            cols.append(out_col)
    return labelled.select(*cols)
