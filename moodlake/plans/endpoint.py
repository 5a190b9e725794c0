"""Answers to scoring requests that carry a whole CSV document in their body.

A request is answered row by row where it lies: its records are scored inside an array,
in order, so nothing is shuffled and one bad request leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions import codec, scoring
from moodlake.functions.csvdoc import csv_names, csv_records
from moodlake.plans.feeds import TEXT_COLUMN

CSV = "text/csv"
ACCEPTED = ("application/json", CSV)  # labels as a list, or probabilities as CSV columns


def answer_requests(requests: DataFrame, accept: str = "application/json") -> DataFrame:
    """(request_key, status, n_rows, labels) of every request, or its ``probabilities``
    (Negative, Neutral, Positive) in place of the labels when CSV is asked for.

    ``requests`` has ``request_key``, ``content_type`` and ``body`` (binary).  A body of
    another type than ``text/csv``, one that is not a UTF-8 CSV document with a header,
    or one without the text column has status ``error`` and no results.  A record with
    an empty text has a NULL label.  Any other ``accept`` is an error before any work.
    """
    if accept not in ACCEPTED:
        raise ValueError(f"unsupported output type {accept!r}; use one of {ACCEPTED}")
    readable = F.coalesce((F.col("content_type") == CSV) & codec.utf8_valid("body"), F.lit(False))
    documents = (requests.select("request_key", F.when(readable, codec.body_text("body")).alias("text"))
                 .withColumn("header", F.substring_index("text", "\n", 1))
                 .withColumn("names", csv_names(F.col("header")))
                 .withColumn("place", F.array_position("names", TEXT_COLUMN))
                 .withColumn("rest", F.when(F.col("place") > 0, F.expr("substr(text, length(header) + 2)")))
                 .withColumn("records", csv_records(F.col("rest"), F.size("names"))))
    texts = F.transform("records", lambda r: F.get(r, F.col("place").cast("int") - 1))
    scored = (documents.select("request_key", texts.alias("texts"))
              .withColumn("probabilities", scoring.nested_probabilities("texts")))
    result = (F.col("probabilities") if accept == CSV
              else scoring.nested_labels(F.col("probabilities")).alias("labels"))
    return scored.select(
        "request_key", F.when(F.col("texts").isNull(), F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.when(F.col("texts").isNotNull(), F.size("texts")).alias("n_rows"), result)
