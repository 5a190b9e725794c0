"""Token totals by source, language and tokenizer, kept up to date by changes alone.

A batch of changes is reduced to signed sums per group before it is stored, so totals
never need the documents again.  Committing a batch again, after a crash or by mistake,
changes nothing: each attempt writes rows of its own and says on each how many it
has; totals use the first complete attempt of each batch, also if a later one differs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.vocabulary import token_ids
from moodlake.streaming.common import read_parquet_or_none

GROUP = ["source", "lang", "tokenizer"]
_STORED = ("source string, lang string, tokenizer string, documents long, tokens long, "
           "groups long, batch string, attempt string")


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every document; NULL texts have none."""
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                       (F.octet_length(token_ids("text", vocabulary)) / 4).cast("long").alias("tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away; ``counts`` as they were added."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, also where the group changes."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of signed changes to the totals kept in ``folder``, once for each name."""
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums = sums.persist()
    # Attempts sort by when they were written.
    groups, attempt = sums.count(), f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    (sums.withColumns({"groups": F.lit(groups), "batch": F.lit(batch), "attempt": F.lit(attempt)})
     .write.mode("append").parquet(folder))
    sums.unpersist()


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches.

    Groups without documents are left out; NULL is a group like any other.  A folder
    without commits has no rows.
    """
    if read_parquet_or_none(spark, folder) is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    rows = spark.read.schema(_STORED).parquet(folder)
    whole = (rows.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("found"), F.max("groups").alias("groups"))
             .where("found = groups").groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (rows.join(whole, ["batch", "attempt"]).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
