"""Start the jobs that storage notifications call for, in order.

The routing table maps each notification to a job list (see
``moodlake.operators.storage``).  The distinct job lists are few and fixed by
the routing rules, so they are read to the Spark driver and the jobs run in an
order that keeps every feed's cleaning before combining and combining before
scoring; each job runs once however many notifications asked for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import storage
from moodlake.plans import feeds

JOB_ORDER = ("news_clean", "post_clean", "combine_feeds_clean", "score_and_publish")


def default_jobs(out_dir: str | None = None) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Each job works on what the earlier ones published in the same output folder."""
    steps = {"news_clean": feeds.run_news_clean, "post_clean": feeds.run_post_clean,
             "combine_feeds_clean": feeds.combine_cleaned,
             "score_and_publish": feeds.score_combined}
    return {name: partial(step, out_dir=out_dir) for name, step in steps.items()}


def jobs_to_start(dispatched: DataFrame) -> list[str]:
    """The jobs started events call for, each once, in dependency order."""
    lists = (dispatched.where(F.col("status") == "started")
             .select(F.explode("jobs").alias("job")).distinct().collect())
    wanted = {r["job"] for r in lists}
    unknown = wanted - set(JOB_ORDER)
    if unknown:
        raise ValueError(f"unknown jobs {sorted(unknown)}")
    return [j for j in JOB_ORDER if j in wanted]


def start_dispatched_jobs(spark: SparkSession, root: str, events: DataFrame,
                          jobs: dict[str, Callable[[SparkSession, str], DataFrame]] | None = None
                          ) -> list[str]:
    """Route ``events`` and run the jobs they call for; returns the jobs run.

    Rejected events (unknown buckets or keys) are only reported in the routing
    table; they never fail the run.
    """
    registry = jobs or default_jobs()
    ran = []
    for name in jobs_to_start(storage.storage_event_dispatch(events)):
        registry[name](spark, root)
        ran.append(name)
    return ran
