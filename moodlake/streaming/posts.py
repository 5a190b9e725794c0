"""Continuous upsert of the post current-state table from fetched listings.

Each micro-batch merges into the previous state version and writes the next
version under its batch id, then a marker that the version is complete.  The merge uses max, min and set union only (see
``moodlake.operators.posts.merge_post_state``), so the final table equals the
batch computation whatever the order of rows and batches, and replaying a
batch after a restart rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import posts
from moodlake.session import prepare, run_dir
from moodlake.sources.tables import stream_table
from moodlake.streaming.common import batch_path, committed_batches, run_to_end, with_trigger


def upsert_post_state_stream(spark: SparkSession, stream: DataFrame, out_dir: str,
                             checkpoint: str, poll_seconds: int | None = None):
    state_root = f"{out_dir}/state"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [i for i in committed_batches(spark, f"{state_root}/done") if i < batch_id]
        state = (posts.PostState.read(spark, batch_path(state_root, earlier[-1]))
                 if earlier else None)
        posts.merge_post_state(state, batch).write(batch_path(state_root, batch_id))
        # A marker written last tells readers this version is complete.
        spark.createDataFrame([(batch_id,)], "version INT").write.mode("overwrite").parquet(
            batch_path(f"{state_root}/done", batch_id))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("post_state_upsert"))
    return with_trigger(writer, poll_seconds).start()


def current_post_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readable view of the latest committed state version."""
    ids = committed_batches(spark, f"{out_dir}/state/done")
    if not ids:
        return spark.createDataFrame([], "id STRING, subreddit STRING, subreddit_id STRING, "
                                         "title STRING, author STRING, score BIGINT, "
                                         "upvote_ratio DOUBLE, num_comments BIGINT, "
                                         "created_utc DOUBLE, url STRING, first_seen TIMESTAMP, "
                                         "last_seen TIMESTAMP, fetches BIGINT")
    return posts.post_state_view(
        posts.PostState.read(spark, batch_path(f"{out_dir}/state", ids[-1])))


def run_stream_post_state_upsert(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    prepare(spark)
    base = out_dir or run_dir(spark, "stream_post_state")
    run_to_end(upsert_post_state_stream(spark, stream_table(spark, root, "post_listings"),
                                        base, f"{base}/checkpoint"))
    return current_post_state(spark, base)
