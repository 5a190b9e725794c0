"""Session set-up and the shared folder where jobs keep their outputs.

All feed times are UTC, so every job pins the session time zone to UTC before
it builds a plan: the zone decides which calendar day an instant falls on.

Jobs that write (stage outputs, streaming checkpoints, lineage cuts) put their
files below the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage; it is only filled in here when it is unset
and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; they can be changed at run time.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON with a repeated key is still one JSON value; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs of several steps hand tables on as files; a finished step's shuffle
    # files only fill the disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Settings for a session built by this package.
BUILD_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    **RUNTIME_DEFAULTS,
}


def build_session(master: str | None = None, app_name: str = "moodlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BUILD_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings the jobs rely on to an existing session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints (``spark.checkpoint.dir``).

    When the setting is unset and the master is local, a fresh folder is made
    and registered, so ``DataFrame.checkpoint()`` works as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name a "
                "folder on shared storage")
        path = tempfile.mkdtemp(prefix="moodlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(prepare(spark))}/moodlake/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, root: str) -> str:
    """The lasting output folder of the jobs that read the feed tables at ``root``.

    Every run over the same input folder gets the same one, so jobs replace or
    merge into what earlier runs published and read each other's outputs.
    """
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(prepare(spark))}/moodlake/tables/{name}"


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a job's intermediate table to shared storage and read it back.

    The returned frame starts from the files, so later steps neither repeat the
    work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stage(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the running job wrote with ``write_stage``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
