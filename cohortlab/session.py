"""Spark session settings and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them.

    With `master=None` the master comes from the launcher (spark-submit on a
    cluster) rather than being set here.
    """
    builder = SparkSession.builder.appName("cohortlab")
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    A local session that names none (a laptop, a test) gets a fresh local
    folder registered as its checkpoint folder. A cluster session must name a
    shared one: a machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
            current = tempfile.mkdtemp(prefix="cohortlab-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of `df`, written to a new folder and read back.

    Spark then knows their real size, so joins broadcast them only when they
    fit, and later steps do not compute them again.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """The rows of `df`, written once like `written_once` does, in a folder that is removed at the end.

    For wide rows that several steps read a few columns of, this takes less time and memory than a cached copy.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(uri: str) -> str:
    """The local filesystem path of a `file:` URI, for code that uses Python's file functions."""
    for scheme in ("file://", "file:"):
        if uri.startswith(scheme):
            return uri[len(scheme) :]
    return uri
