"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC.

    Naive timestamps in the exports are UTC, and day, week and month keys
    are UTC calendar units, so every job runs with a UTC session clock.
    ANSI mode may stay on: all divisions and casts use their ``try_`` forms.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, merge tables written by the incremental jobs and
    lineage cuts all live under it, so an executor or driver restart finds
    them again.  Only a local-mode session without a setting gets a fresh
    folder of its own (and keeps it for the session); on a cluster a
    machine-local folder would be lost with the machine, so the setting is
    required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running incremental jobs"
            )
        root = tempfile.mkdtemp(prefix="reelstats-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Later steps then start from files that every executor can read again, and
    all of them see the same rows in the same partitions.
    """
    return written(df, scratch_path(df.sparkSession, name))
