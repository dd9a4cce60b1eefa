"""Session-level helpers: the shared work folder and tables written to it."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be visible to every executor.  Only a local session
    without the setting gets a private temporary folder, which its context
    then keeps, so that all jobs of the run share it.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="channel-analytics-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Several readers then share one evaluation, values that depend on the
    partitioning stay fixed, and Spark knows the real size when it plans joins.
    """
    location = fresh_dir(df.sparkSession, label)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
