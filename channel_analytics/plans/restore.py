"""Rebuild the store from the CSV backups of single runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import written_once
from . import sinks, store


def restore(spark: SparkSession, backups: str, location: str) -> DataFrame:
    """Restore history and snapshot of the store at ``location`` from the backup folders under ``backups``.

    Every run's rows become its history partition again, and each channel's
    rows of its newest run its slice of the snapshot, so a second restore
    changes nothing.  Backups do not hold the time of the load; that of the
    collection stands for it.  Returns the restored history, with
    ``in_current`` where the snapshot holds the row too.
    """
    saved = written_once(sinks.read_backups(spark, backups).select(*schemas.VIDEO_NAMES), "backups")
    sinks.append_history(saved, location, F.col("collected_at"))
    newest = saved.groupBy("channel_id").agg(F.max(F.struct("collected_at", "run_id")).alias("last"))
    newest = newest.select("channel_id", F.col("last.run_id").alias("run_id"))
    owned = saved.join(newest, ["channel_id", "run_id"]).withColumn("owner_id", F.col("channel_id"))
    store.replace_partitions(owned, location, store.CURRENT)

    current = store.read(spark, location, store.CURRENT).select("run_id", "video_id", F.lit(True).alias("in_current"))
    history = store.read(spark, location, store.HISTORY).join(current, ["run_id", "video_id"], "left")
    return history.select(*schemas.VIDEO_NAMES, F.coalesce("in_current", F.lit(False)).alias("in_current"))
