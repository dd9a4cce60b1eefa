"""Sinks: CSV export and backups, the per-channel snapshot replace, history and run-log appends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from . import store

# CSV dialect that reads back byte for byte: quotes doubled, spaces kept,
# multi-line fields, microsecond timestamps and a NUL marker for NULL so that
# an empty title stays an empty string.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\u0000",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": True,
    "encoding": "UTF-8",
}
BACKUP_SCHEMA = T.StructType([*schemas.VIDEO.fields, T.StructField("backup", T.StringType())])


def export_csv(df: DataFrame, target: str) -> None:
    """Overwrite the CSV export at ``target`` with a header and every snapshot column."""
    df.select(*schemas.VIDEO_NAMES).write.mode("overwrite").options(**CSV_OPTIONS).csv(target)


def read_csv(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.VIDEO).options(**CSV_OPTIONS).csv(target)


def backup_name() -> F.Column:
    """Backup folder of a row: its run and the run's start as yyyyMMdd_HHmmss."""
    return F.concat(
        F.lit("snapshot_"), F.col("run_id"), F.lit("_"), F.date_format("collected_at", "yyyyMMdd_HHmmss")
    )


def backup_csv(df: DataFrame, root: str) -> None:
    """One CSV folder per run under ``root``; other runs' folders are left in place."""
    (
        df.select(*schemas.VIDEO_NAMES, backup_name().alias("backup"))
        .hint("rebalance", "backup")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("backup")
        .csv(root)
    )


def read_backups(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.schema(BACKUP_SCHEMA).options(**CSV_OPTIONS).csv(root)
        .select("backup", *schemas.VIDEO_NAMES)
    )


def newest_runs(candidates: DataFrame) -> DataFrame:
    """Per channel, the candidate run with the latest ``collected_at`` (one row per run in)."""
    order = Window.partitionBy("channel_id").orderBy(F.desc("collected_at"), F.desc("run_id"))
    return (
        candidates.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") == 1)
        .select("channel_id", "run_id", "collected_at")
    )


def channels_to_replace(spark: SparkSession, store_root: str, candidates: DataFrame) -> DataFrame:
    """Runs whose rows become their channel's slice: newer than the channel's current rows.

    ``candidates`` has one row per valid landed run (run_id, channel_id,
    collected_at).  An older run never rolls a channel back.
    """
    current_latest = store.read(spark, store_root, store.CURRENT).groupBy(F.col("owner_id").alias("channel_id")).agg(
        F.max("collected_at").alias("_current_at")
    )
    newest = newest_runs(candidates)
    return newest.join(current_latest, "channel_id", "left").filter(
        F.col("_current_at").isNull() | (F.col("collected_at") > F.col("_current_at"))
    ).select("run_id", "channel_id")


def replace_current(spark: SparkSession, store_root: str, saved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace each channel's slice of the snapshot with its newest valid run's saved rows.

    The decision is written first as a small table, so the snapshot write
    reads only the new rows and never the files it replaces.
    """
    decision = store.path(store_root, f"{store.PENDING}/replace-{uuid.uuid4().hex}")
    channels_to_replace(spark, store_root, candidates).write.parquet(decision)
    chosen = spark.read.parquet(decision)
    rows = saved.join(chosen.select("run_id", F.col("channel_id").alias("owner_id")), "run_id")
    store.replace_partitions(rows, store_root, store.CURRENT)
    return chosen


def append_history(saved: DataFrame, store_root: str, loaded_at) -> None:
    """Write each run's saved rows as its history partition, replacing any earlier attempt."""
    store.replace_partitions(saved.withColumn("loaded_at", loaded_at), store_root, store.HISTORY)


def append_run_log(summary: DataFrame, store_root: str) -> None:
    """Add the run-log rows of newly loaded runs; the completion marker of a load."""
    store.append(summary, store_root, store.RUN_LOG)


def quarantine(rejected: DataFrame, store_root: str) -> None:
    store.replace_partitions(rejected, store_root, store.QUARANTINE)
