"""Stored dashboard figures per channel, recomputed only for the channels that a load changed.

Below ``figures/`` of the store lie three tables, partitioned by channel:

``kpis/``
    Headline figures of the current snapshot.
``views_over_time/``
    Totals of every run in the history.
``basis/``
    The runs that a channel's figures were computed from, written last.

A channel has changed if its runs in the snapshot or the history are no longer
those of its basis.  That is seen from the tables alone, so a refresh catches up
after a load or a refresh that was stopped half-way.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import reports as R
from ..session import written_once
from . import store

FIGURES = "figures"
CHANNEL = ("channel_id",)


def _folder(root: str, table: str) -> str:
    return os.path.join(root, FIGURES, table)


def _replace(frame: DataFrame, root: str, table: str) -> None:
    """Replace the partitions of exactly the channels that ``frame`` holds.

    A channel has few rows but files of its own, so channels are dealt over all
    cores by number; dealt by size, one task would write every file.
    """
    tasks = 2 * frame.sparkSession.sparkContext.defaultParallelism
    (
        frame.withColumn("owner", F.col("channel_id"))
        .repartition(tasks, "owner")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("owner")
        .parquet(_folder(root, table))
    )


def _runs_behind(current: DataFrame, history: DataFrame) -> DataFrame:
    """Runs whose rows a channel has in the snapshot and in the history, and the runs that it owns."""
    owners = history.groupBy("run_id").agg(H.run_owner().alias("channel_id")).select("channel_id", "run_id")
    marked = history.select("channel_id", "run_id").union(owners).distinct()
    return (
        current.select("channel_id", "run_id").distinct().withColumn("source", F.lit(store.CURRENT))
        .unionByName(marked.withColumn("source", F.lit(store.HISTORY)))
    )


def changed_channels(spark: SparkSession, current: DataFrame, history: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Channels whose stored figures are out of date, and the runs behind all channels now."""
    now = written_once(_runs_behind(current, history), "runs-behind")
    if not store.exists(spark, _folder(root, "basis")):
        return now.select("channel_id").distinct(), now
    basis = spark.read.parquet(_folder(root, "basis")).filter(F.col("run_id").isNotNull()).select(now.columns)
    keys = ["channel_id", "run_id", "source"]
    moved = now.join(basis, keys, "left_anti").union(basis.join(now, keys, "left_anti"))
    return written_once(moved.select("channel_id").distinct(), "changed"), now


def refresh(
    spark: SparkSession, current: DataFrame, history: DataFrame, root: str, as_of: str | dt.datetime = R.AS_OF
) -> DataFrame:
    """Recompute and rewrite the figures of the changed channels only; return those channels.

    The result equals a full computation.  Nothing is written when nothing changed.
    """
    changed, now = changed_channels(spark, current, history, root)
    if changed.isEmpty():
        return changed
    kpis = R.channel_kpis(current.join(changed, "channel_id", "left_semi"), as_of, by=CHANNEL)
    # A channel that left the snapshot keeps an empty row, which readers skip.
    _replace(changed.join(kpis, "channel_id", "left"), root, "kpis")
    owned = history.groupBy("run_id").agg(H.run_owner().alias("channel_id")).join(changed, "channel_id", "left_semi")
    rows = history.join(owned.select("run_id"), "run_id", "left_semi")
    _replace(H.channel_views_over_time(H.dedupe_history(rows, H.COUNTER_COLUMNS)), root, "views_over_time")
    _replace(changed.join(now, "channel_id", "left"), root, "basis")
    return changed


def read_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stored headline figures, one row per channel of the snapshot."""
    return spark.read.parquet(_folder(root, "kpis")).drop("owner").filter(F.col("videos").isNotNull())


def read_views_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals of every run."""
    return spark.read.parquet(_folder(root, "views_over_time")).drop("owner")
