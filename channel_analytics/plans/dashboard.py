"""Curated views for the dashboards, refreshed from the store after each load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import reports as R
from ..operators import trends as T
from ..session import written_once

DASHBOARD = "dashboard"
CHANNEL = ("channel_id",)


def channel_overview(current: DataFrame, runs: DataFrame, as_of: str | dt.datetime = R.AS_OF) -> DataFrame:
    """Per channel: headline figures, leaderboard rank and share, and the latest run's view change.

    ``runs`` is :func:`history.channel_views_over_time`.
    """
    kpis = R.channel_kpis(current, as_of, by=CHANNEL)
    board = T.channel_leaderboard(current).select("channel_id", "rank", "view_share")
    latest = Window.partitionBy("channel_id").orderBy(F.desc("collected_at"), F.desc("run_id"))
    last_run = (
        runs.withColumn("_n", F.row_number().over(latest))
        .filter(F.col("_n") == 1)
        .select(
            "channel_id",
            F.col("run_id").alias("last_run_id"),
            F.col("collected_at").alias("last_collected_at"),
            F.col("views_change").alias("last_views_change"),
        )
    )
    return kpis.join(board, "channel_id", "left").join(last_run, "channel_id", "left")


def views(current: DataFrame, history: DataFrame, as_of: str | dt.datetime = R.AS_OF) -> dict[str, DataFrame]:
    """Every curated view, by name."""
    runs = written_once(H.channel_views_over_time(H.dedupe_history(history, H.COUNTER_COLUMNS)), "views-over-time")
    return {
        "channel_overview": channel_overview(current, runs, as_of),
        "top_videos": R.top_by_views(current, by=CHANNEL),
        "yearly": R.yearly_performance(current, by=CHANNEL),
        "monthly_growth": R.monthly_upload_growth(current, by=CHANNEL),
        "duration_bands": R.duration_bands(current, by=CHANNEL),
        "views_over_time": runs,
    }


def refresh(current: DataFrame, history: DataFrame, root: str, as_of: str | dt.datetime = R.AS_OF) -> DataFrame:
    """Rewrite every curated view under ``dashboard/`` of ``root`` and return the channel overview."""
    target = os.path.join(root, DASHBOARD)
    for name, frame in views(current, history, as_of).items():
        frame.write.mode("overwrite").parquet(os.path.join(target, name))
    return current.sparkSession.read.parquet(os.path.join(target, "channel_overview"))
