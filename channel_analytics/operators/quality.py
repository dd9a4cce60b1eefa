"""Quality gates: landed-run validation, snapshot validation and view filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import written_once
from ..sources import landed
from . import items as item_ops
from .history import dedupe_history, run_owner


class InvalidSnapshot(ValueError):
    """Raised when a snapshot must not be written."""


def check_required_columns(df: DataFrame) -> None:
    missing = [c for c in schemas.REQUIRED_VIDEO_COLUMNS if c not in df.columns]
    if missing:
        raise InvalidSnapshot(f"snapshot lacks required columns: {', '.join(missing)}")


def validate_snapshot(df: DataFrame) -> DataFrame:
    """Per run: rows, repeated video IDs, NULL views and valid rows.

    Raises :class:`InvalidSnapshot` when a required column is missing or the
    table has no rows, since such a snapshot must never replace a good one.
    """
    check_required_columns(df)
    if df.limit(1).count() == 0:
        raise InvalidSnapshot("snapshot has no rows")
    return (
        df.groupBy("run_id")
        .agg(
            F.count("*").alias("rows_in"),
            F.count_distinct("video_id").alias("rows_valid"),
            F.count_if(F.col("views").isNull()).alias("null_views"),
        )
        .select(
            "run_id",
            "rows_in",
            (F.col("rows_in") - F.col("rows_valid")).alias("duplicate_rows"),
            "null_views",
            "rows_valid",
            F.lit(True).alias("required_ok"),
        )
    )


def fill_missing_views(df: DataFrame) -> DataFrame:
    """NULL views become 0; every other value and row is left as it is."""
    return df.fillna(0, subset=["views"])


def page_counts(items: DataFrame) -> DataFrame:
    """Per distinct video page: readable flag and item count, from the parsed items."""
    return items.groupBy(*landed.PAGE_KEY).agg(
        F.bool_and(F.col("reason").isNull() | (F.col("reason") != item_ops.UNREADABLE)).alias("readable"),
        F.count_distinct("item_pos").alias("n_items"),
    )


def run_checks(channels: DataFrame, listed: DataFrame, items: DataFrame) -> DataFrame:
    """Per landed run: found flag, unreadable pages and item counts, with a status.

    ``channels`` is :func:`landed.scan_channels`, ``listed`` is
    :func:`landed.scan_upload_ids` and ``items`` is :func:`items.parsed_items`.
    """
    per_run_pages = page_counts(items).groupBy("run_id").agg(
        F.count_if(~F.col("readable")).alias("unreadable_pages"),
        F.sum(F.when(F.col("readable"), F.col("n_items")).otherwise(0)).alias("returned"),
    )
    listed_n = listed.groupBy("run_id").agg(F.count("*").alias("listed"))
    real = item_ops.real_items(items)
    rejected_n = (
        item_ops.rejected_items(items).groupBy("run_id").agg(F.count("*").alias("rejected"))
    )
    saved_n = (
        item_ops.first_kept_copies(real).groupBy("run_id").agg(F.count("*").alias("kept"))
    )
    found = channels.groupBy("run_id").agg(
        run_owner().alias("channel_id"),
        F.bool_or("found").alias("found"),
    )
    joined = (
        found.join(per_run_pages, "run_id", "left")
        .join(listed_n, "run_id", "left")
        .join(rejected_n, "run_id", "left")
        .join(saved_n, "run_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    unreadable = F.coalesce("unreadable_pages", zero)
    returned = F.coalesce(F.col("returned").cast("bigint"), zero)
    rejected = F.coalesce("rejected", zero)
    saved = F.when(unreadable > 0, zero).otherwise(F.coalesce("kept", zero))
    status = (
        F.when(~F.col("found"), F.lit("not_found"))
        .when(unreadable > 0, F.lit("unreadable"))
        .when(saved == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "run_id",
        "channel_id",
        "found",
        unreadable.alias("unreadable_pages"),
        F.coalesce("listed", zero).alias("listed"),
        returned.alias("returned"),
        rejected.alias("rejected"),
        (returned - rejected - saved).alias("duplicates"),
        saved.alias("saved"),
        status.alias("status"),
    )


def validate_landed_runs(
    channel_pages: DataFrame, playlist_pages: DataFrame, video_pages: DataFrame
) -> DataFrame:
    """Gate of every landed run before any write."""
    return run_checks(
        landed.scan_channels(channel_pages),
        landed.scan_upload_ids(playlist_pages),
        written_once(item_ops.parsed_items(video_pages), "items"),
    )


def reconcile_current(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per channel: whether the current snapshot equals the channel's newest run in the history.

    Only the newest runs' rows are deduplicated.  The rows of both sides meet
    in one aggregate per video: all copies agree if the smallest equals the
    greatest.  A table without the channel counts as empty.
    """
    newest = history.groupBy("channel_id").agg(F.max(F.struct("collected_at", "run_id")).alias("_newest")).select(
        "channel_id", F.col("_newest.run_id").alias("history_run_id")
    )
    newest = written_once(newest, "newest-runs")
    wanted = newest.select(F.col("history_run_id").alias("run_id")).distinct()
    latest = dedupe_history(history.join(wanted, "run_id", "left_semi"))
    owned = newest.select("channel_id", F.col("history_run_id").alias("run_id"))
    kept = latest.join(owned, ["channel_id", "run_id"], "left_semi")
    row = F.struct(*schemas.VIDEO_NAMES).alias("_row")
    both = current.select("channel_id", "video_id", row, F.lit(True).alias("_current")).unionByName(
        kept.select("channel_id", "video_id", row, F.lit(False).alias("_current"))
    )
    videos = both.groupBy("channel_id", "video_id").agg(
        F.bool_or("_current").alias("_in_current"), F.bool_or(~F.col("_current")).alias("_in_history"),
        (~F.min("_row").eqNullSafe(F.max("_row"))).alias("_differs"),
    )
    now, then = F.col("_in_current"), F.col("_in_history")
    counts = videos.groupBy("channel_id").agg(
        F.count_if(now).alias("current_videos"), F.count_if(then).alias("history_videos"),
        F.count_if(now & ~then).alias("only_current"), F.count_if(then & ~now).alias("only_history"),
        F.count_if(now & then & F.col("_differs")).alias("differing"),
    )
    return counts.join(newest, "channel_id", "left").select(
        "channel_id", "history_run_id", "current_videos", "history_videos", "only_current", "only_history", "differing",
        (F.col("only_current") + F.col("only_history") + F.col("differing") == 0).alias("in_sync"),
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.

VALIDATE_SNAPSHOT_SQL = """
SELECT run_id, count(*) AS rows_in, count(*) - count(DISTINCT video_id) AS duplicate_rows,
       count(*) FILTER (WHERE views IS NULL) AS null_views, count(DISTINCT video_id) AS rows_valid,
       TRUE AS required_ok
FROM video_current GROUP BY 1
"""

FILL_MISSING_VIEWS_SQL = """
SELECT video_id, title, published_at, coalesce(views, 0) AS views, likes, comments, duration_iso,
       duration_seconds, duration_text, thumbnail_url, collected_at, published_date, channel_id, run_id
FROM video_current
"""

SCAN_CURRENT_SQL = """
SELECT video_id, title, published_at, views, likes, comments, duration_iso, duration_seconds, duration_text,
       thumbnail_url, collected_at, published_date, channel_id, run_id
FROM video_current
"""
