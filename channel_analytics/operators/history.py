"""The run-by-run video history: repair, growth between collections, churn and audits.

Per-video work is partitioned by (channel_id, video_id) and per-run presence
by (run_id, video_id), so a very large channel spreads over many tasks.  The
run sequence itself (one row per run) is the only per-channel window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timestamps import micros_between

DAY_MICROS = 86_400_000_000


# What the reports on counters read; titles and addresses stay unread.
COUNTER_COLUMNS = ("run_id", "video_id", "channel_id", "collected_at", "views", "likes", "comments")


def dedupe_history(history: DataFrame, columns: Sequence[str] = tuple(schemas.HISTORY_NAMES)) -> DataFrame:
    """One row per (run_id, video_id): ``columns`` of the copy with the latest ``loaded_at``.

    An aggregate rather than a window, so repeated loads collapse map-side
    before the shuffle.
    """
    latest = history.groupBy("run_id", "video_id").agg(
        F.max_by(F.struct(*columns), "loaded_at").alias("_row")
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in columns])


def snapshot_growth(deduped: DataFrame) -> DataFrame:
    """Each collection of a video against the one just before it."""
    order = Window.partitionBy("channel_id", "video_id").orderBy("collected_at", "run_id")

    def prev(column: str):
        return F.lag(column).over(order)

    rows = deduped.select(
        "channel_id", "video_id", "run_id", "collected_at", "views", "likes", "comments",
        prev("run_id").alias("prev_run_id"),
        prev("collected_at").alias("prev_collected_at"),
        (F.col("views") - prev("views")).alias("views_delta"),
        (F.col("likes") - prev("likes")).alias("likes_delta"),
        (F.col("comments") - prev("comments")).alias("comments_delta"),
    )
    days = micros_between(F.col("prev_collected_at"), F.col("collected_at")) / F.lit(float(DAY_MICROS))
    return rows.withColumn("days_between", days).withColumn(
        "views_per_day",
        F.when(F.col("days_between") != 0, F.col("views_delta") / F.col("days_between")),
    )


def counter_regressions(growth: DataFrame) -> DataFrame:
    """Collections in which views, likes or comments went down."""
    dropped = (F.col("views_delta") < 0) | (F.col("likes_delta") < 0) | (F.col("comments_delta") < 0)
    return growth.filter(F.coalesce(dropped, F.lit(False))).select(
        "run_id", "video_id", "channel_id", "prev_run_id", "views_delta", "likes_delta", "comments_delta"
    )


def run_owner() -> Column:
    """Channel that a run belongs to.

    A run can hold rows marked with another channel too; its ID names its own.
    """
    return F.min_by("channel_id", F.struct(~F.col("run_id").startswith(F.col("channel_id")), "channel_id"))


def run_sequence(history: DataFrame) -> DataFrame:
    """Every run of the history with the next and the previous run of its channel."""
    runs = history.groupBy("run_id").agg(
        run_owner().alias("channel_id"), F.min("collected_at").alias("collected_at")
    )
    order = Window.partitionBy("channel_id").orderBy("collected_at", "run_id")
    return runs.select(
        "channel_id", "run_id", "collected_at",
        F.lead("run_id").over(order).alias("next_run_id"),
        F.lead("collected_at").over(order).alias("next_collected_at"),
        F.lag("run_id").over(order).alias("prev_run_id"),
    )


def _presence(history: DataFrame) -> DataFrame:
    return history.select("run_id", "video_id").distinct()


def _carried_forward(presence: DataFrame, seq: DataFrame) -> DataFrame:
    """Each video of a run, keyed to the channel's next run."""
    nxt = seq.filter(F.col("next_run_id").isNotNull()).select(
        "run_id", "channel_id", "next_run_id", "next_collected_at"
    )
    return presence.join(nxt, "run_id").select(
        "channel_id", "video_id", F.col("run_id").alias("last_run_id"), "next_run_id", "next_collected_at"
    )


def vanished_videos(history: DataFrame) -> DataFrame:
    """Videos of a run that are absent from the channel's next run."""
    presence = _presence(history)
    carried = _carried_forward(presence, run_sequence(history))
    present = presence.select(F.col("run_id").alias("next_run_id"), "video_id")
    return carried.join(present, ["next_run_id", "video_id"], "left_anti").select(
        "channel_id", "video_id", "last_run_id", "next_run_id", "next_collected_at"
    )


def new_videos_per_run(history: DataFrame) -> DataFrame:
    """Per run: distinct videos, new ones since the channel's previous run and gone ones."""
    presence = _presence(history)
    seq = run_sequence(history)
    carried = _carried_forward(presence, seq).select(
        F.col("next_run_id").alias("run_id"), "video_id", F.lit(True).alias("_before")
    )
    now = presence.withColumn("_now", F.lit(True))
    both = now.join(carried, ["run_id", "video_id"], "full")
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("_now")).alias("videos"),
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("new_videos"),
        F.count_if(F.col("_now").isNull()).alias("gone_videos"),
    )
    return seq.select("run_id", "channel_id", "collected_at").join(counts, "run_id").select(
        "run_id", "channel_id", "collected_at", "videos", "new_videos", "gone_videos"
    )


def channel_views_over_time(deduped: DataFrame) -> DataFrame:
    """Per run: videos and counter totals, and the change in views since the channel's previous run."""
    per_run = deduped.groupBy("run_id").agg(
        run_owner().alias("channel_id"),
        F.min("collected_at").alias("collected_at"),
        F.count("*").alias("videos"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("total_comments"),
    )
    order = Window.partitionBy("channel_id").orderBy("collected_at", "run_id")
    return per_run.withColumn("prev_total_views", F.lag("total_views").over(order)).select(
        "run_id", "channel_id", "collected_at", "videos", "total_views", "total_likes", "total_comments",
        "prev_total_views", (F.col("total_views") - F.col("prev_total_views")).alias("views_change"),
    )


def history_load_audit(history: DataFrame) -> DataFrame:
    """Per run: loads, rows, distinct videos, delay of the first load and conflicting loads.

    Copies within one load are equal, so each (run, video, load) collapses to
    one row first; two loads of a video conflict when any other column differs.
    """
    others = [c for c in schemas.HISTORY_NAMES if c not in ("run_id", "video_id", "loaded_at")]
    per_load = history.groupBy("run_id", "video_id", "loaded_at").agg(
        F.count("*").alias("_rows"), F.first(F.struct(*others)).alias("_values")
    )
    per_video = per_load.groupBy("run_id", "video_id").agg(
        F.sum("_rows").alias("_rows"),
        (~F.min("_values").eqNullSafe(F.max("_values"))).alias("_conflict"),
        F.min("_values.channel_id").alias("channel_id"),
        F.min("_values.collected_at").alias("collected_at"),
    )
    per_run = per_video.groupBy("run_id").agg(
        run_owner().alias("channel_id"),
        F.min("collected_at").alias("collected_at"),
        F.sum("_rows").alias("rows"),
        F.count("*").alias("distinct_videos"),
        F.bool_or("_conflict").alias("conflicting"),
    )
    loads = per_load.select("run_id", "loaded_at").distinct().groupBy("run_id").agg(
        F.count("*").alias("loads"), F.min("loaded_at").alias("first_loaded_at")
    )
    return per_run.join(loads, "run_id").select(
        "run_id", "channel_id", "collected_at", "loads", "rows", "distinct_videos", "first_loaded_at",
        (micros_between(F.col("collected_at"), F.col("first_loaded_at")) / F.lit(3_600_000_000.0))
        .alias("hours_to_first_load"),
        "conflicting",
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.

_DEDUPED = """
SELECT * FROM video_history
QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY loaded_at DESC) = 1
"""

DEDUPE_HISTORY_SQL = _DEDUPED

_GROWTH = f"""
WITH d AS ({_DEDUPED}),
g AS (
  SELECT channel_id, video_id, run_id, collected_at, views, likes, comments,
         lag(run_id) OVER w AS prev_run_id, lag(collected_at) OVER w AS prev_collected_at,
         views - lag(views) OVER w AS views_delta, likes - lag(likes) OVER w AS likes_delta,
         comments - lag(comments) OVER w AS comments_delta
  FROM d WINDOW w AS (PARTITION BY channel_id, video_id ORDER BY collected_at, run_id))
SELECT *, (epoch_us(collected_at) - epoch_us(prev_collected_at)) / 86400000000.0::DOUBLE AS days_between
FROM g
"""

SNAPSHOT_GROWTH_SQL = f"""
SELECT *, CASE WHEN days_between <> 0 THEN views_delta / days_between END AS views_per_day
FROM ({_GROWTH})
"""

COUNTER_REGRESSIONS_SQL = f"""
SELECT run_id, video_id, channel_id, prev_run_id, views_delta, likes_delta, comments_delta
FROM ({_GROWTH})
WHERE coalesce(views_delta < 0 OR likes_delta < 0 OR comments_delta < 0, false)
"""

_SEQ = """
WITH r AS (SELECT channel_id, run_id, min(collected_at) AS collected_at FROM video_history GROUP BY 1, 2),
s AS (SELECT *, lead(run_id) OVER w AS next_run_id, lead(collected_at) OVER w AS next_collected_at
      FROM r WINDOW w AS (PARTITION BY channel_id ORDER BY collected_at, run_id)),
p AS (SELECT DISTINCT channel_id, run_id, video_id FROM video_history)
"""

VANISHED_VIDEOS_SQL = _SEQ + """
SELECT p.channel_id, p.video_id, p.run_id AS last_run_id, s.next_run_id, s.next_collected_at
FROM p JOIN s USING (channel_id, run_id)
WHERE s.next_run_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.run_id = s.next_run_id AND q.video_id = p.video_id AND q.channel_id = p.channel_id)
"""

NEW_VIDEOS_PER_RUN_SQL = _SEQ + """,
prev AS (SELECT s.run_id, s.channel_id, s.collected_at, l.run_id AS prev_run_id
         FROM s LEFT JOIN s l ON l.next_run_id = s.run_id AND l.channel_id = s.channel_id)
SELECT prev.run_id, prev.channel_id, prev.collected_at,
       (SELECT count(*) FROM p WHERE p.run_id = prev.run_id) AS videos,
       (SELECT count(*) FROM p WHERE p.run_id = prev.run_id AND NOT EXISTS (
          SELECT 1 FROM p q WHERE q.run_id = prev.prev_run_id AND q.video_id = p.video_id)) AS new_videos,
       (SELECT count(*) FROM p q WHERE q.run_id = prev.prev_run_id AND NOT EXISTS (
          SELECT 1 FROM p WHERE p.run_id = prev.run_id AND p.video_id = q.video_id)) AS gone_videos
FROM prev
"""

CHANNEL_VIEWS_OVER_TIME_SQL = f"""
WITH d AS ({_DEDUPED}),
r AS (SELECT run_id, any_value(channel_id) AS channel_id, min(collected_at) AS collected_at, count(*) AS videos,
             CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
             CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
             CAST(coalesce(sum(comments), 0) AS BIGINT) AS total_comments
      FROM d GROUP BY run_id)
SELECT *, total_views - prev_total_views AS views_change FROM (
  SELECT *, lag(total_views) OVER (PARTITION BY channel_id ORDER BY collected_at, run_id) AS prev_total_views
  FROM r)
"""

HISTORY_LOAD_AUDIT_SQL = """
WITH v AS (
  SELECT run_id, video_id, count(*) AS n_rows,
         count(DISTINCT (title, published_at, views, likes, comments, duration_iso, duration_seconds,
                         duration_text, thumbnail_url, collected_at, published_date, channel_id)) > 1 AS conflict,
         any_value(channel_id) AS channel_id, min(collected_at) AS collected_at
  FROM video_history GROUP BY 1, 2),
l AS (SELECT run_id, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at
      FROM video_history GROUP BY 1)
SELECT v.run_id, any_value(v.channel_id) AS channel_id, min(v.collected_at) AS collected_at, any_value(l.loads) AS loads,
       CAST(sum(n_rows) AS BIGINT) AS rows, count(*) AS distinct_videos, any_value(l.first_loaded_at) AS first_loaded_at,
       (epoch_us(any_value(l.first_loaded_at)) - epoch_us(min(v.collected_at))) / 3600000000.0::DOUBLE
         AS hours_to_first_load,
       bool_or(conflict) AS conflicting
FROM v JOIN l USING (run_id) GROUP BY v.run_id
"""
