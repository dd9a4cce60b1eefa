"""API quota accounting over the call ledger, and run-level summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import seconds_between
from ..session import written_once
from ..sources import landed

QUOTA_LIMIT = 10000
WARN_PCT = 70
CRITICAL_PCT = 90


def price_api_calls(calls: DataFrame, costs: DataFrame) -> DataFrame:
    """Every distinct call with its unit cost (1 for an unlisted endpoint) and cost."""
    unique = calls.dropDuplicates(["call_id"])
    return unique.join(costs.select("endpoint", "unit_cost"), "endpoint", "left").select(
        "call_id", "run_id", "endpoint", "quantity", "called_at",
        F.coalesce("unit_cost", F.lit(1).cast("bigint")).alias("unit_cost"),
        (F.coalesce("unit_cost", F.lit(1).cast("bigint")) * F.col("quantity")).alias("cost"),
    )


def _pct(used: str, limit: int):
    return (F.col(used) * 100 / F.lit(limit)).cast("double")


def quota_usage(priced: DataFrame, limit: int = QUOTA_LIMIT, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run (or other grouping): calls, units used, percent of the limit and units left."""
    return priced.groupBy(*by).agg(
        F.count("*").alias("calls"), F.sum("cost").alias("quota_used")
    ).select(
        *by, "calls", "quota_used", _pct("quota_used", limit).alias("quota_pct"),
        (F.lit(limit) - F.col("quota_used")).alias("quota_left"),
    )


def alert(pct: str | Column = "quota_pct", warn: float = WARN_PCT, critical: float = CRITICAL_PCT) -> Column:
    """``critical``, ``warning`` or ``normal`` on the unrounded percent."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    return F.when(pct >= critical, F.lit("critical")).when(pct >= warn, F.lit("warning")).otherwise(F.lit("normal"))


def quota_alert(usage: DataFrame, limit: int = QUOTA_LIMIT, warn: float = WARN_PCT, critical: float = CRITICAL_PCT) -> DataFrame:
    """Each run's quota use classified, with an over-the-limit flag."""
    return usage.select(
        "run_id", "quota_used", "quota_pct", alert("quota_pct", warn, critical).alias("alert"),
        (F.col("quota_used") > limit).alias("over_limit"),
    )


def daily_quota_usage(priced: DataFrame, limit: int = QUOTA_LIMIT) -> DataFrame:
    """Per calendar day of the calls: calls, runs, units used, percent, units left and alert."""
    per_run_day = priced.groupBy(F.to_date("called_at").alias("day"), "run_id").agg(
        F.count("*").alias("calls"), F.sum("cost").alias("quota_used")
    )
    return (
        per_run_day.groupBy("day")
        .agg(F.sum("calls").alias("calls"), F.count("*").alias("runs"), F.sum("quota_used").alias("quota_used"))
        .select(
            "day", "calls", "runs", "quota_used", _pct("quota_used", limit).alias("quota_pct"),
            (F.lit(limit) - F.col("quota_used")).alias("quota_left"),
        )
        .withColumn("alert", alert())
    )


def project_quota_by_day(priced: DataFrame, run_projects: DataFrame, limit: int = QUOTA_LIMIT) -> DataFrame:
    """Per API project and day: units used, and when, by which run and how long before the last call they ran out.

    Calls of runs without a known project form one group.  Costs are summed by
    minute first; only the minutes in which a mark is reached are then followed
    call by call, so a busy project's day never meets in one task.  Costs must
    not be negative.
    """
    group = ("project_id", "day")
    minute = (F.hour("called_at") * 60 + F.minute("called_at")).alias("minute")
    calls = priced.join(run_projects.select("run_id", "project_id"), "run_id", "left").select(
        "project_id", F.to_date("called_at").alias("day"), minute, "run_id", "call_id", "called_at", "cost"
    )
    calls = written_once(calls, "project-calls")
    warn = F.lit(limit * WARN_PCT / 100)

    before = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = calls.groupBy(*group, "minute").agg(F.sum("cost").alias("units"), F.count("*").alias("n")).select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "minute")], "units",
        F.coalesce(F.sum("units").over(before), F.lit(0)).alias("spent"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("made"),
    )

    def reaches(mark: Column) -> Column:
        return (F.col("spent") < mark) & (F.col("spent") + F.col("units") >= mark)

    same = F.col("project_id").eqNullSafe(F.col("_project_id")) & (F.col("day") == F.col("_day"))
    close = calls.join(minutes.filter(reaches(warn) | reaches(F.lit(limit))), same & (F.col("minute") == F.col("_minute")))
    order = Window.partitionBy(*group, "minute").orderBy("called_at", "call_id")
    followed = close.withColumn("place", F.col("made") + F.row_number().over(order)).withColumn(
        "spent", F.col("spent") + F.sum("cost").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    marks = followed.groupBy(F.col("project_id").alias("_project_id"), F.col("day").alias("_day")).agg(
        F.min(F.when(F.col("spent") >= warn, F.col("called_at"))).alias("warned_at"),
        F.min(F.when(F.col("spent") >= limit, F.struct("place", "called_at", "run_id"))).alias("last"),
    )
    per_run = calls.groupBy(*group, "run_id").agg(F.count("*").alias("calls"), F.sum("cost").alias("quota_used"))
    totals = per_run.groupBy(*group).agg(
        F.sum("calls").alias("calls"), F.count("*").alias("runs"), F.sum("quota_used").alias("quota_used")
    )
    return totals.join(marks, same, "left").select(
        *group, "calls", "runs", "quota_used", (F.lit(limit) - F.col("quota_used")).alias("quota_left"),
        alert(_pct("quota_used", limit)).alias("alert"), "warned_at",
        F.col("last.called_at").alias("exhausted_at"), F.col("last.run_id").alias("exhausted_by"),
        F.coalesce(F.col("calls") - F.col("last.place"), F.lit(0)).alias("late_calls"),
    )


def _ledger_per_run(priced: DataFrame) -> DataFrame:
    return priced.groupBy("run_id").agg(
        F.count("*").alias("api_calls"), F.sum("cost").alias("quota_used"), F.max("called_at").alias("last_call_at")
    )


def failed_runs(runs: DataFrame, priced: DataFrame, history: DataFrame) -> DataFrame:
    """Runs that never finished, with their calls, quota and whether history holds their rows."""
    crashed = runs.filter(F.col("finished_at").isNull())
    loaded = history.select("run_id").distinct().withColumn("has_history", F.lit(True))
    return (
        crashed.join(_ledger_per_run(priced), "run_id", "left")
        .join(loaded, "run_id", "left")
        .select(
            "run_id", "channel_id", "collected_at",
            F.coalesce("api_calls", F.lit(0).cast("bigint")).alias("calls"),
            F.coalesce("quota_used", F.lit(0).cast("bigint")).alias("quota_used"),
            "last_call_at",
            F.coalesce("has_history", F.lit(False)).alias("has_history"),
        )
    )


def run_summary(saved: DataFrame, runs: DataFrame, priced: DataFrame, limit: int = QUOTA_LIMIT) -> DataFrame:
    """The run-log row of every run with saved rows.

    ``saved`` holds one row per video per run (deduplicated history rows or a
    load's normalised rows); its totals treat NULL views as adding nothing.
    """
    per_run = saved.groupBy("run_id").agg(
        F.count("*").alias("videos_saved"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("total_comments"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        per_run.join(runs.select("run_id", "channel_id", "collected_at", "finished_at"), "run_id", "left")
        .join(_ledger_per_run(priced), "run_id", "left")
        .select(
            "run_id", "channel_id", "collected_at", "videos_saved",
            F.coalesce("api_calls", zero).alias("api_calls"),
            F.coalesce("quota_used", zero).alias("quota_used"),
            (F.coalesce("quota_used", zero) * 100 / F.lit(limit)).cast("double").alias("quota_pct"),
            seconds_between(F.col("collected_at"), F.col("finished_at")).alias("elapsed_seconds"),
            "total_views", "total_likes", "total_comments",
        )
    )


def run_throughput(channel_pages: DataFrame, playlist_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed run: elapsed seconds, IDs listed and seconds per listed video."""
    landed_runs = channel_pages.select("run_id").distinct()
    listed = landed.scan_upload_ids(playlist_pages).groupBy("run_id").agg(F.count("*").alias("videos_listed"))
    return (
        landed_runs.join(runs.select("run_id", "collected_at", "finished_at"), "run_id", "left")
        .join(listed, "run_id", "left")
        .select(
            "run_id",
            seconds_between(F.col("collected_at"), F.col("finished_at")).alias("elapsed_seconds"),
            F.coalesce("videos_listed", F.lit(0).cast("bigint")).alias("videos_listed"),
        )
        .withColumn("seconds_per_video", F.col("elapsed_seconds") / F.greatest(F.col("videos_listed"), F.lit(1)))
    )


def subscriber_history(channels: DataFrame, runs: DataFrame) -> DataFrame:
    """Subscribers of each channel at each found run and the change since its previous found run."""
    owned = runs.select("run_id", "channel_id", "collected_at")
    found = channels.filter("found").join(owned, ["run_id", "channel_id"])
    order = Window.partitionBy("channel_id").orderBy(F.asc_nulls_first("collected_at"), "run_id")
    return found.withColumn("prev_subscribers", F.lag("subscribers").over(order)).select(
        "run_id", "channel_id", "collected_at", "subscribers", "prev_subscribers",
        (F.col("subscribers") - F.col("prev_subscribers")).alias("change"),
    )


def collection_plan(
    runs: DataFrame, current: DataFrame, as_of: str, months: int = 6, batch: int = 50, limit: int = QUOTA_LIMIT
) -> DataFrame:
    """Per channel: when its next collection is due, what it will cost and how full that day's quota gets.

    A channel is due ``months`` after its last finished run, at ``as_of`` if
    that has passed or no run ever finished.  It costs one call for the
    channel, and a listing and a detail call for each ``batch`` of videos.
    """
    day = F.to_date(F.lit(as_of))
    last = runs.groupBy("channel_id").agg(
        F.max(F.when(F.col("finished_at").isNotNull(), F.col("collected_at"))).alias("last_collected_at")
    )
    known = current.groupBy("channel_id").agg(F.count_distinct("video_id").alias("videos"))
    videos = F.coalesce("videos", F.lit(0).cast("bigint"))
    due = F.greatest(day, F.add_months(F.to_date("last_collected_at"), months))
    planned = last.join(known, "channel_id", "left").select(
        "channel_id", "last_collected_at", due.alias("due_on"), videos.alias("videos"),
        (1 + 2 * F.ceil(videos / batch)).alias("expected_units"),
    )
    planned = written_once(planned, "plan")
    days = planned.groupBy("due_on").agg(F.sum("expected_units").alias("day_units"))
    return planned.join(days, "due_on").select(
        "channel_id", "last_collected_at", "due_on", "videos", "expected_units", "day_units",
        alert(_pct("day_units", limit)).alias("alert"),
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.

_PRICED = """
WITH c AS (SELECT DISTINCT * FROM api_calls),
priced AS (
  SELECT c.call_id, c.run_id, c.endpoint, c.quantity, c.called_at,
         coalesce(e.unit_cost, 1) AS unit_cost, coalesce(e.unit_cost, 1) * c.quantity AS cost
  FROM c LEFT JOIN endpoint_costs e USING (endpoint))
"""

PRICE_API_CALLS_SQL = _PRICED + "SELECT * FROM priced"

_USAGE = _PRICED + """,
usage AS (
  SELECT run_id, count(*) AS calls, CAST(sum(cost) AS BIGINT) AS quota_used FROM priced GROUP BY 1)
"""

_ALERT = "CASE WHEN {p} >= 90 THEN 'critical' WHEN {p} >= 70 THEN 'warning' ELSE 'normal' END"

QUOTA_USAGE_SQL = _USAGE + """
SELECT run_id, calls, quota_used, (quota_used * 100) / 10000 AS quota_pct, 10000 - quota_used AS quota_left
FROM usage
"""

QUOTA_ALERT_SQL = _USAGE + f"""
SELECT run_id, quota_used, (quota_used * 100) / 10000 AS quota_pct,
       {_ALERT.format(p="(quota_used * 100) / 10000")} AS alert, quota_used > 10000 AS over_limit
FROM usage
"""

DAILY_QUOTA_USAGE_SQL = _PRICED + f"""
SELECT day, calls, runs, quota_used, (quota_used * 100) / 10000 AS quota_pct, 10000 - quota_used AS quota_left,
       {_ALERT.format(p="(quota_used * 100) / 10000")} AS alert
FROM (SELECT CAST(called_at AS DATE) AS day, count(*) AS calls, count(DISTINCT run_id) AS runs,
             CAST(sum(cost) AS BIGINT) AS quota_used FROM priced GROUP BY 1)
"""

PROJECT_QUOTA_BY_DAY_SQL = _PRICED + f""",
s AS (
  SELECT priced.*, project_id, CAST(called_at AS DATE) AS day,
         sum(cost) OVER w AS spent, row_number() OVER w AS place
  FROM priced LEFT JOIN run_projects USING (run_id)
  WINDOW w AS (PARTITION BY project_id, CAST(called_at AS DATE) ORDER BY called_at, call_id
               ROWS UNBOUNDED PRECEDING)),
g AS (
  SELECT project_id, day, count(*) AS calls, count(DISTINCT run_id) AS runs, CAST(sum(cost) AS BIGINT) AS quota_used,
         min(called_at) FILTER (spent >= 7000) AS warned_at, min(called_at) FILTER (spent >= 10000) AS exhausted_at,
         arg_min(run_id, place) FILTER (spent >= 10000) AS exhausted_by, min(place) FILTER (spent >= 10000) AS place
  FROM s GROUP BY 1, 2)
SELECT project_id, day, calls, runs, quota_used, 10000 - quota_used AS quota_left,
       {_ALERT.format(p="(quota_used * 100) / 10000")} AS alert, warned_at, exhausted_at, exhausted_by,
       coalesce(calls - place, 0) AS late_calls
FROM g
"""

FAILED_RUNS_SQL = _PRICED + """
SELECT r.run_id, r.channel_id, r.collected_at,
       coalesce((SELECT count(*) FROM priced p WHERE p.run_id = r.run_id), 0) AS calls,
       CAST(coalesce((SELECT sum(cost) FROM priced p WHERE p.run_id = r.run_id), 0) AS BIGINT) AS quota_used,
       (SELECT max(called_at) FROM priced p WHERE p.run_id = r.run_id) AS last_call_at,
       EXISTS (SELECT 1 FROM video_history h WHERE h.run_id = r.run_id) AS has_history
FROM runs r WHERE r.finished_at IS NULL
"""

RUN_SUMMARY_SQL = _USAGE + """,
d AS (SELECT * FROM video_history
      QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT run_id, count(*) AS videos_saved, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
             CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
             CAST(coalesce(sum(comments), 0) AS BIGINT) AS total_comments FROM d GROUP BY 1)
SELECT s.run_id, r.channel_id, r.collected_at, s.videos_saved, coalesce(u.calls, 0) AS api_calls,
       coalesce(u.quota_used, 0) AS quota_used, (coalesce(u.quota_used, 0) * 100) / 10000 AS quota_pct,
       (epoch_us(r.finished_at) - epoch_us(r.collected_at)) / 1000000.0::DOUBLE AS elapsed_seconds,
       s.total_views, s.total_likes, s.total_comments
FROM s LEFT JOIN runs r USING (run_id) LEFT JOIN usage u USING (run_id)
"""
