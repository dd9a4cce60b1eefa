"""Videos that rose, fell, entered or left a channel's top lists between two of its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between
from ..session import written_once
from .ranking import top_k

METRICS = ("views", "likes", "comments")


def compared_runs(deduped: DataFrame, months: int = 6) -> DataFrame:
    """Per channel its latest run and, of the earlier ones, that nearest to ``months`` before it."""
    runs = deduped.groupBy("channel_id", "run_id").agg(F.max("collected_at").alias("at"))
    latest = runs.groupBy("channel_id").agg(F.max(F.struct("at", "run_id")).alias("last"))
    target = F.col("last.at") - F.make_ym_interval(F.lit(0), F.lit(months))
    order = Window.partitionBy("channel_id").orderBy(F.abs(micros_between(target, F.col("at"))), "at", F.desc("run_id"))
    return (
        runs.join(latest, "channel_id")
        .filter(F.col("at") < F.col("last.at"))
        .withColumn("_n", F.row_number().over(order))
        .filter("_n = 1")
        .select("channel_id", F.col("last.run_id").alias("run_id"), F.col("run_id").alias("prev_run_id"))
    )


def ranking_changes(deduped: DataFrame, k: int = 50, months: int = 6) -> DataFrame:
    """Rank and value now and before of every video in a channel's top ``k`` by any metric, in either run.

    A listed video's other rank can lie far below ``k``.  No channel is sorted
    for it: each row is counted between the listed videos that it ranks
    between, and the sums of these counts are the ranks.
    """
    pairs = written_once(compared_runs(deduped, months), "compared-runs")
    sides = pairs.select("channel_id", "run_id", F.lit(True).alias("now")).union(
        pairs.select("channel_id", "prev_run_id", F.lit(False))
    )
    counted = written_once(
        deduped.join(sides, ["channel_id", "run_id"]).select("channel_id", "now", "video_id", *METRICS), "compared"
    )
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    rows = counted.select("channel_id", "now", "video_id", F.inline(metrics))
    # Ascending order of this key is the ranking; the complement of a number reverses its order.
    key = F.struct(F.col("value").isNull().alias("missing"), F.bitwise_not("value").alias("value"), "video_id")
    rows = rows.withColumn("key", key)

    group = ("channel_id", "metric", "now")
    listed = top_k(rows, [F.col("key")], k, by=group).select("channel_id", "metric", "video_id").distinct()
    marks = rows.join(listed, ["channel_id", "metric", "video_id"]).groupBy(*group).agg(
        F.sort_array(F.collect_list("key")).alias("marks")
    )
    slot = F.size(F.filter("marks", lambda mark: mark <= F.col("key")))
    slots = rows.join(marks, list(group)).groupBy(*group, slot.alias("slot")).agg(
        F.count("*").alias("n"), F.min(F.struct("key", "value")).alias("first")
    )
    before = Window.partitionBy(*group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ranked = slots.withColumn("rank", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).cast("int")).filter("slot > 0")

    def of(side, column: str):
        return F.max(F.when(side, F.col(column)))

    now = F.col("now")
    changes = ranked.groupBy("channel_id", "metric", F.col("first.key.video_id").alias("video_id")).agg(
        of(now, "rank").alias("rank"), of(~now, "rank").alias("prev_rank"),
        of(now, "first.value").alias("value"), of(~now, "first.value").alias("prev_value"),
    )
    return changes.join(pairs, "channel_id").select(
        "channel_id", "metric", "video_id", "run_id", "prev_run_id", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"), "value", "prev_value",
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.

RANKING_CHANGES_SQL = """
WITH d AS (
  SELECT * FROM video_history
  QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY loaded_at DESC) = 1),
r AS (SELECT channel_id, run_id, max(collected_at) AS seen_at FROM d GROUP BY 1, 2),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY seen_at DESC, run_id DESC) = 1),
p AS (
  SELECT l.channel_id, l.run_id, r.run_id AS prev_run_id
  FROM l JOIN r ON r.channel_id = l.channel_id AND r.seen_at < l.seen_at
  QUALIFY row_number() OVER (
    PARTITION BY l.channel_id
    ORDER BY abs(epoch_us(r.seen_at) - epoch_us(l.seen_at - INTERVAL 6 MONTH)), r.seen_at, r.run_id DESC) = 1),
m AS (
  SELECT channel_id, run_id, video_id, unnest(['views', 'likes', 'comments']) AS metric,
         unnest([views, likes, comments]) AS value FROM d),
k AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY channel_id, run_id, metric ORDER BY value DESC NULLS LAST, video_id) AS INTEGER) AS rank FROM m),
a AS (SELECT k.*, p.prev_run_id FROM k JOIN p USING (channel_id, run_id)),
b AS (SELECT k.*, p.run_id AS later FROM k JOIN p ON k.channel_id = p.channel_id AND k.run_id = p.prev_run_id)
SELECT coalesce(a.channel_id, b.channel_id) AS channel_id, coalesce(a.metric, b.metric) AS metric,
       coalesce(a.video_id, b.video_id) AS video_id, coalesce(a.run_id, b.later) AS run_id,
       coalesce(a.prev_run_id, b.run_id) AS prev_run_id, a.rank, b.rank AS prev_rank,
       b.rank - a.rank AS rank_change, a.value, b.value AS prev_value
FROM a FULL JOIN b ON a.channel_id = b.channel_id AND a.metric = b.metric AND a.video_id = b.video_id
WHERE a.rank <= 50 OR b.rank <= 50
"""
