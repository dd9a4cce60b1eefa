"""Period comparisons, correlation, quantiles, distinct counts and the channel leaderboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.measures import duck_mean, duck_mean_engagement, duck_percent, duck_rate
from .ranking import global_rank


def _year_text(year: Column) -> Column:
    return F.lpad(year.cast("string"), 4, "0")


def _period_comparison(videos: DataFrame, period: Column, previous: Column, by: Sequence[str]) -> DataFrame:
    per = (
        videos.filter(F.col("published_at").isNotNull())
        .groupBy(*by, period.alias("period"))
        .agg(
            F.count("*").alias("videos"),
            F.sum("views").alias("total_views"),
            M.mean("views").alias("avg_views"),
            M.mean_engagement().alias("avg_engagement_rate"),
            F.first(previous).alias("_prev_period"),
        )
    )
    prev = per.select(
        *by,
        F.col("period").alias("_prev_period"),
        F.col("videos").alias("prev_videos"),
        F.col("total_views").alias("prev_total_views"),
    )
    return (
        per.join(prev, [*by, "_prev_period"], "left")
        .select(
            *by, "period", "videos", "total_views", "avg_views", "avg_engagement_rate",
            "prev_videos", "prev_total_views",
            M.ratio("(total_views - prev_total_views) * 100", "prev_total_views", 2)
            .alias("views_change_pct"),
        )
        .orderBy(*by, "period")
    )


def half_year_comparison(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per publish half-year (yyyy-H1, yyyy-H2) against the half-year before it."""
    year = F.year("published_at")
    first_half = F.month("published_at") <= 6
    period = F.concat(_year_text(year), F.when(first_half, F.lit("-H1")).otherwise(F.lit("-H2")))
    previous = F.when(first_half, F.concat(_year_text(year - 1), F.lit("-H2"))).otherwise(
        F.concat(_year_text(year), F.lit("-H1"))
    )
    return _period_comparison(videos, period, previous, by)


def year_over_year(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per publish year against the calendar year before it."""
    year = F.year("published_at")
    return _period_comparison(videos, _year_text(year), _year_text(year - 1), by)


def metric_correlation(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sample Pearson correlation of views with likes and with comments.

    Built from the stable co-moment aggregates; NULL below two rows or for a
    constant column, since the ratio is then undefined.
    """
    dated = F.col("views").isNotNull()

    def corr(other: str) -> Column:
        y = F.when(dated, F.col(other))
        sx, sy = F.stddev_samp("views"), F.stddev_samp(y)
        value = F.covar_samp("views", y) / (sx * sy)
        defined = (F.count("views") >= 2) & (sx > 0) & (sy > 0)
        return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))

    measures = [
        F.count("views").alias("n"),
        corr("likes").alias("views_likes_corr"),
        corr("comments").alias("views_comments_corr"),
    ]
    return videos.groupBy(*by).agg(*measures) if by else videos.agg(*measures)


def views_quantiles(videos: DataFrame, by: Sequence[str] = ("channel_id",), accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views, within 1/accuracy of rank.

    The quantile sketches merge map-side, so a huge group is summarised
    where it is read.
    """
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        videos.groupBy(*by)
        .agg(F.count("views").alias("n"), q.alias("_q"))
        .select(
            *by, "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_videos(history: DataFrame, by: Sequence[str] = ("channel_id",), lg_k: int = 14) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct video IDs per group."""
    return history.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).alias("distinct_videos"),
    )


def channel_leaderboard(videos: DataFrame) -> DataFrame:
    """Channels ranked by total views, with their share of all views and engagement."""
    per = videos.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        M.mean_engagement().alias("avg_engagement_rate"),
    )
    grand = videos.select(F.sum("views")).scalar()
    shared = per.withColumn("_grand", grand).select(
        "*", M.percent("total_views", "_grand", 2).alias("view_share")
    )
    ranked = global_rank(shared, [F.desc("total_views"), F.asc("channel_id")])
    return ranked.select("channel_id", "rank", "videos", "total_views", "view_share", "avg_engagement_rate")


# Reference SQL (DuckDB) over the tables registered as views under their names.


def _period_sql(period: str, previous: str) -> str:
    return f"""
WITH p AS (
  SELECT {period} AS period, {previous} AS prev_period, count(*) AS videos,
         CAST(sum(views) AS BIGINT) AS total_views, {duck_mean('views')} AS avg_views,
         {duck_mean_engagement()} AS avg_engagement_rate
  FROM video_current WHERE published_at IS NOT NULL GROUP BY 1, 2)
SELECT p.period, p.videos, p.total_views, p.avg_views, p.avg_engagement_rate,
       q.videos AS prev_videos, q.total_views AS prev_total_views,
       {duck_rate('(p.total_views - q.total_views) * 100', 'q.total_views')} AS views_change_pct
FROM p LEFT JOIN p q ON q.period = p.prev_period
"""


_Y = "lpad(CAST(year(published_at) AS VARCHAR), 4, '0')"
_Y1 = "lpad(CAST(year(published_at) - 1 AS VARCHAR), 4, '0')"
HALF_YEAR_COMPARISON_SQL = _period_sql(
    f"{_Y} || CASE WHEN month(published_at) <= 6 THEN '-H1' ELSE '-H2' END",
    f"CASE WHEN month(published_at) <= 6 THEN {_Y1} || '-H2' ELSE {_Y} || '-H1' END",
)
YEAR_OVER_YEAR_SQL = _period_sql(_Y, _Y1)

CHANNEL_LEADERBOARD_SQL = f"""
WITH c AS (
  SELECT channel_id, count(*) AS videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
         {duck_mean_engagement()} AS avg_engagement_rate
  FROM video_current GROUP BY 1),
g AS (SELECT sum(views) AS grand FROM video_current)
SELECT channel_id, CAST(row_number() OVER (ORDER BY total_views DESC, channel_id) AS INTEGER) AS rank,
       videos, total_views, {duck_percent('total_views', 'grand')} AS view_share, avg_engagement_rate
FROM c, g
"""
