"""Reports over the current snapshot, overall or per channel.

Every report takes the snapshot (``video_current`` rows) and, where it makes
sense, ``by``: the grouping columns for a per-group version, such as
``("channel_id",)``.  Rates follow :mod:`..functions.measures`.  Rows repeat as
stored: a video listed twice counts twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.measures import duck_mean as _dm
from ..functions.measures import duck_mean_engagement as _dme
from ..functions.measures import duck_mean_minutes as _dmm
from ..functions.measures import duck_percent as _dp
from ..functions.measures import duck_rate as _dr
from ..functions.timestamps import micros_between, months_back_cutoff, ntz
from .ranking import top_k

AS_OF = "2027-01-01 00:00:00"


def _views_order() -> list[Column]:
    return [F.desc_nulls_last("views"), F.asc("video_id")]


def _with_rank(by: Sequence[str], cols: Sequence[str | Column]) -> list[str | Column]:
    return [*by, "rank", *cols] if by else list(cols)


def engagement_rates(videos: DataFrame) -> DataFrame:
    """Like, comment and engagement rate of every row."""
    return videos.select(
        "video_id", "channel_id", "views", "likes", "comments",
        M.like_rate(), M.comment_rate(), M.engagement_rate(),
    )


def top_by_views(videos: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most viewed rows, NULL views last, with all three rates."""
    top = top_k(videos, _views_order(), k, by)
    return top.select(*_with_rank(by, [
        "video_id", "title", "published_at", "views", "likes", "comments",
        "duration_text", "thumbnail_url", M.like_rate(), M.comment_rate(), M.engagement_rate(),
    ]))


def top_by_likes(videos: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most liked rows with their like rate."""
    top = top_k(videos, [F.desc_nulls_last("likes"), F.asc("video_id")], k, by)
    return top.select(*_with_rank(by, [
        "video_id", "title", "published_at", "likes", "views", "comments", "thumbnail_url",
        M.like_rate(),
    ]))


def top_by_comments(videos: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most commented rows with their comment rate."""
    top = top_k(videos, [F.desc_nulls_last("comments"), F.asc("video_id")], k, by)
    return top.select(*_with_rank(by, [
        "video_id", "title", "published_at", "comments", "views", "likes", "thumbnail_url",
        M.comment_rate(),
    ]))


def top_overlap(videos: DataFrame, k: int = 100, mode: str = "any", by: Sequence[str] = ()) -> DataFrame:
    """Rows whose video is in any (or, with ``mode='all'``, every) top-``k`` list.

    The lists are those of the whole table or of each group of ``by``.  A list
    of the whole table holds at most ``k`` IDs and is broadcast.
    """
    lists = {
        "in_top_views": _views_order(),
        "in_top_likes": [F.desc_nulls_last("likes"), F.asc("video_id")],
        "in_top_comments": [F.desc_nulls_last("comments"), F.asc("video_id")],
    }
    flagged = videos
    for flag, order in lists.items():
        ids = top_k(videos, order, k, by).select(*by, "video_id").distinct().withColumn(flag, F.lit(True))
        flagged = flagged.join(ids if by else F.broadcast(ids), [*by, "video_id"], "left")
    flags = [F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in lists]
    out = flagged.select(*by, "video_id", "title", "views", "likes", "comments", "thumbnail_url", *flags)
    if mode == "any":
        keep = F.col("in_top_views") | F.col("in_top_likes") | F.col("in_top_comments")
    elif mode == "all":
        keep = F.col("in_top_views") & F.col("in_top_likes") & F.col("in_top_comments")
    else:
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}")
    kept = out.filter(keep)
    return kept if by else kept.orderBy(F.desc_nulls_last("views"), "video_id")


def top_by_engagement(videos: DataFrame, k: int = 50, min_views: int = 10000, by: Sequence[str] = ()) -> DataFrame:
    """Among rows with views above ``min_views``, the ``k`` highest rounded engagement rates."""
    rated = videos.filter(F.col("views") > min_views).select(
        *by, "video_id", "title", "published_at", "views", "likes", "comments", "thumbnail_url",
        M.engagement_rate(), M.like_rate(), M.comment_rate(),
    )
    top = top_k(rated, [F.desc_nulls_last("engagement_rate"), F.asc("video_id")], k, by)
    return top.select(*_with_rank(by, [c for c in rated.columns if c not in by]))


def engagement_scatter(videos: DataFrame, min_views: int = 1000) -> DataFrame:
    """Every row with views above ``min_views`` and its like and comment rates."""
    return (
        videos.filter(F.col("views") > min_views)
        .select("video_id", "title", "views", "likes", "comments",
                M.like_rate(), M.comment_rate(), "thumbnail_url")
    )


def _counter_measures() -> list[Column]:
    return [
        F.count("*").alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comments").alias("total_comments"),
        M.mean("views").alias("avg_views"),
        M.mean("likes").alias("avg_likes"),
        M.mean("comments").alias("avg_comments"),
    ]


def yearly_performance(videos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per publish year (text, NULL for undated rows): counts, totals, means, mean engagement."""
    year = F.date_format("published_at", "yyyy").alias("year")
    return (
        videos.groupBy(*by, year)
        .agg(*_counter_measures(), M.mean_engagement().alias("avg_engagement_rate"))
        .orderBy(*by, F.asc_nulls_first("year"))
    )


def monthly_performance(
    videos: DataFrame, as_of: str | dt.datetime = AS_OF, months: int = 24, by: Sequence[str] = ()
) -> DataFrame:
    """Per publish month since the cut-off ``months`` before ``as_of``: counts, totals, means."""
    cutoff = months_back_cutoff(as_of, months)
    month = F.date_format("published_at", "yyyy-MM").alias("month")
    return (
        videos.filter(F.col("published_at") >= ntz(cutoff))
        .groupBy(*by, month)
        .agg(
            F.count("*").alias("videos"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("comments").alias("total_comments"),
            M.mean("views").alias("avg_views"),
            M.mean_minutes().alias("avg_minutes"),
        )
        .orderBy(*by, "month")
    )


BANDS = ("long", "medium", "short")


def duration_bands(videos: DataFrame, short: int = 1800, long: int = 3600, by: Sequence[str] = ()) -> DataFrame:
    """Long, medium and short videos compared; always three rows (per group).

    One pass: every band's measures are conditional aggregates of the same
    scan, then the three bands are unpacked into rows.
    """
    conditions = {
        "long": f"duration_seconds > {long}",
        "medium": f"duration_seconds BETWEEN {short} AND {long}",
        "short": f"duration_seconds < {short}",
    }
    measures = []
    for band, cond in conditions.items():
        measures += [
            F.count_if(F.expr(f"coalesce({cond}, false)")).alias(f"{band}_videos"),
            M.mean(f"CASE WHEN {cond} THEN views END").alias(f"{band}_avg_views"),
            M.mean(f"CASE WHEN {cond} THEN likes END").alias(f"{band}_avg_likes"),
            M.mean(f"CASE WHEN {cond} THEN comments END").alias(f"{band}_avg_comments"),
            F.round(F.avg(F.expr(
                f"CASE WHEN {cond} THEN ({M.RAW_ENGAGEMENT}) END"
            )), 2).alias(f"{band}_avg_engagement_rate"),
        ]
    wide = videos.groupBy(*by).agg(*measures) if by else videos.agg(*measures)
    rows = F.array(*[
        F.struct(
            F.lit(band).alias("band"),
            F.col(f"{band}_videos").alias("videos"),
            F.col(f"{band}_avg_views").alias("avg_views"),
            F.col(f"{band}_avg_likes").alias("avg_likes"),
            F.col(f"{band}_avg_comments").alias("avg_comments"),
            F.col(f"{band}_avg_engagement_rate").alias("avg_engagement_rate"),
        )
        for band in BANDS
    ])
    return wide.select(*by, F.inline(rows))


COHORT_MEASURES = ("avg_views", "avg_likes", "avg_comments", "first_published_at", "last_published_at")


def _cohort(videos: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    return videos.groupBy(*by).agg(
        M.mean("views").alias("avg_views"),
        M.mean("likes").alias("avg_likes"),
        M.mean("comments").alias("avg_comments"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    ).select(*by, F.lit(name).alias("cohort"), *COHORT_MEASURES)


def first_vs_latest(videos: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Means and date range of the ``n`` earliest and ``n`` latest rows; two rows, or two per group of ``by``."""
    ties = [F.asc(c) for c in ("video_id", "views", "likes", "comments")]
    first = top_k(videos, [F.asc_nulls_first("published_at"), *ties], n, by)
    latest = top_k(videos, [F.desc_nulls_last("published_at"), *ties], n, by)
    return _cohort(first, "first", by).unionByName(_cohort(latest, "latest", by))


def _mean_parts(videos: DataFrame, by: Sequence[str]) -> DataFrame:
    parts = [
        F.sum("views").alias("_sum_views"), F.count("views").alias("_n_views"),
        F.sum("likes").alias("_sum_likes"), F.count("likes").alias("_n_likes"),
    ]
    return videos.groupBy(*by).agg(*parts) if by else videos.agg(*parts)


def viral_outliers(videos: DataFrame, factor: float = 2, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Rows with views or likes strictly above ``factor`` times the mean, top ``k`` by views.

    The comparison ``value * n > factor * sum`` is exact.  The overall means
    are one scalar subquery; per-group means are one row per group.
    """
    means = _mean_parts(videos, by)
    if by:
        joined = videos.join(means, list(by))
    else:
        joined = videos.select(
            "*",
            *[means.select(c).scalar().alias(c) for c in ("_sum_views", "_n_views", "_sum_likes", "_n_likes")],
        )
    f = f"CAST({factor} AS DECIMAL(20,6))"
    above = (
        "(_n_{c} > 0 AND CAST({c} AS DECIMAL(38,0)) * _n_{c} > {f} * _sum_{c})"
    )
    keep = F.expr(above.format(c="views", f=f) + " OR " + above.format(c="likes", f=f))
    kept = joined.filter(F.coalesce(keep, F.lit(False))).select(
        *by, "video_id", "title", "published_at", "views", "likes", "comments", "thumbnail_url",
        M.ratio("views * CAST(_n_views AS DECIMAL(38,0))", "_sum_views", 2).alias("views_multiple"),
        M.ratio("likes * CAST(_n_likes AS DECIMAL(38,0))", "_sum_likes", 2).alias("likes_multiple"),
    )
    top = top_k(kept, _views_order(), k, by)
    return top.select(*_with_rank(by, [c for c in kept.columns if c not in by]))


def channel_kpis(videos: DataFrame, as_of: str | dt.datetime = AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures: totals, means, first and last upload and whole days since the first."""
    measures = [
        *_counter_measures(),
        M.mean_engagement().alias("avg_engagement_rate"),
        M.mean_minutes().alias("avg_minutes"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    ]
    agg = videos.groupBy(*by).agg(*measures) if by else videos.agg(*measures)
    day = 86_400_000_000
    return agg.withColumn("_micros", micros_between(F.col("first_published_at"), ntz(as_of))).select(
        *[c for c in agg.columns],
        M.ratio("_micros", str(day), 0).alias("days_since_first"),
    )


def monthly_upload_growth(
    videos: DataFrame, months: int = 24, literal: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Uploads per month against the previous calendar month, latest ``months`` months.

    Undated rows form a NULL month that ranks below every real month.  The
    previous month is looked up among all months before the limit.  With
    ``literal=True`` the previous month never matches, as in the statement
    this report was first written as.
    """
    counts = videos.groupBy(*by, F.date_format("published_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("videos")
    )
    if literal:
        with_prev = counts.withColumn("prev_month_videos", F.lit(None).cast("bigint"))
    else:
        prev = counts.select(
            *by,
            F.date_format(
                F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM"
            ).alias("month"),
            F.col("videos").alias("prev_month_videos"),
        ).filter(F.col("month").isNotNull())
        with_prev = counts.join(prev, [*by, "month"], "left")
    out = with_prev.select(
        *by, "month", "videos", "prev_month_videos",
        (F.col("videos") - F.coalesce("prev_month_videos", F.lit(0))).alias("change"),
    )
    top = top_k(out, [F.desc_nulls_last("month")], months, by, rank="_rank")
    cols = [*by, "month", "videos", "prev_month_videos", "change"]
    if by:
        return top.select(*cols)
    return top.select(*cols)


# Reference SQL (DuckDB) over the tables registered as views under their names.

_RATES = (
    f"{_dp('likes', 'views')} AS like_rate, {_dp('comments', 'views')} AS comment_rate, "
    f"{_dp('likes + comments', 'views')} AS engagement_rate"
)
_COUNTERS = (
    "count(*) AS videos, CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes, "
    "CAST(sum(comments) AS BIGINT) AS total_comments, "
    f"{_dm('views')} AS avg_views, {_dm('likes')} AS avg_likes, {_dm('comments')} AS avg_comments"
)

ENGAGEMENT_RATES_SQL = f"""
SELECT video_id, channel_id, views, likes, comments, {_RATES} FROM video_current
"""

TOP_BY_VIEWS_SQL = f"""
SELECT video_id, title, published_at, views, likes, comments, duration_text, thumbnail_url, {_RATES}
FROM video_current ORDER BY views DESC NULLS LAST, video_id LIMIT 50
"""

TOP_BY_VIEWS_PER_CHANNEL_SQL = f"""
SELECT * FROM (
  SELECT channel_id,
         CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank,
         video_id, title, published_at, views, likes, comments, duration_text, thumbnail_url, {_RATES}
  FROM video_current) WHERE rank <= 50
"""

TOP_BY_LIKES_SQL = f"""
SELECT video_id, title, published_at, likes, views, comments, thumbnail_url, {_dp('likes', 'views')} AS like_rate
FROM video_current ORDER BY likes DESC NULLS LAST, video_id LIMIT 50
"""

TOP_BY_COMMENTS_SQL = f"""
SELECT video_id, title, published_at, comments, views, likes, thumbnail_url,
       {_dp('comments', 'views')} AS comment_rate
FROM video_current ORDER BY comments DESC NULLS LAST, video_id LIMIT 50
"""

_OVERLAP = """
WITH v AS (SELECT video_id FROM video_current ORDER BY views DESC NULLS LAST, video_id LIMIT 100),
     l AS (SELECT video_id FROM video_current ORDER BY likes DESC NULLS LAST, video_id LIMIT 100),
     c AS (SELECT video_id FROM video_current ORDER BY comments DESC NULLS LAST, video_id LIMIT 100),
     f AS (
       SELECT video_id, title, views, likes, comments, thumbnail_url,
              video_id IN (SELECT video_id FROM v) AS in_top_views,
              video_id IN (SELECT video_id FROM l) AS in_top_likes,
              video_id IN (SELECT video_id FROM c) AS in_top_comments
       FROM video_current)
SELECT * FROM f WHERE in_top_views {op} in_top_likes {op} in_top_comments
"""
TOP_OVERLAP_SQL = _OVERLAP.format(op="OR")
TOP_OVERLAP_ALL_SQL = _OVERLAP.format(op="AND")

TOP_BY_ENGAGEMENT_SQL = f"""
SELECT video_id, title, published_at, views, likes, comments, thumbnail_url,
       {_dp('likes + comments', 'views')} AS engagement_rate, {_dp('likes', 'views')} AS like_rate,
       {_dp('comments', 'views')} AS comment_rate
FROM video_current WHERE views > 10000
ORDER BY engagement_rate DESC NULLS LAST, video_id LIMIT 50
"""

ENGAGEMENT_SCATTER_SQL = f"""
SELECT video_id, title, views, likes, comments, {_dp('likes', 'views')} AS like_rate,
       {_dp('comments', 'views')} AS comment_rate, thumbnail_url
FROM video_current WHERE views > 1000
"""

YEARLY_PERFORMANCE_SQL = f"""
SELECT strftime(published_at, '%Y') AS year, {_COUNTERS}, {_dme()} AS avg_engagement_rate
FROM video_current GROUP BY 1
"""

YEARLY_PERFORMANCE_PER_CHANNEL_SQL = f"""
SELECT channel_id, strftime(published_at, '%Y') AS year, {_COUNTERS}, {_dme()} AS avg_engagement_rate
FROM video_current GROUP BY 1, 2
"""

MONTHLY_PERFORMANCE_SQL = f"""
SELECT strftime(published_at, '%Y-%m') AS month, count(*) AS videos,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(likes) AS BIGINT) AS total_likes,
       CAST(sum(comments) AS BIGINT) AS total_comments, {_dm('views')} AS avg_views,
       {_dmm()} AS avg_minutes
FROM video_current WHERE published_at >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1
"""


def _bands_sql(by: str) -> str:
    keys = f"{by}, " if by else ""
    source = (
        "(SELECT DISTINCT channel_id FROM video_current)" if by else "(SELECT 1 AS one)"
    )
    join_on = "USING (channel_id, band)" if by else "USING (band)"
    return f"""
WITH v AS (
  SELECT *, CASE WHEN duration_seconds > 3600 THEN 'long'
                 WHEN duration_seconds >= 1800 THEN 'medium'
                 WHEN duration_seconds < 1800 THEN 'short' END AS band
  FROM video_current),
b AS (SELECT * FROM {source} s, (VALUES ('long'), ('medium'), ('short')) t(band))
SELECT {keys}band, count(v.video_id) AS videos, {_dm('v.views')} AS avg_views, {_dm('v.likes')} AS avg_likes,
       {_dm('v.comments')} AS avg_comments,
       round(avg(CASE WHEN v.views > 0 THEN ((v.likes + v.comments) * 100)::DOUBLE / v.views END), 2)
         AS avg_engagement_rate
FROM b LEFT JOIN v {join_on}
GROUP BY {keys}band
"""


DURATION_BANDS_SQL = _bands_sql("")
DURATION_BANDS_PER_CHANNEL_SQL = _bands_sql("channel_id")

_COHORT = f"""{_dm('views')} AS avg_views, {_dm('likes')} AS avg_likes, {_dm('comments')} AS avg_comments,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at"""
FIRST_VS_LATEST_SQL = f"""
SELECT 'first' AS cohort, {_COHORT}
FROM (SELECT * FROM video_current ORDER BY published_at ASC NULLS FIRST, video_id LIMIT 10)
UNION ALL
SELECT 'latest' AS cohort, {_COHORT}
FROM (SELECT * FROM video_current ORDER BY published_at DESC NULLS LAST, video_id LIMIT 10)
"""


def _viral_sql(by: str) -> str:
    if by:
        means = "SELECT channel_id, sum(views) AS sv, count(views) AS nv, sum(likes) AS sl, count(likes) AS nl FROM video_current GROUP BY 1"
        join = "JOIN m USING (channel_id)"
        rank = ", CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank"
        head, tail = "SELECT channel_id, rank, video_id, title, published_at, views, likes, comments, thumbnail_url, views_multiple, likes_multiple FROM (", ") WHERE rank <= 50"
        order = ""
    else:
        means = "SELECT sum(views) AS sv, count(views) AS nv, sum(likes) AS sl, count(likes) AS nl FROM video_current"
        join = ", m"
        rank = ""
        head, tail = "", ""
        order = "ORDER BY views DESC NULLS LAST, video_id LIMIT 50"
    return f"""
WITH m AS ({means})
{head}SELECT {'channel_id, ' if by else ''}video_id, title, published_at, views, likes, comments, thumbnail_url,
       {_dr('views * nv', 'sv')} AS views_multiple,
       {_dr('likes * nl', 'sl')} AS likes_multiple{rank}
FROM video_current {join}
WHERE (nv > 0 AND views * nv > 2 * sv) OR (nl > 0 AND likes * nl > 2 * sl)
{order}{tail}
"""


VIRAL_OUTLIERS_SQL = _viral_sql("")
VIRAL_OUTLIERS_PER_CHANNEL_SQL = _viral_sql("channel_id")

_DAYS = (
    "CAST(CASE WHEN dd < 0 THEN -((-dd * 2 + 86400000000) // 172800000000) "
    "ELSE (dd * 2 + 86400000000) // 172800000000 END AS DOUBLE)"
)


def _kpis_sql(by: str) -> str:
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {keys}videos, total_views, total_likes, total_comments, avg_views, avg_likes, avg_comments,
       avg_engagement_rate, avg_minutes, first_published_at, last_published_at,
       {_DAYS} AS days_since_first
FROM (
  SELECT {keys}{_COUNTERS}, {_dme()} AS avg_engagement_rate, {_dmm()} AS avg_minutes,
         min(published_at) AS first_published_at, max(published_at) AS last_published_at,
         epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(min(published_at)) AS dd
  FROM video_current {group})
"""


CHANNEL_KPIS_SQL = _kpis_sql("")
CHANNEL_KPIS_PER_CHANNEL_SQL = _kpis_sql("channel_id")

def _growth_sql(by: str, literal: bool) -> str:
    keys = f"{by}, " if by else ""
    cjoin = f"p.{by} = c.{by} AND " if by else ""
    prev = "CAST(NULL AS BIGINT)" if literal else "p.videos"
    join = "" if literal else (
        f"LEFT JOIN c p ON {cjoin}p.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"
    )
    if by:
        return f"""
WITH c AS (SELECT {keys}strftime(published_at, '%Y-%m') AS month, count(*) AS videos FROM video_current GROUP BY ALL),
g AS (SELECT c.{by}, c.month, c.videos, {prev} AS prev_month_videos, c.videos - coalesce({prev}, 0) AS change,
             row_number() OVER (PARTITION BY c.{by} ORDER BY c.month DESC NULLS LAST) AS rn
      FROM c {join})
SELECT {by}, month, videos, prev_month_videos, change FROM g WHERE rn <= 24
"""
    return f"""
WITH c AS (SELECT strftime(published_at, '%Y-%m') AS month, count(*) AS videos FROM video_current GROUP BY 1)
SELECT c.month, c.videos, {prev} AS prev_month_videos, c.videos - coalesce({prev}, 0) AS change
FROM c {join} ORDER BY c.month DESC NULLS LAST LIMIT 24
"""


MONTHLY_UPLOAD_GROWTH_SQL = _growth_sql("", False)
MONTHLY_UPLOAD_GROWTH_LITERAL_SQL = _growth_sql("", True)
MONTHLY_UPLOAD_GROWTH_PER_CHANNEL_SQL = _growth_sql("channel_id", False)
