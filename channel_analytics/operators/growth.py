"""What the history tells over time: views gained per period, views at an age, engagement and subscriber trends.

All work on single videos is keyed on ``(channel_id, video_id)``.  Figures of a
channel come from rows that are already summed per video or per day, so the
largest channel never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between
from ..session import written_once

DAY_MICROS = 86_400_000_000.0
VIDEO = ("channel_id", "video_id")


def counted_series(deduped: DataFrame) -> DataFrame:
    """Rows with known views, one per video and collection time: of equal times the greatest run_id."""
    order = Window.partitionBy(*VIDEO).orderBy("collected_at", "run_id")
    following = F.lead("collected_at").over(order)
    return (
        deduped.filter(F.col("views").isNotNull())
        .withColumn("_next", following)
        .filter(F.col("_next").isNull() | (F.col("_next") != F.col("collected_at")))
        .drop("_next")
    )


def _half(moment: Column) -> Column:
    """Number of a moment's half-year, counted from year 0."""
    return F.year(moment) * 2 + F.when(F.month(moment) > 6, 1).otherwise(0)


def _half_start(half: Column) -> Column:
    year, second = F.floor(half / 2).cast("int"), F.pmod(half, F.lit(2)) == 1
    first = F.make_date(year, F.when(second, 7).otherwise(1), F.lit(1))
    return first.cast("timestamp_ntz")


def views_gained_per_half_year(deduped: DataFrame) -> DataFrame:
    """Views that each channel gained per calendar half-year, next to those of the half-year before.

    A gain is the change of a video's views between two collections, spread
    evenly over the time between them and cut at the borders of the
    half-years.  The first count of a video published while its channel was
    already tracked is a gain since its publication; that of an older video is
    none.
    """
    series = written_once(
        counted_series(deduped).select(*VIDEO, "run_id", "collected_at", "published_at", "views"), "series"
    )
    tracked = series.groupBy("channel_id").agg(
        F.min("collected_at").alias("_first"), F.max("collected_at").alias("_last")
    )
    order = Window.partitionBy(*VIDEO).orderBy("collected_at")
    steps = series.select(
        "channel_id",
        "published_at",
        F.lag("collected_at").over(order).alias("_before"),
        F.col("collected_at").alias("_until"),
        (F.col("views") - F.coalesce(F.lag("views").over(order), F.lit(0))).alias("_gain"),
    )
    known = F.col("_before").isNotNull()
    since_upload = (F.col("published_at") < F.col("_until")) & (F.col("published_at") >= F.col("_first"))
    gains = steps.join(tracked, "channel_id").filter(known | since_upload).select(
        "channel_id", "_first", "_last", F.coalesce("_before", "published_at").alias("_from"), "_until", "_gain"
    )
    last_moment = F.col("_until") - F.expr("INTERVAL '0.000001' SECOND")
    cut = gains.select("*", F.explode(F.sequence(_half("_from"), _half(last_moment))).alias("_half"))
    start, end = _half_start(F.col("_half")), _half_start(F.col("_half") + 1)
    inside = micros_between(F.greatest("_from", start), F.least("_until", end))
    per_period = cut.groupBy("channel_id", "_half").agg(
        F.sum(F.col("_gain") * (inside / micros_between(F.col("_from"), F.col("_until")))).alias("views_gained"),
        F.min("_first").alias("_first"),
        F.min("_last").alias("_last"),
    )
    covered = micros_between(F.greatest("_first", start), F.least("_last", end)) / F.lit(DAY_MICROS)
    by_half = Window.partitionBy("channel_id").orderBy("_half")
    follows = F.lag("_half").over(by_half) == F.col("_half") - 1
    return (
        per_period.withColumn("covered_days", covered)
        .withColumn("views_per_day", F.col("views_gained") / F.col("covered_days"))
        .select(
            "channel_id",
            F.format_string("%04d-H%d", F.floor(F.col("_half") / 2).cast("int"), F.pmod("_half", F.lit(2)) + 1).alias("period"),
            "views_gained",
            "covered_days",
            "views_per_day",
            F.when(follows, F.lag("views_per_day").over(by_half)).alias("prev_views_per_day"),
        )
    )


def views_at_age(deduped: DataFrame, months: int = 6) -> DataFrame:
    """Views of every video ``months`` after its publication, and their multiple of the channel's mean.

    Views between two collections lie on the straight line between them.  A
    video without a collection on both sides of that moment is not listed.
    """
    order = Window.partitionBy(*VIDEO)
    rows = counted_series(deduped).select(
        *VIDEO, "collected_at", "views", F.max_by("published_at", "collected_at").over(order).alias("published_at")
    )
    rows = rows.withColumn("mark_at", F.col("published_at") + F.make_ym_interval(F.lit(0), F.lit(months)))
    point = F.struct("collected_at", "views")
    around = (
        rows.filter(F.col("mark_at").isNotNull())
        .groupBy(*VIDEO, "published_at", "mark_at")
        .agg(
            F.max(F.when(F.col("collected_at") <= F.col("mark_at"), point)).alias("a"),
            F.min(F.when(F.col("collected_at") >= F.col("mark_at"), point)).alias("b"),
        )
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    share = micros_between(F.col("a.collected_at"), F.col("mark_at")) / micros_between(
        F.col("a.collected_at"), F.col("b.collected_at")
    )
    between = F.col("a.views") + (F.col("b.views") - F.col("a.views")) * share
    at_mark = F.when(F.col("a.collected_at") == F.col("mark_at"), F.col("a.views").cast("double")).otherwise(between)
    listed = written_once(around.select(*VIDEO, "published_at", "mark_at", at_mark.alias("views_at_mark")), "at-age")
    means = listed.groupBy("channel_id").agg(F.avg("views_at_mark").alias("channel_mean"))
    return listed.join(means, "channel_id").select(
        *VIDEO, "published_at", "mark_at", "views_at_mark", "channel_mean",
        F.when(F.col("channel_mean") != 0, F.col("views_at_mark") / F.col("channel_mean")).alias("multiple"),
    )


def engagement_trend(deduped: DataFrame) -> DataFrame:
    """Mean engagement rate per channel and month of collection, and its change for the same videos.

    A video's latest collection of a month counts.  Each video is set against
    its own previous month first; the sums that this leaves per month are few,
    and those whose previous month is the channel's give the change.
    """
    rate = F.when(F.col("views") != 0, (F.col("likes").cast("double") + F.col("comments")) * 100 / F.col("views"))
    number = (F.year("collected_at") * 12 + F.month("collected_at") - 1).alias("_month")
    # One shuffle serves the grouping by month and the comparison across months.
    rows = deduped.select(*VIDEO, "run_id", "collected_at", number, rate.alias("_rate")).repartition(*VIDEO)
    monthly = rows.groupBy(*VIDEO, "_month").agg(
        F.max_by(F.struct("_rate"), F.struct("collected_at", "run_id")).alias("_kept")
    )
    order = Window.partitionBy(*VIDEO).orderBy("_month")
    paired = monthly.select(
        "channel_id", "_month", F.col("_kept._rate").alias("_rate"),
        F.lag("_month").over(order).alias("_before"), F.lag("_kept").over(order).alias("_last"),
    )
    change = F.col("_rate") - F.col("_last._rate")
    sums = paired.groupBy("channel_id", "_month", "_before").agg(
        F.count("*").alias("videos"), F.count("_rate").alias("_rated"), F.sum("_rate").alias("_rates"),
        F.count(change).alias("_same"), F.sum(change).alias("_change"),
    )
    earlier = Window.partitionBy("channel_id").orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_previous", F.max("_month").over(earlier))
    matched = F.col("_before") == F.col("_previous")
    totals = sums.groupBy("channel_id", "_month", "_previous").agg(
        F.sum("videos").alias("videos"),
        (F.sum("_rates") / F.nullif(F.sum("_rated"), F.lit(0))).alias("_mean"),
        F.coalesce(F.sum(F.when(matched, F.col("_same"))), F.lit(0)).alias("same_videos"),
        F.sum(F.when(matched, F.col("_change"))).alias("_changes"),
    )

    def text(month: str) -> Column:
        year = F.floor(F.col(month) / 12).cast("int")
        return F.when(F.col(month).isNotNull(), F.format_string("%04d-%02d", year, F.pmod(month, F.lit(12)) + 1))

    return totals.select(
        "channel_id", text("_month").alias("month"), "videos", F.round("_mean", 2).alias("avg_engagement_rate"),
        text("_previous").alias("prev_month"), "same_videos",
        F.round(F.col("_changes") / F.nullif("same_videos", F.lit(0)), 2).alias("same_videos_change"),
    )


def subscriber_growth(channels: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Subscribers and views gained per day between the consecutive found runs of a channel.

    ``channels`` holds the landed channel answers and ``history`` every loaded
    row.  Views count for the videos of the later run: against the same video
    in the earlier run, or in full if published since.  Losses are negative.
    """
    found = channels.filter("found").join(runs.select("run_id", "channel_id", "collected_at"), ["run_id", "channel_id"])
    found = found.filter(F.col("collected_at").isNotNull())
    moment = F.unix_micros(F.col("collected_at").cast("timestamp"))
    earlier = Window.partitionBy("channel_id").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    pairs = written_once(
        found.select(
            "run_id", "channel_id", "collected_at", "subscribers",
            F.max(F.struct("collected_at", "run_id", "subscribers")).over(earlier).alias("_prev"),
        ).filter(F.col("_prev").isNotNull()),
        "found-runs",
    )
    counted = history.select("run_id", "video_id", "views", "published_at", "loaded_at")
    later = counted.join(pairs.select("run_id", F.col("_prev.collected_at").alias("_since")), "run_id").select(
        "*", F.lit(True).alias("_now")
    )
    links = pairs.select(F.col("run_id").alias("_later"), F.col("_prev.run_id").alias("run_id"))
    before = counted.join(links, "run_id").select(
        F.col("_later").alias("run_id"), "video_id", "views", "published_at", "loaded_at",
        F.lit(None).cast("timestamp_ntz").alias("_since"), F.lit(False).alias("_now"),
    )
    # The latest load of a video counts on either side.
    row = F.struct("loaded_at", "views", "published_at", "_since")
    sides = later.unionByName(before).groupBy("run_id", "video_id").agg(
        F.max(F.when(F.col("_now"), row)).alias("now"), F.max(F.when(~F.col("_now"), row)).alias("was")
    )
    new = F.when(F.col("now.published_at") >= F.col("now._since"), F.col("now.views"))
    gain = F.when(F.col("was.views").isNotNull(), F.col("now.views") - F.col("was.views")).otherwise(new)
    gains = sides.groupBy("run_id").agg(
        F.when((F.count("now") > 0) & (F.count("was") > 0), F.coalesce(F.sum(gain), F.lit(0))).alias("views_gained")
    )
    days = micros_between(F.col("_prev.collected_at"), F.col("collected_at")) / F.lit(DAY_MICROS)
    return (
        pairs.join(gains, "run_id", "left")
        .withColumn("days", days)
        .withColumn("subscribers_gained", F.col("subscribers") - F.col("_prev.subscribers"))
        .select(
            "run_id", "channel_id", "collected_at", F.col("_prev.run_id").alias("prev_run_id"), "days",
            "subscribers_gained", (F.col("subscribers_gained") / F.col("days")).alias("subscribers_per_day"),
            "views_gained", (F.col("views_gained") / F.col("days")).alias("views_per_day"),
        )
    )
