"""Forecast of a video's views, learnt from how the videos in the history grew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between

DAY_MICROS = 86_400_000_000.0
#: Time constants that are tried, in days: from one day to about six years, in steps of half an octave.
DAYS = tuple(2 ** (step / 2) for step in range(23))
#: A video counts as this many days old at least, as its growth since the first moment has no bound.
YOUNGEST = 0.05


def growth(age: Column, later: Column, days: float | Column) -> Column:
    """Logarithm of the factor by which views grow between two ages, if they level off within ``days``."""

    def reached(at: Column) -> Column:
        return F.log(-F.expm1(-F.greatest(at, F.lit(YOUNGEST)) / days))

    return reached(later) - reached(age)


def _age(moment: str) -> Column:
    return micros_between(F.col("published_at"), F.col(moment)) / F.lit(DAY_MICROS)


def learnt_days(deduped: DataFrame) -> DataFrame:
    """The time constant, as one row, whose curve comes closest to all growth between collections.

    Errors are summed as whole millionths, so their order cannot change the choice.
    """
    order = Window.partitionBy("channel_id", "video_id").orderBy("collected_at", "run_id")
    steps = deduped.filter("views is not null and published_at is not null").select(
        "published_at", "collected_at", "views",
        F.lag("collected_at").over(order).alias("before"), F.lag("views").over(order).alias("had"),
    )
    steps = steps.filter("published_at <= before").select(
        _age("before").alias("age"), _age("collected_at").alias("later"), (F.log1p("views") - F.log1p("had")).alias("grown")
    )
    error = [F.sum(F.round(F.abs(F.col("grown") - growth(F.col("age"), F.col("later"), d)) * 1e6).cast("long")) for d in DAYS]
    sums = steps.agg(*[e.alias(f"e{i}") for i, e in enumerate(error)])
    best = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("error"), F.lit(d).alias("days")) for i, d in enumerate(DAYS)]))
    return sums.select(F.when(F.col("e0").isNotNull(), best["days"]).alias("days"))


def views_forecast(deduped: DataFrame, runs: DataFrame) -> DataFrame:
    """Views that every video of a channel's last run will have at the channel's next collection.

    Views level off with age along one curve, whose time constant is learnt
    from the whole history.  A video without a publish time, or published after
    its collection, keeps its views, and so do all if no growth is known.
    """
    last = deduped.groupBy("channel_id").agg(F.max(F.struct("collected_at", "run_id")).alias("last"))
    later = runs.select("channel_id", F.col("collected_at").alias("next_at")).join(last, "channel_id")
    planned = later.filter(F.col("next_at") > F.col("last.collected_at")).groupBy(
        "channel_id", F.col("last.run_id").alias("run_id")
    ).agg(F.min("next_at").alias("target_at"))
    videos = deduped.filter("views is not null").join(planned, ["channel_id", "run_id"])
    grown = F.when(_age("collected_at") >= 0, growth(_age("collected_at"), _age("target_at"), F.col("days")))
    # The learnt constant is a single row.
    return videos.crossJoin(F.broadcast(learnt_days(deduped))).select(
        "channel_id", "video_id", F.col("views").alias("last_views"), "target_at",
        F.greatest(F.lit(0.0), F.expm1(F.log1p("views") + F.coalesce(grown, F.lit(0.0)))).alias("predicted_views"),
    )
