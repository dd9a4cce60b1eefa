"""The curated layer: versions of each video's descriptive values, and the facts counted under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between

DESCRIPTION = ("title", "thumbnail_url", "duration_iso", "published_at")
VIDEO = ("channel_id", "video_id")


def numbered_versions(deduped: DataFrame) -> DataFrame:
    """Every collected row with the ``version`` of its video's description, counted from 1.

    Neighbouring collections with equal descriptions share a version; going
    back to an earlier one starts a new version.
    """
    order = Window.partitionBy(*VIDEO).orderBy("collected_at", "run_id")
    described = F.struct(*DESCRIPTION)
    same = (F.row_number().over(order) > 1) & described.eqNullSafe(F.lag(described).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deduped.withColumn("_starts", (~same).cast("int")).withColumn(
        "version", F.sum("_starts").over(so_far).cast("int")
    ).drop("_starts")


def video_versions(deduped: DataFrame) -> DataFrame:
    """One row per version of a video's title, thumbnail, duration and publish time, with its validity.

    A version is valid until the next one starts; the last is valid still.
    """
    versions = numbered_versions(deduped).groupBy(*VIDEO, "version").agg(
        *[F.first(c).alias(c) for c in DESCRIPTION],
        F.min("collected_at").alias("valid_from"),
        F.count("*").alias("collections"),
    )
    order = Window.partitionBy(*VIDEO).orderBy("version")
    return versions.select(
        *VIDEO, "version", *DESCRIPTION, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("version").over(order).isNull().alias("is_latest"),
        "collections",
    )


def video_facts(deduped: DataFrame) -> DataFrame:
    """One row per collected video: its counters, their gains since the last collection, and its version."""
    order = Window.partitionBy(*VIDEO).orderBy("collected_at", "run_id")
    age = micros_between(F.col("published_at"), F.col("collected_at")) / F.lit(86_400_000_000.0)
    counters = ("views", "likes", "comments")
    return numbered_versions(deduped).select(
        "run_id", "video_id", "channel_id", "version", "collected_at", age.alias("age_days"), *counters,
        *[(F.col(c) - F.lag(c).over(order)).alias(f"{c}_gained") for c in counters],
    )
