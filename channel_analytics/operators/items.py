"""Video detail items: conversion, quarantine, first-copy dedup and normalisation.

Everything up to the dedup is narrow: parse, project and check each item where
it was read.  The one shuffle is keyed on (run_id, video_id), which spreads even
a very large channel's run over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.durations import clock_text, iso_seconds
from ..functions.thumbnails import best_thumbnail_url
from ..functions.timestamps import UTC_INSTANT, parse_utc_instant
from ..session import written_once
from ..sources import landed

# Title stored when the API gives none.
DEFAULT_TITLE = "Sem título"
DIGITS = r"^[0-9]+\z"
# A counter given as a number or another value instead of a string.
BARE_COUNTER = r'"(viewCount|likeCount|commentCount)"\s*:\s*[^"\sn]'
# Reason of the marker row that stands for an unreadable page copy.
UNREADABLE = "unreadable_page"


def parsed_items(video_pages: DataFrame) -> DataFrame:
    """Every item of every readable page copy, converted, with its reject reason.

    ``reason`` is NULL for a convertible item, else the first of
    ``missing_id``, ``bad_statistics``, ``bad_counter``, ``bad_published_at``.
    Each unreadable page copy adds one marker row with reason
    ``unreadable_page`` and no item.
    """
    items = landed.page_items_parsed(video_pages, schemas.VIDEO_ITEM)
    stats_raw = F.col("stats_raw")
    stats = F.from_json(stats_raw, schemas.VIDEO_STATISTICS)
    base = items.select(
        *landed.PAGE_KEY,
        F.col("item_pos").cast("int").alias("item_pos"),
        "readable",
        "it",
        "text_statistics",
    ).select(
        *landed.ITEM_KEY,
        "readable",
        F.col("it.id").alias("video_id"),
        F.col("it.snippet.title").alias("title_raw"),
        F.col("it.snippet.publishedAt").alias("published_raw"),
        F.col("it.snippet.thumbnails").alias("thumbnails"),
        F.col("it.statistics").alias("stats_raw"),
        F.col("it.contentDetails.duration").alias("duration_raw"),
        "text_statistics",
    )
    is_object = stats_raw.isNull() | (F.json_object_keys(stats_raw).isNotNull() & ~F.col("text_statistics"))
    # Stage 1: parse each raw part once into its own column.
    parsed = base.select(
        *landed.ITEM_KEY,
        "readable",
        "video_id",
        "title_raw",
        "published_raw",
        "thumbnails",
        is_object.alias("stats_ok"),
        F.when(stats_raw.isNotNull() & is_object, stats).alias("stats"),
        F.coalesce(stats_raw.rlike(BARE_COUNTER), F.lit(False)).alias("bare_counter"),
        F.coalesce(F.col("duration_raw"), F.lit("PT0S")).alias("duration_iso"),
        iso_seconds(F.col("duration_raw")).alias("duration_seconds"),
        parse_utc_instant(F.col("published_raw")).alias("published_at"),
    ).select(
        "*",
        F.col("stats.viewCount").alias("views_raw"),
        F.col("stats.likeCount").alias("likes_raw"),
        F.col("stats.commentCount").alias("comments_raw"),
    )
    # Stage 2: defaults, derived text and the reject reason from those columns.
    counters = ("views_raw", "likes_raw", "comments_raw")
    bad_counter = F.col("bare_counter")
    for raw in counters:
        bad_counter = bad_counter | F.coalesce(~F.col(raw).rlike(DIGITS), F.lit(False))
    reason = (
        F.when(~F.col("readable"), F.lit(UNREADABLE))
        .when(F.col("video_id").isNull() | (F.col("video_id") == ""), F.lit("missing_id"))
        .when(~F.col("stats_ok"), F.lit("bad_statistics"))
        .when(bad_counter, F.lit("bad_counter"))
        .when(F.col("published_raw").isNotNull() & F.col("published_at").isNull(), F.lit("bad_published_at"))
    )
    return parsed.select(
        *landed.ITEM_KEY,
        "video_id",
        reason.alias("reason"),
        F.coalesce(F.col("title_raw"), F.lit(DEFAULT_TITLE)).alias("title"),
        "published_raw",
        "published_at",
        F.coalesce(F.col("views_raw").try_cast("bigint"), F.lit(0).cast("bigint")).alias("views"),
        F.coalesce(F.col("likes_raw").try_cast("bigint"), F.lit(0).cast("bigint")).alias("likes"),
        F.coalesce(F.col("comments_raw").try_cast("bigint"), F.lit(0).cast("bigint")).alias("comments"),
        "duration_iso",
        "duration_seconds",
        clock_text(F.col("duration_seconds")).alias("duration_text"),
        best_thumbnail_url(F.col("thumbnails"), F.col("video_id")).alias("thumbnail_url"),
    )


def real_items(items: DataFrame) -> DataFrame:
    """Drop the marker rows of unreadable pages."""
    return items.filter(F.col("item_pos").isNotNull())


def with_id(items: DataFrame) -> DataFrame:
    """Real items that carry a non-empty id."""
    return real_items(items).filter(F.col("video_id").isNotNull() & (F.col("video_id") != ""))


def rejected_items(items: DataFrame) -> DataFrame:
    """Items that cannot be converted, one row per distinct item, with the reason."""
    return (
        real_items(items)
        .filter(F.col("reason").isNotNull())
        .select(*landed.ITEM_KEY, F.nullif(F.col("video_id"), F.lit("")).alias("video_id"), "reason")
        .dropDuplicates(list(landed.ITEM_KEY))
    )


def rejected_video_items(video_pages: DataFrame) -> DataFrame:
    """Quarantine list of the landed video items that cannot be converted."""
    return rejected_items(parsed_items(video_pages))


def dedupe_videos(video_pages: DataFrame) -> DataFrame:
    """Per (run_id, video_id): position of the first copy in arrival order and the copy count."""
    items = with_id(parsed_items(video_pages)).select(*landed.ITEM_KEY, "video_id")
    position = F.struct("page_no", "item_pos", "channel_id")
    return items.groupBy("run_id", "video_id").agg(
        F.min(position).alias("first"),
        F.count_distinct(F.struct("channel_id", "page_no", "item_pos")).alias("copies"),
    ).select(
        "run_id",
        "video_id",
        F.col("first.page_no").alias("page_no"),
        F.col("first.item_pos").alias("item_pos"),
        "copies",
    )


def unreadable_runs(items: DataFrame) -> DataFrame:
    """Run IDs with at least one video page whose body is not valid JSON."""
    return items.filter(F.col("reason") == UNREADABLE).select("run_id").distinct()


def first_kept_copies(items: DataFrame) -> DataFrame:
    """The first convertible copy of every video per run, by (page_no, item_pos)."""
    order = Window.partitionBy("run_id", "video_id").orderBy("page_no", "item_pos", "channel_id")
    return (
        items.filter(F.col("reason").isNull())
        .withColumn("_copy", F.row_number().over(order))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


NORMALIZED_COLUMNS = (
    "run_id",
    "channel_id",
    "video_id",
    "title",
    "published_at",
    "views",
    "likes",
    "comments",
    "duration_iso",
    "duration_seconds",
    "duration_text",
    "thumbnail_url",
    "collected_at",
    "published_date",
)


def normalize_items(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Converted items to flat video rows: drop bad runs, keep first copies, stamp the run time."""
    run_times = runs.select("run_id", "collected_at")
    kept = first_kept_copies(items.join(unreadable_runs(items), "run_id", "left_anti"))
    return kept.join(run_times, "run_id", "left").select(
        *[c for c in NORMALIZED_COLUMNS if c != "published_date"],
        F.to_date("published_at").alias("published_date"),
    ).select(*NORMALIZED_COLUMNS)


def normalize_video_pages(video_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Flat, validated, deduplicated video rows: one per video per run."""
    return normalize_items(written_once(parsed_items(video_pages), "items"), runs)


def publish_dates(video_pages: DataFrame) -> DataFrame:
    """Publish time and date of every item with an id; NULL when missing or not an instant."""
    return (
        with_id(parsed_items(video_pages))
        .select(
            "run_id",
            "page_no",
            "item_pos",
            "video_id",
            "published_at",
            F.to_date("published_at").alias("published_date"),
            "channel_id",
        )
        .dropDuplicates(list(landed.ITEM_KEY))
        .drop("channel_id")
    )


def best_thumbnail(video_pages: DataFrame) -> DataFrame:
    """Chosen thumbnail URL of every item with an id."""
    return (
        with_id(parsed_items(video_pages))
        .select("run_id", "page_no", "item_pos", "video_id", "thumbnail_url", "channel_id")
        .dropDuplicates(list(landed.ITEM_KEY))
        .drop("channel_id")
    )


def duration_seconds(video_pages: DataFrame) -> DataFrame:
    """Every distinct duration text of the landed items with its whole seconds."""
    return (
        real_items(parsed_items(video_pages))
        .select("duration_iso")
        .distinct()
        .select("duration_iso", iso_seconds(F.col("duration_iso")).alias("duration_seconds"))
    )


def duration_text(normalized: DataFrame) -> DataFrame:
    """Every distinct duration in seconds of the normalised videos as clock text."""
    return (
        normalized.select("duration_seconds")
        .distinct()
        .select("duration_seconds", clock_text(F.col("duration_seconds")).alias("duration_text"))
    )


def unreturned_video_ids(playlist_pages: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Listed IDs of a run that no readable detail page of the run returned."""
    listed = landed.scan_upload_ids(playlist_pages).groupBy("run_id", "video_id").agg(
        F.first("channel_id").alias("channel_id"), F.count("*").alias("times_listed")
    )
    returned = (
        landed.page_items(video_pages)
        .select("run_id", F.get_json_object("item_json", "$.id").alias("video_id"))
        .filter(F.col("video_id").isNotNull())
    )
    return listed.join(returned, ["run_id", "video_id"], "left_anti").select(
        "run_id", "channel_id", "video_id", "times_listed"
    )


def batch_video_ids(playlist_pages: DataFrame, size: int = 50) -> DataFrame:
    """Each run's listed IDs, in list order, cut into comma-joined batches of ``size``.

    Positions are numbered without a window over the whole run: per-page
    counts (one small row per page) give each page's offset, and the item
    number is that offset plus its position within the page.
    """
    ids = landed.scan_upload_ids(playlist_pages)
    pages = ids.groupBy("run_id", "page_no", "channel_id").agg(F.count("*").alias("n"))
    before = Window.partitionBy("run_id").orderBy("page_no", "channel_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pages.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = ids.join(offsets, ["run_id", "page_no", "channel_id"]).withColumn(
        "n_item", F.col("offset") + F.col("item_pos")
    )
    return (
        numbered.groupBy("run_id", F.floor(F.col("n_item") / size).cast("int").alias("batch_no"))
        .agg(
            F.first("channel_id").alias("channel_id"),
            F.count("*").cast("int").alias("n_ids"),
            F.array_sort(F.collect_list(F.struct("n_item", "video_id"))).alias("entries"),
        )
        .select(
            "run_id",
            "channel_id",
            "batch_no",
            "n_ids",
            F.array_join(F.transform("entries", lambda e: e["video_id"]), ",").alias("ids"),
        )
    )


def normalized_schema():
    """Schema of :func:`normalize_video_pages` rows."""
    from pyspark.sql import types as T

    kinds = dict(schemas.VIDEO_COLUMNS)
    return T.StructType([T.StructField(c, kinds[c], True) for c in NORMALIZED_COLUMNS])
