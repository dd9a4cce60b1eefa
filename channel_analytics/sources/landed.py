"""Landed API responses: channel, playlist and video detail pages.

A page body is parsed once into raw item texts.  Items stay text at this
level, so one malformed item cannot spoil the rest of its page, and an
unreadable body is flagged rather than silently read as empty.

Copies of a page (same run_id, channel_id and page_no) are identical.  They
are removed after the items are projected to their few needed columns, so no
page body is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas

PAGE_KEY = ("run_id", "channel_id", "page_no")
TEXT_STATISTICS = r'"statistics"\s*:\s*"'
ITEM_KEY = ("run_id", "channel_id", "page_no", "item_pos")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``items`` (raw item texts) and ``readable`` (the body is one JSON object).

    The body is parsed as the only element of an array that the body's own
    hash follows.  An empty body, a cut one and one with text after its end,
    closing brackets included, are all told from a good one.
    """
    mark = F.xxhash64("body")
    framed = F.concat(F.lit('{"page":['), F.col("body"), F.lit('],"mark":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(framed, f"page array<struct<{schemas.PAGE_BODY}>>, mark bigint")
    page = F.get(F.col("parsed.page"), F.lit(0))
    one = (F.size("parsed.page") == 1) & page.isNotNull() & (F.col("parsed.mark") == F.col("mark"))
    return (
        pages.select(*PAGE_KEY, "landed_at", parsed.alias("parsed"), mark.alias("mark"))
        .select(*PAGE_KEY, "landed_at", page.alias("page"), F.coalesce(one, F.lit(False)).alias("readable"))
        .select(
            *PAGE_KEY,
            "landed_at",
            F.col("page.items").alias("items"),
            F.col("page.nextPageToken").alias("next_page_token"),
            "readable",
        )
    )


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of every readable page copy: the page key, ``item_pos`` and ``item_json``."""
    parsed = parse_pages(pages)
    return parsed.filter("readable").select(
        *PAGE_KEY, F.posexplode("items").alias("item_pos", "item_json")
    )


def page_items_parsed(pages: DataFrame, item_schema) -> DataFrame:
    """One row per item, parsed into ``it`` by ``item_schema``, and one per unreadable page copy.

    ``text_statistics`` tells statistics given as a text from an object.  The items are parsed inside the array before it is exploded, so each item
    is parsed exactly once however many of its fields later filters read.
    """
    parsed = parse_pages(pages)
    structs = F.transform(
        F.col("items"),
        lambda raw: F.struct(
            F.from_json(raw, item_schema).alias("it"), raw.rlike(TEXT_STATISTICS).alias("text_statistics")
        ),
    )
    return (
        parsed.select(
            *PAGE_KEY,
            "readable",
            F.posexplode_outer(F.when(F.col("readable"), structs)).alias("item_pos", "item"),
        )
        .select(*PAGE_KEY, "readable", "item_pos", "item.it", "item.text_statistics")
        .filter(~F.col("readable") | F.col("item_pos").isNotNull())
    )


def scan_video_items(video_pages: DataFrame) -> DataFrame:
    """One row per raw item of each distinct readable video page, kept as JSON text."""
    return (
        page_items(video_pages)
        .dropDuplicates(list(ITEM_KEY))
        .select(*PAGE_KEY, F.col("item_pos").cast("int").alias("item_pos"), "item_json")
    )


def scan_upload_ids(playlist_pages: DataFrame) -> DataFrame:
    """Listed video IDs per run in (page_no, item_pos) order, repeats kept."""
    items = page_items(playlist_pages)
    entry = F.from_json("item_json", schemas.PLAYLIST_ITEM)
    return (
        items.select(
            *PAGE_KEY,
            F.col("item_pos").cast("int").alias("item_pos"),
            entry["contentDetails"]["videoId"].alias("video_id"),
        )
        .dropDuplicates(list(ITEM_KEY))
    )


def scan_channels(channel_pages: DataFrame) -> DataFrame:
    """One row per (run_id, channel_id): title, subscribers, uploads playlist and found flag."""
    parsed = parse_pages(channel_pages)
    first = F.from_json(F.get(F.col("items"), 0), schemas.CHANNEL_ITEM)
    found = F.coalesce(F.size("items") > 0, F.lit(False))
    subscribers = first["statistics"]["subscriberCount"]
    return (
        parsed.select(
            "run_id",
            "channel_id",
            F.when(found, first["snippet"]["title"]).alias("title"),
            F.when(found & subscribers.rlike(r"^-?[0-9]+\z"), subscribers.try_cast("bigint")).alias(
                "subscribers"
            ),
            F.when(found, first["contentDetails"]["relatedPlaylists"]["uploads"]).alias(
                "uploads_playlist_id"
            ),
            found.alias("found"),
        )
        .dropDuplicates(["run_id", "channel_id"])
    )
