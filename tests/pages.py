"""Builders of small landed-page tables for tests; every value is made up."""

from __future__ import annotations

import datetime as dt
import json

from channel_analytics import schemas

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def page(run_id, page_no, items=None, body=None, channel_id="UCtest", landed=T0):
    if body is None:
        body = json.dumps({"kind": "youtube#videoListResponse", "items": items or []}, ensure_ascii=False)
    return (run_id, channel_id, page_no, T0, landed, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAGE)


def video(vid, views="100", likes="10", comments="1", title="Made-up title", published="2024-03-01T01:02:03Z",
          duration="PT1H2M3S", thumbs=None, **extra):
    item = {"kind": "youtube#video", "id": vid, "snippet": {"title": title, "publishedAt": published}}
    if thumbs is not None:
        item["snippet"]["thumbnails"] = thumbs
    stats = {}
    for key, value in (("viewCount", views), ("likeCount", likes), ("commentCount", comments)):
        if value is not None:
            stats[key] = value
    item["statistics"] = stats
    if duration is not None:
        item["contentDetails"] = {"duration": duration}
    item.update(extra)
    return item


def runs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RUNS)
