"""Builders of small snapshot tables for tests; every value is made up."""

import datetime as dt

from channel_analytics import schemas

BASE = dt.datetime(2024, 1, 15, 10, 0, 0)


def snapshot(spark, rows):
    """Rows of (video_id, views, likes, comments, published_at, duration_seconds[, channel_id])."""
    full = []
    for r in rows:
        vid, views, likes, comments, published, seconds = r[:6]
        channel = r[6] if len(r) > 6 else "ch"
        full.append((
            vid, f"title {vid}", published, views, likes, comments, "PT0S", seconds, "0:00:00",
            f"https://example.com/{vid}.jpg", BASE, published.date() if published else None, channel, "run",
        ))
    return spark.createDataFrame(full, schemas.VIDEO)
