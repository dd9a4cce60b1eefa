"""Choice of a video's thumbnail URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes tried in order; any other size (such as 'standard') is ignored.
THUMBNAIL_ORDER = ("maxres", "high", "medium", "default")
# Fallback when no size has a URL: the public still-image address of the video.
FALLBACK_PREFIX = "https://img.youtube.com/vi/"
FALLBACK_SUFFIX = "/hqdefault.jpg"


def best_thumbnail_url(thumbnails: Column, video_id: Column) -> Column:
    """First non-empty URL among maxres, high, medium and default, else the fallback."""
    candidates = [F.nullif(thumbnails[size]["url"], F.lit("")) for size in THUMBNAIL_ORDER]
    fallback = F.concat(F.lit(FALLBACK_PREFIX), video_id, F.lit(FALLBACK_SUFFIX))
    return F.coalesce(*candidates, fallback)
