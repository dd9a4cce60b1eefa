"""Declared schemas of the stored tables, the landed pages and their JSON payloads."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, D, DBL, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.DoubleType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# One row per video per run; the current snapshot and the history share it.
VIDEO_COLUMNS = (
    ("video_id", S),
    ("title", S),
    ("published_at", TS),
    ("views", L),
    ("likes", L),
    ("comments", L),
    ("duration_iso", S),
    ("duration_seconds", L),
    ("duration_text", S),
    ("thumbnail_url", S),
    ("collected_at", TS),
    ("published_date", D),
    ("channel_id", S),
    ("run_id", S),
)
VIDEO = _struct(*VIDEO_COLUMNS)
VIDEO_NAMES = [name for name, _ in VIDEO_COLUMNS]
HISTORY = _struct(*VIDEO_COLUMNS, ("loaded_at", TS))
HISTORY_NAMES = [field.name for field in HISTORY.fields]

# Columns a snapshot must carry before anything is written.
REQUIRED_VIDEO_COLUMNS = (
    "video_id",
    "title",
    "published_at",
    "views",
    "likes",
    "comments",
    "thumbnail_url",
)

RUNS = _struct(("run_id", S), ("channel_id", S), ("collected_at", TS), ("finished_at", TS))
API_CALLS = _struct(
    ("call_id", L), ("run_id", S), ("endpoint", S), ("quantity", L), ("called_at", TS)
)
ENDPOINT_COSTS = _struct(("endpoint", S), ("unit_cost", L))
# The API project whose key each run used.
RUN_PROJECTS = _struct(("run_id", S), ("project_id", S))

# One row per landed response file; channel, playlist and video pages alike.
LANDED_PAGE = _struct(
    ("run_id", S),
    ("channel_id", S),
    ("page_no", L),
    ("fetched_at", TS),
    ("landed_at", TS),
    ("body", S),
)

RUN_LOG = _struct(
    ("run_id", S),
    ("channel_id", S),
    ("collected_at", TS),
    ("videos_saved", L),
    ("api_calls", L),
    ("quota_used", L),
    ("quota_pct", DBL),
    ("elapsed_seconds", DBL),
    ("total_views", L),
    ("total_likes", L),
    ("total_comments", L),
)

TABLES = {
    "video_current": VIDEO,
    "video_history": HISTORY,
    "runs": RUNS,
    "api_calls": API_CALLS,
    "endpoint_costs": ENDPOINT_COSTS,
    "run_projects": RUN_PROJECTS,
    "channel_pages": LANDED_PAGE,
    "playlist_pages": LANDED_PAGE,
    "video_pages": LANDED_PAGE,
}

# JSON payloads.  Only the parts that are read are declared; items stay raw
# text at the page level so that one odd item cannot spoil its page.
PAGE_BODY = "items: array<string>, nextPageToken: string"

CHANNEL_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S))),
    ("statistics", _struct(("subscriberCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)

PLAYLIST_ITEM = _struct(("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))))

_THUMB = _struct(("url", S))
VIDEO_ITEM = _struct(
    ("id", S),
    (
        "snippet",
        _struct(
            ("publishedAt", S),
            ("title", S),
            (
                "thumbnails",
                _struct(("maxres", _THUMB), ("high", _THUMB), ("medium", _THUMB), ("default", _THUMB)),
            ),
        ),
    ),
    # Kept as raw text: it is sometimes a plain string instead of an object.
    ("statistics", S),
    ("contentDetails", _struct(("duration", S))),
)
VIDEO_STATISTICS = _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))
