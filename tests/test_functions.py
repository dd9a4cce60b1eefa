"""Column functions: durations, clock text, thumbnails, instants, rounding."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channel_analytics.functions import measures as M
from channel_analytics.functions.durations import clock_text, iso_seconds
from channel_analytics.functions.thumbnails import best_thumbnail_url
from channel_analytics.functions.timestamps import months_back_cutoff, parse_utc_instant

DURATIONS = {
    "PT59S": 59, "PT30M": 1800, "PT1H0M1S": 3601, "P1DT2H3M4S": 93784, "P1W": 604800,
    "PT1.9S": 1, "PT1,5M": 90, "P0D": 0, "P1M": 0, "junk": 0, "": 0, "PT1.15M": 69,
    "P": 0, "PT": 0, "-PT5S": 0, "pt5s": 0, " PT5S": 0, "P1Y2M3DT4H": 3 * 86400 + 4 * 3600,
    "P2W1D": 2 * 604800 + 86400, "PT36M44S": 2204,
    "PT" + "9" * 29 + "S": 0, "PT1H" + "9" * 40 + "S": 0, "P" + "9" * 27 + "W": 0,
}


def test_iso_seconds(spark):
    df = spark.createDataFrame([(k,) for k in DURATIONS] + [(None,)], "d string")
    got = {r.d: r.s for r in df.select("d", iso_seconds(F.col("d")).alias("s")).collect()}
    for text, seconds in DURATIONS.items():
        assert got[text] == seconds, text
    assert got[None] == 0


def _python_clock(seconds):
    return str(dt.timedelta(seconds=seconds))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40 * 86400), min_size=1, max_size=30))
def test_clock_text_matches_timedelta(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s long")
    for row in df.select("s", clock_text(F.col("s")).alias("t")).collect():
        assert row.t == _python_clock(row.s)


def test_clock_text_examples(spark):
    df = spark.createDataFrame([(0,), (3723,), (93784,), (172800,)], "s long")
    got = [r.t for r in df.select(clock_text(F.col("s")).alias("t")).collect()]
    assert got == ["0:00:00", "1:02:03", "1 day, 2:03:04", "2 days, 0:00:00"]


def test_best_thumbnail(spark):
    schema = "id string, th struct<maxres: struct<url: string>, high: struct<url: string>, medium: struct<url: string>, default: struct<url: string>>"
    rows = [
        ("a", ({"url": ""}, {"url": "h"}, None, {"url": "d"})),
        ("b", (None, None, None, None)),
        ("c", None),
        ("d", ({"url": "m"}, {"url": "h"}, {"url": "me"}, {"url": "d"})),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.id: r.u for r in df.select("id", best_thumbnail_url(F.col("th"), F.col("id")).alias("u")).collect()}
    assert got == {
        "a": "h",
        "b": "https://img.youtube.com/vi/b/hqdefault.jpg",
        "c": "https://img.youtube.com/vi/c/hqdefault.jpg",
        "d": "m",
    }


def test_parse_utc_instant(spark):
    rows = [("2024-03-01T01:02:03Z",), ("2024-03-01T01:02:03.5Z",), ("06/07/2024 20:46",), ("2024-13-01T00:00:00Z",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(parse_utc_instant(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 1, 2, 3), dt.datetime(2024, 3, 1, 1, 2, 3, 500000), None, None, None]


def test_month_cutoff_spills_past_month_end():
    assert months_back_cutoff("2024-02-29", 24) == dt.datetime(2022, 3, 1)
    assert months_back_cutoff("2027-01-01", 24) == dt.datetime(2025, 1, 1)
    assert months_back_cutoff("2024-03-31", 1) == dt.datetime(2024, 3, 2)


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 100000), (-1005, 100000), (1, 3), (2, 3), (5, 0), (None, 4), (1, 8)], "n long, d long")
    got = [r.r for r in df.select(M.ratio("n", "d", 2).alias("r")).collect()]
    assert got == [0.01, -0.01, 0.33, 0.67, None, None, 0.13]
    wide = [r.r for r in df.select(M.ratio("n * 100", "d", 2).alias("r")).collect()]
    assert wide == [1.01, -1.01, 33.33, 66.67, None, None, 12.5]
