"""Quota accounting boundaries and history laws checked against brute force."""

import datetime as dt
import random

from channel_analytics import schemas
from channel_analytics.operators import history as H
from channel_analytics.operators import quota as A

T0 = dt.datetime(2026, 1, 1)


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.API_CALLS)


def _costs(spark):
    return spark.createDataFrame([("channels.list", 1), ("playlistItems.list", 1), ("videos.list", 1)], schemas.ENDPOINT_COSTS)


def test_alert_levels(spark):
    rows = [(i, f"r{q}", "search.list", q, T0) for i, q in enumerate((6999, 7000, 8999, 9000, 10001))]
    usage = A.quota_usage(A.price_api_calls(_calls(spark, rows), _costs(spark)))
    got = {r.run_id: (r.alert, r.over_limit) for r in A.quota_alert(usage).collect()}
    assert got == {
        "r6999": ("normal", False), "r7000": ("warning", False), "r8999": ("warning", False),
        "r9000": ("critical", False), "r10001": ("critical", True),
    }


def test_usage_counts_entries_and_drops_copies(spark):
    rows = [(i, "r", "videos.list", 1, T0) for i in range(177)] + [(0, "r", "videos.list", 1, T0)]
    row = A.quota_usage(A.price_api_calls(_calls(spark, rows), _costs(spark))).collect()[0]
    assert (row.calls, row.quota_used, row.quota_pct, row.quota_left) == (177, 177, 1.77, 9823)


def _history(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for c in ("c1", "c2"):
        for r in range(4):
            when = T0 + dt.timedelta(days=30 * r)
            for v in range(12):
                if rnd.random() < 0.7:
                    views = None if rnd.random() < 0.1 else rnd.randint(0, 100)
                    rows.append((f"{c}v{v}", "t", None, views, rnd.randint(0, 9), rnd.randint(0, 9), "PT0S", 0,
                                 "0:00:00", "u", when, None, c, f"{c}@{r}", when + dt.timedelta(hours=1)))
    return rows


def test_new_and_gone_follow_the_law(spark):
    rows = _history(spark)
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = {r.run_id: r for r in H.new_videos_per_run(df).collect()}
    for c in ("c1", "c2"):
        prev = set()
        for r in range(4):
            now = {x[0] for x in rows if x[13] == f"{c}@{r}"}
            if not now:
                continue
            row = got[f"{c}@{r}"]
            assert (row.videos, row.new_videos, row.gone_videos) == (len(now), len(now - prev), len(prev - now))
            prev = now


def test_snapshot_growth_against_brute_force(spark):
    rows = _history(spark, 11)
    df = spark.createDataFrame(rows + rows[:5], schemas.HISTORY)
    got = {(r.run_id, r.video_id): r for r in H.snapshot_growth(H.dedupe_history(df)).collect()}
    assert len(got) == len(rows)
    by_video = {}
    for x in sorted(rows, key=lambda x: x[10]):
        by_video.setdefault((x[12], x[0]), []).append(x)
    for series in by_video.values():
        for before, after in zip(series, series[1:]):
            row = got[(after[13], after[0])]
            expected = None if before[3] is None or after[3] is None else after[3] - before[3]
            assert row.prev_run_id == before[13] and row.views_delta == expected
            assert row.days_between == (after[10] - before[10]).total_seconds() / 86400


def test_vanished_videos_one_row_per_gap(spark):
    rows = []
    for r, present in enumerate(({"a", "b"}, {"b"}, {"a", "b"}, {"b"})):
        for v in present:
            rows.append((v, "t", None, 1, 0, 0, "PT0S", 0, "0:00:00", "u", T0 + dt.timedelta(days=r), None, "c", f"run{r}", T0))
    got = sorted((r.video_id, r.last_run_id, r.next_run_id) for r in H.vanished_videos(spark.createDataFrame(rows, schemas.HISTORY)).collect())
    assert got == [("a", "run0", "run1"), ("a", "run2", "run3")]
