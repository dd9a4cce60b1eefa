"""Reports and loads over small made-up tables whose right rows are known."""

import datetime as dt

from channel_analytics import schemas
from channel_analytics.operators import history as H
from channel_analytics.operators import quota as A
from channel_analytics.operators import reports as R
from channel_analytics.operators import trends as T
from channel_analytics.plans import channel_figures, dashboard, load, store
from channel_analytics.sources import landed
from tests.pages import T0, page, pages_df, runs_df, video
from tests.snapshots import BASE, snapshot

DAY = dt.timedelta(days=1)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_scan_video_items_keeps_raw_items_once(spark):
    items = '{"items": [{"id": "a"}, {"id":"a" }, 7]}'
    rows = [page("r", 3, body=items), page("r", 3, body=items, landed=T0 + DAY), page("r", 4, body='{"items": ['), page("r", 5, body='{"items": []}')]
    got = rows_of(landed.scan_video_items(pages_df(spark, rows)))
    assert [r[:4] for r in got] == [("r", "UCtest", 3, 0), ("r", "UCtest", 3, 1), ("r", "UCtest", 3, 2)]
    assert [r[4].replace(" ", "") for r in got] == ['{"id":"a"}', '{"id":"a"}', "7"]


def test_run_throughput(spark):
    listed = '{"items": [{"contentDetails": {"videoId": "a"}}, {"contentDetails": {"videoId": "a"}}]}'
    channels = pages_df(spark, [page(r, 0, body='{"items": []}') for r in ("r1", "r2", "r3")])
    runs = runs_df(spark, [("r1", "UCtest", T0, T0 + dt.timedelta(seconds=9)), ("r2", "UCtest", T0, T0 + dt.timedelta(seconds=5)), ("r3", "UCtest", T0, None)])
    got = rows_of(A.run_throughput(channels, pages_df(spark, [page("r1", 0, body=listed)]), runs))
    assert got == [("r1", 9.0, 2, 4.5), ("r2", 5.0, 0, 5.0), ("r3", None, 0, None)]


def test_subscriber_history(spark):
    schema = "run_id string, channel_id string, subscribers long, found boolean"
    channels = spark.createDataFrame([("r1", "UCa", 10, True), ("r2", "UCa", 99, False), ("r3", "UCa", 7, True), ("r4", "UCa", None, True)], schema)
    runs = runs_df(spark, [(f"r{i}", "UCa", T0 + i * DAY, None) for i in range(1, 5)])
    assert [r[3:] for r in rows_of(A.subscriber_history(channels, runs))] == [(10, None, None), (7, 10, -3), (None, 7, None)]


def test_daily_quota_and_failed_runs(spark):
    calls = [(1, "r1", "videos.list", 6000, T0), (2, "r2", "videos.list", 1000, T0), (3, "r2", "search.list", 2, T0 + DAY)]
    priced = A.price_api_calls(spark.createDataFrame(calls, schemas.API_CALLS), spark.createDataFrame([("videos.list", 1)], schemas.ENDPOINT_COSTS))
    day = T0.date()
    assert rows_of(A.daily_quota_usage(priced)) == [(day, 2, 2, 7000, 70.0, 3000, "warning"), (day + DAY, 1, 1, 2, 0.02, 9998, "normal")]
    runs = runs_df(spark, [("r1", "UCa", T0, T0), ("r2", "UCa", T0, None), ("r3", "UCa", T0, None)])
    history = spark.createDataFrame([], schemas.HISTORY)
    assert rows_of(A.failed_runs(runs, priced, history)) == [("r2", "UCa", T0, 2, 1002, T0 + DAY, False), ("r3", "UCa", T0, 0, 0, None, False)]


def _history(spark):
    def row(video, run, day, views, loaded=0):
        return (video, "t", None, views, 1, 2, "PT0S", 0, "0:00:00", "u", T0 + day * DAY, None, "UCa", run, T0 + (day + loaded) * DAY)

    return spark.createDataFrame(
        [row("a", "r1", 0, 10), row("a", "r1", 0, 11, 2), row("b", "r1", 0, None), row("a", "r2", 5, 30), row("a", "r2", 5, 30)], schemas.HISTORY
    )


def test_views_over_time_and_load_audit(spark):
    history = _history(spark)
    assert rows_of(H.channel_views_over_time(H.dedupe_history(history))) == [
        ("r1", "UCa", T0, 2, 11, 2, 4, None, None), ("r2", "UCa", T0 + 5 * DAY, 1, 30, 1, 2, 11, 19),
    ]
    assert rows_of(H.history_load_audit(history)) == [
        ("r1", "UCa", T0, 2, 3, 2, T0, 0.0, True), ("r2", "UCa", T0 + 5 * DAY, 1, 2, 1, T0 + 5 * DAY, 0.0, False),
    ]
    assert rows_of(T.approx_distinct_videos(history)) == [("UCa", 5, 2)]


def test_periods_are_set_against_the_one_before(spark):
    rows = [("a", 10, 0, 0, dt.datetime(2023, 2, 1), 0), ("b", 30, 0, 0, dt.datetime(2023, 9, 1), 0), ("c", 60, 0, 0, dt.datetime(2024, 12, 31), 0)]
    got = {r.period: (r.videos, r.prev_videos, r.views_change_pct) for r in T.half_year_comparison(snapshot(spark, rows)).collect()}
    assert got == {"2023-H1": (1, None, None), "2023-H2": (1, 1, 200.0), "2024-H2": (1, None, None)}
    got = {r.period: (r.videos, r.prev_videos, r.views_change_pct) for r in T.year_over_year(snapshot(spark, rows)).collect()}
    assert got == {"2023": (2, None, None), "2024": (1, 2, 50.0)}


def test_reports_per_channel(spark):
    rows = [(f"{c}{i}", i * 10, 9 - i, i % 2, BASE + i * DAY, 0, c) for c in ("x", "y") for i in range(4)]
    videos = snapshot(spark, rows)
    got = {(r.channel_id, r.video_id): (r.in_top_views, r.in_top_likes, r.in_top_comments) for r in R.top_overlap(videos, k=1, by=("channel_id",)).collect()}
    assert got == {(c, f"{c}{i}"): flags for c in ("x", "y") for i, flags in {0: (False, True, False), 1: (False, False, True), 3: (True, False, False)}.items()}
    got = rows_of(R.first_vs_latest(videos, n=2, by=("channel_id",)))
    assert got == [(c, *r) for c in ("x", "y") for r in [("first", 5.0, 9.0, 1.0, BASE, BASE + DAY), ("latest", 25.0, 7.0, 1.0, BASE + 2 * DAY, BASE + 3 * DAY)]]


def test_very_large_counters_have_rates(spark):
    top = R.top_by_views(snapshot(spark, [("a", 2 * 10**18, 10**18, 9 * 10**18, BASE, 1)])).first()
    assert (top.like_rate, top.comment_rate, top.engagement_rate) == (50.0, 450.0, 500.0)
    assert R.channel_kpis(snapshot(spark, [("a", 2 * 10**15, 10**15, 0, BASE, 1)])).first().avg_engagement_rate == 50.0


def _landing(spark, runs):
    """Landed runs {run_id: [items]} of the channels that their IDs name."""
    body = '{"items": [{"id": "c", "snippet": {"title": "C"}}]}'
    channels = [page(r, 0, body=body, channel_id=r[:3]) for r in runs]
    videos = [page(r, 0, items, channel_id=r[:3]) for r, items in runs.items()]
    table = runs_df(spark, [(r, r[:3], T0 + int(r[-1]) * DAY, T0 + int(r[-1]) * DAY) for r in runs])
    calls, costs = spark.createDataFrame([], schemas.API_CALLS), spark.createDataFrame([], schemas.ENDPOINT_COSTS)
    return load.Landing(pages_df(spark, channels), pages_df(spark, []), pages_df(spark, videos), table, calls, costs)


def test_one_absurd_duration_does_not_stop_a_load(spark, scratch):
    odd = video("odd", duration="PT" + "9" * 29 + "S")
    rows = load.load_landed_runs(spark, _landing(spark, {"UCa@1": [odd, video("fine")]}), scratch).collect()
    assert [r.videos_saved for r in rows] == [2]
    assert {r.video_id: r.duration_seconds for r in store.read(spark, scratch, store.CURRENT).collect()} == {"odd": 0, "fine": 3723}


def test_quarantine_summary(spark, scratch):
    items = [video("a"), video("b", views="n/a"), video("c", views="1.5"), video(None)]
    load.load_landed_runs(spark, _landing(spark, {"UCa@1": items}), scratch)
    assert rows_of(load.quarantine_summary(spark, scratch)) == [("UCa@1", "bad_counter", 2), ("UCa@1", "missing_id", 1)]


def test_dashboard_refresh(spark, scratch):
    current = snapshot(spark, [("a", 30, 1, 2, BASE, 0, "UCa"), ("b", 10, 1, 2, BASE, 0, "UCb")])
    got = {r.channel_id: (r.total_views, r["rank"], r.view_share, r.last_run_id, r.last_views_change) for r in dashboard.refresh(current, _history(spark), scratch).collect()}
    assert got == {"UCa": (30, 1, 75.0, "r2", 19), "UCb": (10, 2, 25.0, None, None)}
    assert spark.read.parquet(f"{scratch}/dashboard/views_over_time").count() == 2


def _tables(spark, root):
    return store.read(spark, root, store.CURRENT).drop("owner_id"), store.read(spark, root, store.HISTORY)


def _files(spark, root):
    """Channel partitions of the stored figures, each with the names of its files."""
    rows = spark.read.parquet(f"{root}/figures/kpis").selectExpr("owner", "_metadata.file_name").collect()
    return {r[0]: r[1] for r in rows}


def test_only_changed_channels_are_refreshed(spark, scratch):
    load.load_landed_runs(spark, _landing(spark, {"UCa@1": [video("a")], "UCb@1": [video("b", views="5")]}), scratch)
    first = channel_figures.refresh(spark, *_tables(spark, scratch), scratch)
    assert rows_of(first) == [("UCa",), ("UCb",)]
    before = _files(spark, scratch)

    load.load_landed_runs(spark, _landing(spark, {"UCa@2": [video("a", views="700"), video("c")]}), scratch)
    current, history = _tables(spark, scratch)
    assert rows_of(channel_figures.refresh(spark, current, history, scratch)) == [("UCa",)]
    after = _files(spark, scratch)
    assert after["UCb"] == before["UCb"] and after["UCa"] != before["UCa"]
    assert rows_of(channel_figures.read_kpis(spark, scratch)) == rows_of(R.channel_kpis(current, by=("channel_id",)))
    whole = H.channel_views_over_time(H.dedupe_history(history, H.COUNTER_COLUMNS))
    assert rows_of(channel_figures.read_views_over_time(spark, scratch)) == rows_of(whole)

    assert channel_figures.refresh(spark, *_tables(spark, scratch), scratch).count() == 0
    assert _files(spark, scratch) == after


def test_figures_of_many_channels_are_written_by_many_tasks(spark, scratch):
    current = snapshot(spark, [(f"v{i}", i, 0, 0, BASE, 0, f"UC{i}") for i in range(60)])
    channel_figures.refresh(spark, current, spark.createDataFrame([], schemas.HISTORY), scratch)
    # A file's name starts with the number of the task that wrote it.
    tasks = {name.split("-")[1] for name in _files(spark, scratch).values()}
    assert len(tasks) >= min(spark.sparkContext.defaultParallelism, 8)


def test_a_channel_that_leaves_the_snapshot_leaves_the_figures(spark, scratch):
    both = snapshot(spark, [("a", 1, 0, 0, BASE, 0, "UCa"), ("s", 1, 0, 0, BASE, 0, "UCb")])
    history = spark.createDataFrame([], schemas.HISTORY)
    channel_figures.refresh(spark, both, history, scratch)
    channel_figures.refresh(spark, both.filter("channel_id = 'UCa'"), history, scratch)
    assert [r.channel_id for r in channel_figures.read_kpis(spark, scratch).collect()] == ["UCa"]
    assert channel_figures.refresh(spark, both.filter("channel_id = 'UCa'"), history, scratch).count() == 0
