"""CSV exports, per-run backups, snapshot replace, replay and restart of the load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from channel_analytics import schemas
from channel_analytics.plans import load, sinks, store
from tests.pages import page, pages_df, runs_df, video
from tests.snapshots import BASE, snapshot

T1 = dt.datetime(2026, 1, 1, 12)
T2 = dt.datetime(2026, 2, 1, 12)
T0 = dt.datetime(2025, 12, 1, 12)
R0, R1, R2 = "UCc@20251201T120000Z", "UCc@20260101T120000Z", "UCc@20260201T120000Z"


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up titles with the characters that break naive CSV.
    df = snapshot(spark, [("a", 1, 0, 0, BASE, 1), ("b", None, 0, 0, None, 0)]).withColumn(
        "title", F.when(F.col("video_id") == "a", F.lit(' Ep. 1, "quoted"\nline 👀 café ')).otherwise(F.lit(""))
    )
    target = os.path.join(scratch, "csv")
    sinks.export_csv(df, target)
    sinks.export_csv(df, target)
    back = sinks.read_csv(spark, target)
    assert back.count() == 2
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_backups_one_folder_per_run(spark, scratch):
    base = snapshot(spark, [("a", 1, 0, 0, BASE, 1), ("b", 2, 0, 0, BASE, 1)])
    two_runs = base.withColumn("run_id", F.when(F.col("video_id") == "a", "r1").otherwise("r2"))
    sinks.backup_csv(two_runs, scratch)
    sinks.backup_csv(two_runs.filter("run_id = 'r1'").withColumn("views", F.lit(9)), scratch)
    got = {(r.backup, r.video_id, r.views) for r in sinks.read_backups(spark, scratch).collect()}
    assert got == {("snapshot_r1_20240115_100000", "a", 9), ("snapshot_r2_20240115_100000", "b", 2)}


def _landing(spark, runs_pages):
    channel, videos = [], []
    for run, ids in runs_pages.items():
        channel.append(page(run, 0, channel_id="UCc", body='{"items": [{"id": "UCc", "snippet": {"title": "C"}}]}'))
        videos.append(page(run, 0, [video(v) for v in ids], channel_id="UCc"))
    runs = runs_df(spark, [(R0, "UCc", T0, T0), (R1, "UCc", T1, T1 + dt.timedelta(minutes=1)), (R2, "UCc", T2, None)])
    calls = spark.createDataFrame([(1, R1, "videos.list", 1, T1), (2, R2, "search.list", 100, T2)], schemas.API_CALLS)
    costs = spark.createDataFrame([("videos.list", 1)], schemas.ENDPOINT_COSTS)
    return load.Landing(pages_df(spark, channel), pages_df(spark, []), pages_df(spark, videos), runs, calls, costs)


def _state(spark, root):
    current = sorted((r.run_id, r.video_id) for r in store.read(spark, root, store.CURRENT).collect())
    history = sorted((r.run_id, r.video_id) for r in store.read(spark, root, store.HISTORY).collect())
    log = sorted((r.run_id, r.videos_saved, r.quota_used) for r in store.read(spark, root, store.RUN_LOG).collect())
    return current, history, log


def test_replace_replay_and_no_rollback(spark, scratch):
    load.load_landed_runs(spark, _landing(spark, {R1: ["a", "b"]}), scratch)
    rows = load.load_landed_runs(spark, _landing(spark, {R1: ["a", "b"], R2: ["b", "c"]}), scratch).collect()
    assert sorted(r.run_id for r in rows) == [R1, R2]
    first = _state(spark, scratch)
    current, history, log = first
    assert current == [(R2, "b"), (R2, "c")]
    assert len(history) == 4
    assert log == [(R1, 2, 1), (R2, 2, 100)]
    load.load_landed_runs(spark, _landing(spark, {R1: ["a", "b"], R2: ["b", "c"]}), scratch)
    assert _state(spark, scratch) == first
    load.load_landed_runs(spark, _landing(spark, {R0: ["old"]}), scratch)
    assert _state(spark, scratch)[0] == current
    csv = sinks.read_csv(spark, store.path(scratch, store.CURRENT_CSV))
    assert sorted(r.video_id for r in csv.collect()) == ["b", "c"]


def test_restart_after_a_stop_ends_in_the_same_state(spark, scratch):
    landing = _landing(spark, {R1: ["a", "b"], R2: ["b", "c"]})
    complete = os.path.join(scratch, "complete")
    load.load_landed_runs(spark, landing, complete)
    stopped = os.path.join(scratch, "stopped")
    _, saved, _ = load.gate(landing)
    sinks.append_history(saved.filter(F.col("run_id") == R2), stopped, F.current_timestamp().cast("timestamp_ntz"))
    load.load_landed_runs(spark, landing, stopped)
    assert _state(spark, stopped) == _state(spark, complete)


def test_unreadable_run_writes_nothing(spark, scratch):
    landing = _landing(spark, {R1: ["a"]})
    bad = pages_df(spark, [page(R1, 0, [video("a")], channel_id="UCc"), page(R1, 1, body='{"items": [', channel_id="UCc")])
    landing.video_pages = bad
    assert load.load_landed_runs(spark, landing, scratch).count() == 0
    assert _state(spark, scratch) == ([], [], [])


def test_empty_page_makes_the_run_unreadable(spark, scratch):
    # Made-up bodies, damaged on purpose.
    for body in ("", "  ", '{"items": []} trailing', '{"items": []}] junk', '{"items":[]}],"mark":1} junk', "null"):
        landing = _landing(spark, {R1: ["a"]})
        extra = page(R1, 1, body=body, channel_id="UCc")
        landing.video_pages = pages_df(spark, [page(R1, 0, [video("a")], channel_id="UCc"), extra])
        assert load.load_landed_runs(spark, landing, scratch).count() == 0


def test_stray_page_leaves_the_other_channel_alone(spark, scratch):
    landing = _landing(spark, {R1: ["a"]})
    runs = runs_df(spark, [(R1, "UCc", T1, None), ("UCb@x", "UCb", T0, None)])
    other = snapshot(spark, [("b1", 1, 0, 0, BASE, 1, "UCb"), ("b2", 1, 0, 0, BASE, 1, "UCb")])
    store.seed_current(scratch, other.withColumn("run_id", F.lit("UCb@x")), runs)
    landing.runs = runs
    stray = page(R1, 1, [video("s")], channel_id="UCb")
    landing.video_pages = pages_df(spark, [page(R1, 0, [video("a")], channel_id="UCc"), stray])
    rows = load.replace_current_from_landing(spark, landing, scratch).collect()
    assert sorted((r.channel_id, r.video_id) for r in rows) == [("UCb", "b1"), ("UCb", "b2"), ("UCb", "s"), ("UCc", "a")]
