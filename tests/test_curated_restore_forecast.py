"""Curated tables, restore from backups, rankings, title terms and the forecast over made-up rows."""

import datetime as dt
import math
import random

import pytest

from channel_analytics import schemas
from channel_analytics.operators import forecast, movers, titles
from channel_analytics.operators import history as H
from channel_analytics.operators.versions import video_facts, video_versions
from channel_analytics.plans import curated, restore, sinks, store
from tests.test_growth import T0, made_up_history, record


def test_curated_facts_match_their_versions(spark, scratch):
    rows, stored = made_up_history(3)
    deduped = H.dedupe_history(spark.createDataFrame(stored, schemas.HISTORY))
    facts = curated.write(deduped, scratch).collect()
    assert len(facts) == len(rows)
    views = {(r[13], r[0]): r[3] for r in rows}
    series = {}
    for f in sorted(facts, key=lambda f: (f.collected_at, f.run_id)):
        now, before = views[f.run_id, f.video_id], series.get((f.channel_id, f.video_id), (None,))[0]
        assert f.views == now
        assert f.views_gained == (None if now is None or before is None else now - before)
        series[f.channel_id, f.video_id] = (now,)


def test_a_fact_without_version_is_found(spark):
    rows, _ = made_up_history(1)
    deduped = H.dedupe_history(spark.createDataFrame(rows, schemas.HISTORY))
    facts, versions = video_facts(deduped), video_versions(deduped)
    assert curated.unmatched(facts, versions).isEmpty()
    assert curated.unmatched(facts, versions.filter("version > 1")).count() == versions.filter("version = 1").count()


def test_restore_brings_back_every_value(spark, scratch):
    # Titles made up to be hard for CSV.
    hard = ['say "hi", all', "two\nlines\r\nthree", "back\\slash\\", "", None, "  edges ", "émoji 🎧", '"', ",", "\\\""]
    rows = [
        record(f"v{i}", "UCa", f"UCa@{r}", T0 + dt.timedelta(days=r, microseconds=7 * r), i + r, title=t, thumb=t)
        for r in range(3) for i, t in enumerate(hard)
    ]
    rows.append(record("w", "UCb", "UCb@0", T0, None, published=T0 - dt.timedelta(days=1)))
    saved = spark.createDataFrame(rows, schemas.HISTORY).select(*schemas.VIDEO_NAMES)
    sinks.backup_csv(saved, f"{scratch}/backups")
    expected = {(*r[:-1], r[13] in ("UCa@2", "UCb@0")) for r in rows}
    for _ in range(2):
        restored = restore.restore(spark, f"{scratch}/backups", f"{scratch}/store")
        assert sorted(map(tuple, restored.collect()), key=str) == sorted(expected, key=str)
    assert store.read(spark, f"{scratch}/store", store.CURRENT).count() == len(hard) + 1


def test_ranking_changes_count_ranks_far_below_the_list(spark):
    dice, rows = random.Random(5), []
    for r, day in enumerate((0, 170, 190, 365)):
        for v in range(40):
            if dice.random() < 0.9:
                views = None if dice.random() < 0.1 else dice.randrange(25)
                rows.append(record(f"v{v:02}", "UCa", f"UCa@{r}", T0 + dt.timedelta(days=day), views))
    rows.append(record("only", "UCb", "UCb@0", T0, 5))
    found = movers.ranking_changes(H.dedupe_history(spark.createDataFrame(rows, schemas.HISTORY)), k=3)

    def ranks(run):
        ordered = sorted((r for r in rows if r[13] == run), key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
        return {r[0]: (n, r[3]) for n, r in enumerate(ordered, 1)}

    # Six months before day 365 lies closest to day 190.
    now, before, none = ranks("UCa@3"), ranks("UCa@2"), (None, None)
    expected = {
        v: (*now.get(v, none), *before.get(v, none)) for v in now | before
        if (now.get(v, none)[0] or 99) <= 3 or (before.get(v, none)[0] or 99) <= 3
    }
    got = {r.video_id: (r["rank"], r["value"], r.prev_rank, r.prev_value) for r in found.filter("metric = 'views'").collect()}
    assert got == expected
    assert {r.channel_id for r in found.collect()} == {"UCa"}


def test_title_terms(spark):
    rows = [
        ("c", "Jazz  night: JAZZ", 10), ("c", "Café jazz", 20), ("c", "café", 60), ("c", None, 30),
        ("c", "jazz", None), ("d", "-1 ́x", 0),
    ]
    found = titles.title_terms(spark.createDataFrame(rows, "channel_id string, title string, views long"))
    got = {(r.channel_id, r.term): (r.videos, r.avg_views, r.other_avg_views, r.multiple) for r in found.collect()}
    assert got == {
        ("c", "jazz"): (2, 15, 45, 15 / 45), ("c", "night"): (1, 10, 110 / 3, 10 / (110 / 3)),
        ("c", "jazz night"): (1, 10, 110 / 3, 10 / (110 / 3)), ("c", "café"): (2, 40, 20, 2),
        ("c", "café jazz"): (1, 20, 100 / 3, 0.6), ("d", "1"): (1, 0, None, None), ("d", "x"): (1, 0, None, None),
    }


def test_forecast_follows_the_growth_of_other_videos(spark):
    """Views that level off within 32 days: the curve is recovered and foretells the next collection."""
    rows, ages = [], {}
    for v in range(60):
        born = T0 + dt.timedelta(days=3 * v)
        for r, day in enumerate((60, 120, 180)):
            age = day - 3 * v
            if age > 0:
                views = round(1e6 * (1 - math.exp(-age / 32)))
                rows.append(record(f"v{v}", "UCa", f"UCa@{r}", T0 + dt.timedelta(days=day), views, published=born))
                ages[f"v{v}"] = age
    last = T0 + dt.timedelta(days=180)
    rows += [record("undated", "UCa", "UCa@2", last, 50), record("unknown", "UCa", "UCa@2", last, None)]
    target = last + dt.timedelta(days=40)
    runs = [("a", "UCa", target, None), ("b", "UCa", target + dt.timedelta(days=9), None), ("c", "UCa", last, None)]
    deduped = H.dedupe_history(spark.createDataFrame(rows, schemas.HISTORY))
    assert forecast.learnt_days(deduped).first()[0] == pytest.approx(32)
    found = {r.video_id: r for r in forecast.views_forecast(deduped, spark.createDataFrame(runs, schemas.RUNS)).collect()}
    assert set(found) == {*ages, "undated"}
    assert found["undated"].predicted_views == pytest.approx(50)
    for video, age in ages.items():
        assert found[video].target_at == target
        assert found[video].predicted_views == pytest.approx(1e6 * (1 - math.exp(-(age + 40) / 32)), rel=1e-3)


def test_forecast_without_any_growth_known(spark):
    deduped = H.dedupe_history(spark.createDataFrame([record("v", "UCa", "UCa@0", T0, 9, published=T0)], schemas.HISTORY))
    runs = spark.createDataFrame([("n", "UCa", T0 + dt.timedelta(days=1), None)], schemas.RUNS)
    assert forecast.views_forecast(deduped, runs).first().predicted_views == pytest.approx(9)
