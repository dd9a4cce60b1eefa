"""Growth, versions, reconciliation and planning against plain Python over made-up rows."""

import calendar
import datetime as dt
import random
from collections import defaultdict

import pytest

from channel_analytics import schemas
from channel_analytics.operators import growth as G
from channel_analytics.operators import history as H
from channel_analytics.operators import quality as Q
from channel_analytics.operators import quota as A
from channel_analytics.operators import versions as V

T0 = dt.datetime(2024, 8, 20, 7, 30, 15)
DAY = 86400


def record(video, channel, run, when, views, likes=0, comments=0, title="t", published=None, thumb="u", loaded=None):
    return (video, title, published, views, likes, comments, "PT0S", 0, "0:00:00", thumb, when,
            published and published.date(), channel, run, loaded or when + dt.timedelta(hours=1))


def made_up_history(seed):
    """Several channels and runs with gaps, NULL views, equal collection times, repeats and replays."""
    dice, rows = random.Random(seed), []
    for c in ("UCa", "UCb", "UCc"):
        births = [T0 + dt.timedelta(days=dice.randrange(-400, 500), seconds=dice.randrange(DAY)) for _ in range(9)]
        when = T0
        for r in range(9):
            when = when if r == 4 else when + dt.timedelta(days=dice.choice([3, 40, 90, 200]), seconds=dice.randrange(DAY))
            for v, born in enumerate(births):
                if born > when or dice.random() < 0.2:
                    continue
                rows.append(record(
                    f"{c}v{v}", c, f"{c}@{r}", when, None if dice.random() < 0.1 else dice.randint(0, 900) + 100 * r,
                    dice.randint(0, 90), dice.randint(0, 9), dice.choice(["Old title", "old title", None]),
                    None if v == 0 else born, dice.choice(["u1", "u2"]),
                ))
    replayed = [(*r[:3], 7, *r[4:-1], r[-1] - dt.timedelta(minutes=5)) for r in rows[:6]]
    return rows, rows + replayed + rows[-4:]


def months_later(moment, months):
    index = moment.year * 12 + moment.month - 1 + months
    year, month = index // 12, index % 12 + 1
    return moment.replace(year=year, month=month, day=min(moment.day, calendar.monthrange(year, month)[1]))


def series_of(rows):
    """Rows with views per video in time order; of equal times the greatest run."""
    by = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r[13]):
        if r[3] is not None:
            by[r[12], r[0]][r[10]] = r
    return {k: [v[t] for t in sorted(v)] for k, v in by.items()}


def half_start(half):
    return dt.datetime(half // 2, 7 if half % 2 else 1, 1)


@pytest.fixture(scope="module", params=[1, 2])
def history(spark, request):
    rows, stored = made_up_history(request.param)
    return rows, H.dedupe_history(spark.createDataFrame(stored, schemas.HISTORY)), spark.createDataFrame(stored, schemas.HISTORY)


def test_views_gained_per_half_year(history):
    rows, deduped, _ = history
    series = series_of(rows)
    times = defaultdict(list)
    for (c, _), s in series.items():
        times[c] += [r[10] for r in s]
    gained = defaultdict(float)
    for (c, _), s in series.items():
        steps = [(a[10], b[10], b[3] - a[3]) for a, b in zip(s, s[1:])]
        born = s[0][2]
        if born and min(times[c]) <= born < s[0][10]:
            steps.append((born, s[0][10], s[0][3]))
        for a, b, gain in steps:
            for half in range(a.year * 2 + (a.month > 6), b.year * 2 + (b.month > 6) + 1):
                inside = (min(b, half_start(half + 1)) - max(a, half_start(half))).total_seconds()
                if inside > 0:
                    gained[c, half] += gain * inside / (b - a).total_seconds()
    covered = {
        (c, h): (min(max(times[c]), half_start(h + 1)) - max(min(times[c]), half_start(h))).total_seconds() / DAY for c, h in gained
    }
    got = {(r.channel_id, r.period): r for r in G.views_gained_per_half_year(deduped).collect()}
    assert set(got) == {(c, f"{h // 2}-H{h % 2 + 1}") for c, h in gained} and len(gained) > 8
    for (c, h), gain in gained.items():
        row = got[c, f"{h // 2}-H{h % 2 + 1}"]
        assert (row.views_gained, row.covered_days) == (pytest.approx(gain), pytest.approx(covered[c, h]))
        assert row.views_per_day == pytest.approx(gain / covered[c, h])
        before = gained.get((c, h - 1))
        expected = None if before is None else pytest.approx(before / covered[c, h - 1])
        assert row.prev_views_per_day == expected


def test_views_at_six_months(history):
    rows, deduped, _ = history
    expected = {}
    for key, s in series_of(rows).items():
        born = s[-1][2]
        mark = born and months_later(born, 6)
        if not mark or mark < s[0][10] or mark > s[-1][10]:
            continue
        a = max((r for r in s if r[10] <= mark), key=lambda r: r[10])
        b = min((r for r in s if r[10] >= mark), key=lambda r: r[10])
        share = 0 if a is b else (mark - a[10]) / (b[10] - a[10])
        expected[key] = (born, mark, a[3] + (b[3] - a[3]) * share)
    got = {(r.channel_id, r.video_id): r for r in G.views_at_age(deduped).collect()}
    assert set(got) == set(expected) and len(got) > 3
    for key, (born, mark, views) in expected.items():
        mean = [v for (c, _), (_, _, v) in expected.items() if c == key[0]]
        mean = sum(mean) / len(mean)
        row = got[key]
        assert (row.published_at, row.mark_at) == (born, mark)
        assert (row.views_at_mark, row.channel_mean) == (pytest.approx(views), pytest.approx(mean))
        assert row.multiple == pytest.approx(views / mean)


def test_a_collection_at_the_mark_needs_no_line(spark):
    # Born on 31 August: six months later is the last day of February.
    born, mark = dt.datetime(2024, 8, 31, 1, 2, 3), dt.datetime(2025, 2, 28, 1, 2, 3)
    rows = [record("v", "UCa", "UCa@1", mark, 0, published=born)]
    row = G.views_at_age(spark.createDataFrame(rows, schemas.HISTORY)).first()
    assert (row.mark_at, row.views_at_mark, row.channel_mean, row.multiple) == (mark, 0.0, 0.0, None)


def test_engagement_trend(history):
    rows, deduped, _ = history
    latest = {}
    for r in sorted(rows, key=lambda r: (r[10], r[13])):
        latest[r[12], r[10].strftime("%Y-%m"), r[0]] = (r[4] + r[5]) * 100 / r[3] if r[3] else None
    groups = defaultdict(dict)
    for (c, month, v), rate in latest.items():
        groups[c, month][v] = rate
    got = {(r.channel_id, r.month): r for r in G.engagement_trend(deduped).collect()}
    assert set(got) == set(groups)
    for (c, month), videos in groups.items():
        before = max((m for d, m in groups if d == c and m < month), default=None)
        earlier = groups.get((c, before), {})
        rates = [x for x in videos.values() if x is not None]
        moves = [x - earlier[v] for v, x in videos.items() if x is not None and earlier.get(v) is not None]
        row = got[c, month]
        assert (row.videos, row.prev_month, row.same_videos) == (len(videos), before, len(moves))
        for value, parts in ((row.avg_engagement_rate, rates), (row.same_videos_change, moves)):
            assert value == (pytest.approx(sum(parts) / len(parts), abs=0.0051) if parts else None)


def test_subscriber_growth(spark):
    times = {"UCa@1": T0, "UCa@2": T0 + dt.timedelta(days=10), "UCa@3": T0 + dt.timedelta(days=30), "UCb@1": T0, "UCb@2": T0 + dt.timedelta(days=4)}
    runs = spark.createDataFrame([(r, r[:3], t, t) for r, t in times.items()], schemas.RUNS)
    channels = spark.createDataFrame(
        [("UCa@1", "UCa", 100, True), ("UCa@2", "UCa", None, False), ("UCa@3", "UCa", 70, True), ("UCb@1", "UCb", None, True), ("UCb@2", "UCb", 5, True), ("UCa@1", "UCx", 1, True)],
        "run_id string, channel_id string, subscribers long, found boolean",
    )
    new, old = T0 + dt.timedelta(days=12), T0 - dt.timedelta(days=12)
    rows = [
        record("kept", "UCa", "UCa@1", T0, 50, published=old), record("unknown", "UCa", "UCa@1", T0, None, published=new),
        record("kept", "UCa", "UCa@3", times["UCa@3"], 40, published=old), record("unknown", "UCa", "UCa@3", times["UCa@3"], 8, published=new),
        record("new", "UCa", "UCa@3", times["UCa@3"], 100, published=new), record("late", "UCa", "UCa@3", times["UCa@3"], 1000, published=old),
        record("dateless", "UCa", "UCa@3", times["UCa@3"], 9), record("empty", "UCa", "UCa@3", times["UCa@3"], None, published=new),
        record("new", "UCa", "UCa@3", times["UCa@3"], 77, published=new, loaded=T0), record("b", "UCb", "UCb@2", times["UCb@2"], 3),
    ]
    got = {r.run_id: r for r in G.subscriber_growth(channels, runs, spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    assert set(got) == {"UCa@3", "UCb@2"}
    a, b = got["UCa@3"], got["UCb@2"]
    assert (a.prev_run_id, a.days, a.subscribers_gained, a.subscribers_per_day) == ("UCa@1", 30.0, -30, -1.0)
    assert (a.views_gained, a.views_per_day) == (-10 + 8 + 100, 98 / 30)
    assert (b.subscribers_gained, b.subscribers_per_day, b.views_gained, b.views_per_day) == (None, None, None, None)


def test_video_versions_and_facts(history):
    rows, deduped, _ = history
    by = defaultdict(list)
    for r in rows:
        by[r[12], r[0]].append(r)
    versions, facts = {}, {}
    for key, seen in by.items():
        last, number, prev = None, 0, None
        for r in sorted(seen, key=lambda r: (r[10], r[13])):
            described = (r[1], r[9], r[6], r[2])
            if number == 0 or described != last:
                number += 1
                versions[*key, number] = [described, r[10], None, 0]
                if number > 1:
                    versions[*key, number - 1][2] = r[10]
            versions[*key, number][3] += 1
            gains = [None if prev is None or r[i] is None or prev[i] is None else r[i] - prev[i] for i in (3, 4, 5)]
            facts[r[13], r[0]] = (number, *gains)
            last, prev = described, r
    got = {(r.channel_id, r.video_id, r.version): r for r in V.video_versions(deduped).collect()}
    assert set(got) == set(versions) and max(v for _, _, v in got) > 2
    for key, (described, start, end, n) in versions.items():
        r = got[key]
        assert ((r.title, r.thumbnail_url, r.duration_iso, r.published_at), r.valid_from, r.valid_to, r.collections) == (described, start, end, n)
        assert r.is_latest == ((*key[:2], key[2] + 1) not in versions)
    found = {(r.run_id, r.video_id): (r.version, r.views_gained, r.likes_gained, r.comments_gained) for r in V.video_facts(deduped).collect()}
    assert found == facts


def test_reconcile_current_with_history(spark):
    old, new = T0, T0 + dt.timedelta(days=9)
    history = [record("gone", "UCa", "UCa@1", old, 1)]
    history += [record(v, "UCa", "UCa@2", new, 5, title=None) for v in ("same", "moved", "missing")]
    history += [record("same", "UCa", "UCa@2", new, 4, loaded=old), record("x", "UCb", "UCb@1", old, 1), record("y", "UCd", "UCd@1", old, None)]
    current = [record("same", "UCa", "UCa@2", new, 5, title=None)] * 2 + [record("moved", "UCa", "UCa@2", new, 5, title=None)]
    current += [record("moved", "UCa", "UCa@2", new, 6, title=None), record("extra", "UCa", "UCa@2", new, 5)]
    current += [record("z", "UCc", "UCc@1", old, 1), record("y", "UCd", "UCd@1", old, None)]
    videos = spark.createDataFrame([r[:-1] for r in current], schemas.VIDEO)
    got = {r.channel_id: tuple(r)[1:] for r in Q.reconcile_current(videos, spark.createDataFrame(history, schemas.HISTORY)).collect()}
    assert got == {
        "UCa": ("UCa@2", 3, 3, 1, 1, 1, False), "UCb": ("UCb@1", 0, 1, 0, 1, 0, False),
        "UCc": (None, 1, 0, 1, 0, 0, False), "UCd": ("UCd@1", 1, 1, 0, 0, 0, True),
    }


def test_collection_plan(spark):
    past, end = dt.datetime(2026, 1, 5), dt.datetime(2026, 8, 31, 23)
    runs = [("a1", "UCa", past, past), ("a2", "UCa", end, None), ("b1", "UCb", end, end), ("c1", "UCc", past, None)]
    runs += [(f"{i}", f"UC{i}", end, end) for i in range(35)]
    videos = [record(f"v{i}", "UCb", "b1", end, 1)[:-1] for i in range(101)] * 2
    videos += [record(f"v{i}", f"UC{n}", f"{n}", end, 1)[:-1] for n in range(35) for i in range(5000 if n == 0 else 50)]
    plan = A.collection_plan(spark.createDataFrame(runs, schemas.RUNS), spark.createDataFrame(videos, schemas.VIDEO), "2027-01-01", limit=400)
    got = {r.channel_id: tuple(r)[1:] for r in plan.collect()}
    today, later = dt.date(2027, 1, 1), dt.date(2027, 2, 28)
    total = 7 + 201 + 34 * 3
    assert got["UCa"] == (past, today, 0, 1, 2, "normal") and got["UCc"] == (None, today, 0, 1, 2, "normal")
    assert got["UCb"] == (end, later, 101, 7, total, "warning") and got["UC0"] == (end, later, 5000, 201, total, "warning")


def test_one_row_per_run_with_a_stray_channel(spark):
    rows = [record(v, "UCa", "UCa@1", T0, 1) for v in "ab"] + [record("s", "UCb", "UCa@1", T0, 1)]
    rows += [record(v, "UCa", "UCa@2", T0 + dt.timedelta(days=1), 1) for v in "bc"] + [record("k", "UCb", "UCb@1", T0, 1)]
    table = spark.createDataFrame(rows, schemas.HISTORY)
    got = {r.run_id: (r.channel_id, r.videos, r.new_videos, r.gone_videos) for r in H.new_videos_per_run(table).collect()}
    assert got == {"UCa@1": ("UCa", 3, 3, 0), "UCa@2": ("UCa", 2, 1, 2), "UCb@1": ("UCb", 1, 1, 0)}
    assert H.new_videos_per_run(table).count() == 3
    assert {r.run_id: r.channel_id for r in H.history_load_audit(table).collect()} == {k: v[0] for k, v in got.items()}
