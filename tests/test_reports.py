"""Report edge cases: boundaries, empty input, NULL dates, ties and calendar gaps."""

import datetime as dt

from channel_analytics.operators import reports as R
from channel_analytics.operators import trends as T
from tests.snapshots import BASE, snapshot


def test_zero_views_keeps_row_with_null_rates(spark):
    df = snapshot(spark, [("a", 0, 5, 1, BASE, 10), ("b", 200, 3, 1, BASE, 10)])
    rows = {r.video_id: r for r in R.top_by_views(df).collect()}
    assert rows["a"].like_rate is None and rows["a"].engagement_rate is None
    assert rows["b"].like_rate == 1.5 and rows["b"].engagement_rate == 2.0


def test_floors_are_strict(spark):
    df = snapshot(spark, [("a", 10000, 1, 1, BASE, 1), ("b", 10001, 1, 1, BASE, 1), ("c", 1000, 1, 1, BASE, 1), ("d", None, 1, 1, BASE, 1)])
    assert [r.video_id for r in R.top_by_engagement(df).collect()] == ["b"]
    assert sorted(r.video_id for r in R.engagement_scatter(df).collect()) == ["a", "b"]


def test_yearly_mean_engagement(spark):
    df = snapshot(spark, [("a", 100, 10, 0, BASE, 1), ("b", 1000, 10, 0, BASE, 1), ("c", 0, 5, 0, BASE, 1)])
    row = R.yearly_performance(df).collect()[0]
    assert (row.year, row.videos, row.avg_engagement_rate) == ("2024", 3, 5.5)


def test_bands_boundaries_and_empty(spark):
    df = snapshot(spark, [("a", 1, 0, 0, BASE, 1799), ("b", 1, 0, 0, BASE, 1800), ("c", 1, 0, 0, BASE, 3600), ("d", 1, 0, 0, BASE, 3601), ("e", 1, 0, 0, BASE, None)])
    got = {r.band: r.videos for r in R.duration_bands(df).collect()}
    assert got == {"short": 1, "medium": 2, "long": 1}
    empty = R.duration_bands(df.limit(0)).collect()
    assert sorted(r.band for r in empty) == ["long", "medium", "short"]
    assert all(r.videos == 0 and r.avg_views is None for r in empty)
    assert len(R.first_vs_latest(df.limit(0)).collect()) == 2
    kpis = R.channel_kpis(df.limit(0)).collect()
    assert len(kpis) == 1 and kpis[0].videos == 0 and kpis[0].total_views is None


def test_first_vs_latest_undated_is_earliest(spark):
    rows = [(f"v{i:02d}", 10, 1, 0, BASE + dt.timedelta(days=i), 1) for i in range(10)] + [("undated", 10, 1, 0, None, 1)]
    got = {r.cohort: r for r in R.first_vs_latest(snapshot(spark, rows)).collect()}
    assert got["first"].first_published_at == BASE
    assert got["first"].last_published_at == BASE + dt.timedelta(days=8)
    assert got["latest"].first_published_at == BASE


def test_viral_outliers(spark):
    none = snapshot(spark, [("a", 1, 0, 0, BASE, 1), ("b", 1, 0, 0, BASE, 1), ("c", 4, 0, 0, BASE, 1)])
    assert R.viral_outliers(none).count() == 0
    one = R.viral_outliers(snapshot(spark, [("a", 1, 0, 0, BASE, 1), ("b", 1, 0, 0, BASE, 1), ("c", 5, 0, 0, BASE, 1)])).collect()
    assert [(r.video_id, r.views_multiple, r.likes_multiple) for r in one] == [("c", 2.14, None)]


def test_days_since_first_rounds_to_nearest(spark):
    as_of = dt.datetime(2027, 1, 1)
    for hours, days in ((38, 2.0), (2, 0.0), (36, 2.0), (35, 1.0)):
        df = snapshot(spark, [("a", 1, 0, 0, as_of - dt.timedelta(hours=hours), 1)])
        assert R.channel_kpis(df, as_of).collect()[0].days_since_first == days


def test_monthly_upload_growth_gaps(spark):
    def at(month, day):
        return dt.datetime(2024, month, day)
    rows = [(f"j{i}", 1, 0, 0, at(1, i + 1), 1) for i in range(2)] + [(f"f{i}", 1, 0, 0, at(2, i + 1), 1) for i in range(5)] + [("a0", 1, 0, 0, at(4, 1), 1)]
    df = snapshot(spark, rows)
    got = [(r.month, r.prev_month_videos, r.change) for r in R.monthly_upload_growth(df).collect()]
    assert got == [("2024-04", None, 1), ("2024-02", 2, 3), ("2024-01", None, 2)]
    literal = {r.month: (r.prev_month_videos, r.change) for r in R.monthly_upload_growth(df, literal=True).collect()}
    assert literal["2024-02"] == (None, 5)


def test_monthly_performance_cutoff(spark):
    df = snapshot(spark, [("in", 1, 0, 0, dt.datetime(2022, 3, 1), 120), ("out", 1, 0, 0, dt.datetime(2022, 2, 28, 23, 59), 60)])
    got = [(r.month, r.avg_minutes) for r in R.monthly_performance(df, "2024-02-29").collect()]
    assert got == [("2022-03", 2.0)]


def test_top_overlap_modes(spark):
    df = snapshot(spark, [("v", 100, 1, 1, BASE, 1), ("l", 1, 100, 1, BASE, 1), ("c", 1, 1, 100, BASE, 1)])
    assert R.top_overlap(df, k=1).count() == 3
    assert R.top_overlap(df, k=1, mode="all").count() == 0


def test_leaderboard_ranks_and_shares(spark):
    rows = [(f"v{i}", 10 * (i + 1), 1, 0, BASE, 1, f"ch{i % 3}") for i in range(9)]
    got = [(r.channel_id, r.rank, r.total_views, r.view_share) for r in T.channel_leaderboard(snapshot(spark, rows)).orderBy("rank").collect()]
    assert got == [("ch2", 1, 180, 40.0), ("ch1", 2, 150, 33.33), ("ch0", 3, 120, 26.67)]


def test_correlation_constant_is_null(spark):
    df = snapshot(spark, [("a", 1, 5, 0, BASE, 1), ("b", 2, 5, 0, BASE, 1), ("c", 3, 5, 1, BASE, 1), ("d", None, 9, 9, BASE, 1)])
    row = T.metric_correlation(df).collect()[0]
    assert row.n == 3 and row.views_likes_corr is None and abs(row.views_comments_corr - 0.8660254) < 1e-6


def test_quantiles_are_values_within_rank_error(spark):
    rows = [(f"v{i}", i, 0, 0, BASE, 1) for i in range(1, 1001)]
    row = T.views_quantiles(snapshot(spark, rows)).collect()[0]
    assert row.n == 1000
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert (q - 0.01) * 1000 <= value and value - 1 <= (q + 0.01) * 1000
