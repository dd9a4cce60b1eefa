"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their declared schemas and returns the
result as a DataFrame; nothing is collected.  Jobs that write (sinks, the
load, the streams) write below the session's shared folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import forecast, movers, titles
from .operators import growth as G
from .operators import history as H
from .operators import items as I
from .operators import quality as Q
from .operators import quota as A
from .operators import reports as R
from .operators import trends as T
from .operators import versions as V
from .sources import landed
from .sources.tables import read_table, scan_current as _scan_current, table_path

CHANNEL = ("channel_id",)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return _scan_current(spark, root)


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return A.price_api_calls(_t(spark, root, "api_calls"), _t(spark, root, "endpoint_costs"))


def _counters(spark: SparkSession, root: str) -> DataFrame:
    return H.dedupe_history(_t(spark, root, "video_history"), H.COUNTER_COLUMNS)


def _series(spark: SparkSession, root: str) -> DataFrame:
    return H.dedupe_history(_t(spark, root, "video_history"), (*H.COUNTER_COLUMNS, "published_at"))


# Sources and landed pages.

def scan_current(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root)


def scan_channels(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_channels(_t(spark, root, "channel_pages"))


def scan_upload_ids(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_upload_ids(_t(spark, root, "playlist_pages"))


def scan_video_items(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_video_items(_t(spark, root, "video_pages"))


def normalize_video_pages(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_video_pages(_t(spark, root, "video_pages"), _t(spark, root, "runs"))


def rejected_video_items(spark: SparkSession, root: str) -> DataFrame:
    return I.rejected_video_items(_t(spark, root, "video_pages"))


def dedupe_videos(spark: SparkSession, root: str) -> DataFrame:
    return I.dedupe_videos(_t(spark, root, "video_pages"))


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    return I.duration_seconds(_t(spark, root, "video_pages"))


def duration_text(spark: SparkSession, root: str) -> DataFrame:
    return I.duration_text(normalize_video_pages(spark, root))


def best_thumbnail(spark: SparkSession, root: str) -> DataFrame:
    return I.best_thumbnail(_t(spark, root, "video_pages"))


def publish_dates(spark: SparkSession, root: str) -> DataFrame:
    return I.publish_dates(_t(spark, root, "video_pages"))


def unreturned_video_ids(spark: SparkSession, root: str) -> DataFrame:
    return I.unreturned_video_ids(_t(spark, root, "playlist_pages"), _t(spark, root, "video_pages"))


def batch_video_ids(spark: SparkSession, root: str) -> DataFrame:
    return I.batch_video_ids(_t(spark, root, "playlist_pages"))


def validate_landed_runs(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_landed_runs(
        _t(spark, root, "channel_pages"), _t(spark, root, "playlist_pages"), _t(spark, root, "video_pages")
    )


# Snapshot quality.

def validate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    # The declared schema would hide a column that the stored file lacks.
    Q.check_required_columns(spark.read.parquet(table_path(root, "video_current")))
    return Q.validate_snapshot(_current(spark, root))


def fill_missing_views(spark: SparkSession, root: str) -> DataFrame:
    return Q.fill_missing_views(_current(spark, root))


# Reports on the current snapshot.

def engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.engagement_rates(_current(spark, root))


def top_by_views(spark: SparkSession, root: str) -> DataFrame:
    return R.top_by_views(_current(spark, root))


def top_by_views_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.top_by_views(_current(spark, root), by=CHANNEL)


def top_by_likes(spark: SparkSession, root: str) -> DataFrame:
    return R.top_by_likes(_current(spark, root))


def top_by_comments(spark: SparkSession, root: str) -> DataFrame:
    return R.top_by_comments(_current(spark, root))


def top_overlap(spark: SparkSession, root: str) -> DataFrame:
    return R.top_overlap(_current(spark, root))


def top_overlap_all(spark: SparkSession, root: str) -> DataFrame:
    return R.top_overlap(_current(spark, root), mode="all")


def top_overlap_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.top_overlap(_current(spark, root), by=CHANNEL)


def top_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return R.top_by_engagement(_current(spark, root))


def engagement_scatter(spark: SparkSession, root: str) -> DataFrame:
    return R.engagement_scatter(_current(spark, root))


def yearly_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.yearly_performance(_current(spark, root))


def yearly_performance_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.yearly_performance(_current(spark, root), by=CHANNEL)


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_performance(_current(spark, root))


def duration_bands(spark: SparkSession, root: str) -> DataFrame:
    return R.duration_bands(_current(spark, root))


def duration_bands_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.duration_bands(_current(spark, root), by=CHANNEL)


def first_vs_latest(spark: SparkSession, root: str) -> DataFrame:
    return R.first_vs_latest(_current(spark, root))


def first_vs_latest_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.first_vs_latest(_current(spark, root), by=CHANNEL)


def viral_outliers(spark: SparkSession, root: str) -> DataFrame:
    return R.viral_outliers(_current(spark, root))


def viral_outliers_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.viral_outliers(_current(spark, root), by=CHANNEL)


def channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.channel_kpis(_current(spark, root))


def channel_kpis_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.channel_kpis(_current(spark, root), by=CHANNEL)


def monthly_upload_growth(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_upload_growth(_current(spark, root))


def monthly_upload_growth_literal(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_upload_growth(_current(spark, root), literal=True)


def monthly_upload_growth_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_upload_growth(_current(spark, root), by=CHANNEL)


def half_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    return T.half_year_comparison(_current(spark, root))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return T.year_over_year(_current(spark, root))


def metric_correlation(spark: SparkSession, root: str) -> DataFrame:
    return T.metric_correlation(_current(spark, root))


def metric_correlation_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return T.metric_correlation(_current(spark, root), by=CHANNEL)


def views_quantiles_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return T.views_quantiles(_current(spark, root))


def approx_distinct_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_distinct_videos(_t(spark, root, "video_history"))


def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return T.channel_leaderboard(_current(spark, root))


def title_terms_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return titles.title_terms(_current(spark, root))


# History.

def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    return H.dedupe_history(_t(spark, root, "video_history"))


def snapshot_growth(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_growth(_counters(spark, root))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    return H.counter_regressions(H.snapshot_growth(_counters(spark, root)))


def vanished_videos(spark: SparkSession, root: str) -> DataFrame:
    return H.vanished_videos(_t(spark, root, "video_history"))


def new_videos_per_run(spark: SparkSession, root: str) -> DataFrame:
    return H.new_videos_per_run(_t(spark, root, "video_history"))


def channel_views_over_time(spark: SparkSession, root: str) -> DataFrame:
    return H.channel_views_over_time(_counters(spark, root))


def history_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return H.history_load_audit(_t(spark, root, "video_history"))


def views_gained_per_half_year(spark: SparkSession, root: str) -> DataFrame:
    return G.views_gained_per_half_year(_series(spark, root))


def views_at_six_months(spark: SparkSession, root: str) -> DataFrame:
    return G.views_at_age(_series(spark, root), months=6)


def engagement_trend_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return G.engagement_trend(_counters(spark, root))


def subscriber_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    channels = landed.scan_channels(_t(spark, root, "channel_pages"))
    return G.subscriber_growth(channels, _t(spark, root, "runs"), append_history(spark, root))


def video_versions(spark: SparkSession, root: str) -> DataFrame:
    return V.video_versions(H.dedupe_history(_t(spark, root, "video_history")))


def ranking_changes(spark: SparkSession, root: str) -> DataFrame:
    return movers.ranking_changes(_counters(spark, root))


def views_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.views_forecast(_series(spark, root), _t(spark, root, "runs"))


def reconcile_current_with_history(spark: SparkSession, root: str) -> DataFrame:
    return Q.reconcile_current(_current(spark, root), _t(spark, root, "video_history"))


def subscriber_history(spark: SparkSession, root: str) -> DataFrame:
    return A.subscriber_history(landed.scan_channels(_t(spark, root, "channel_pages")), _t(spark, root, "runs"))


# Quota and runs.

def price_api_calls(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root)


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.quota_usage(_priced(spark, root))


def quota_alert(spark: SparkSession, root: str) -> DataFrame:
    return A.quota_alert(A.quota_usage(_priced(spark, root)))


def daily_quota_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_quota_usage(_priced(spark, root))


def project_quota_by_day(spark: SparkSession, root: str) -> DataFrame:
    return A.project_quota_by_day(_priced(spark, root), _t(spark, root, "run_projects"))


def collection_plan(spark: SparkSession, root: str) -> DataFrame:
    return A.collection_plan(_t(spark, root, "runs"), _current(spark, root), as_of="2027-01-01")


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    return A.failed_runs(_t(spark, root, "runs"), _priced(spark, root), _t(spark, root, "video_history"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.run_summary(_counters(spark, root), _t(spark, root, "runs"), _priced(spark, root))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    return A.run_throughput(
        _t(spark, root, "channel_pages"), _t(spark, root, "playlist_pages"), _t(spark, root, "runs")
    )


# Sinks and the load.  Each writes into a fresh store below the shared folder.

def _landing(spark: SparkSession, root: str):
    from .plans.load import Landing

    return Landing(
        channel_pages=_t(spark, root, "channel_pages"),
        playlist_pages=_t(spark, root, "playlist_pages"),
        video_pages=_t(spark, root, "video_pages"),
        runs=_t(spark, root, "runs"),
        api_calls=_t(spark, root, "api_calls"),
        endpoint_costs=_t(spark, root, "endpoint_costs"),
    )


def _seeded_store(spark: SparkSession, root: str) -> str:
    """A new store that holds the current snapshot."""
    from .plans import store
    from .session import fresh_dir

    location = fresh_dir(spark, "store")
    store.seed_current(location, _current(spark, root), _t(spark, root, "runs"))
    return location


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    from .plans import sinks
    from .session import fresh_dir

    target = fresh_dir(spark, "current-csv")
    sinks.export_csv(_current(spark, root), target)
    return sinks.read_csv(spark, target)


def backup_csv(spark: SparkSession, root: str) -> DataFrame:
    from .plans import sinks
    from .session import fresh_dir

    target = fresh_dir(spark, "backups")
    sinks.backup_csv(_current(spark, root), target)
    return sinks.read_backups(spark, target)


def replace_current(spark: SparkSession, root: str) -> DataFrame:
    from .plans.load import replace_current_from_landing

    location = _seeded_store(spark, root)
    return replace_current_from_landing(spark, _landing(spark, root), location)


def append_history(spark: SparkSession, root: str) -> DataFrame:
    from .plans.load import append_landed_history
    from .session import fresh_dir

    history = _t(spark, root, "video_history")
    return append_landed_history(spark, _landing(spark, root), fresh_dir(spark, "store"), history)


def load_landed_runs(spark: SparkSession, root: str) -> DataFrame:
    from .plans import load

    location = _seeded_store(spark, root)
    return load.load_landed_runs(spark, _landing(spark, root), location)


def append_run_log(spark: SparkSession, root: str) -> DataFrame:
    from .plans import load, store

    location = _seeded_store(spark, root)
    load.load_landed_runs(spark, _landing(spark, root), location)
    return store.read(spark, location, store.RUN_LOG)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    from .plans import load

    location = _seeded_store(spark, root)
    load.load_landed_runs(spark, _landing(spark, root), location)
    return load.quarantine_summary(spark, location)


def curated_video_facts(spark: SparkSession, root: str) -> DataFrame:
    from .plans import curated
    from .session import fresh_dir

    return curated.write(dedupe_history(spark, root), fresh_dir(spark, "curated"))


def dashboard_views_refresh(spark: SparkSession, root: str) -> DataFrame:
    from .plans import dashboard
    from .session import fresh_dir

    history = _t(spark, root, "video_history")
    return dashboard.refresh(_current(spark, root), history, fresh_dir(spark, "dashboard"))


def refresh_changed_channels(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed runs into a store that has figures, then bring the changed channels' figures up to date."""
    from .plans import channel_figures, load, store

    location = _seeded_store(spark, root)
    older = _t(spark, root, "video_history")
    channel_figures.refresh(spark, store.read(spark, location, store.CURRENT), older, location)
    load.load_landed_runs(spark, _landing(spark, root), location)
    current = store.read(spark, location, store.CURRENT)
    history = older.unionByName(store.read(spark, location, store.HISTORY))
    changed = channel_figures.refresh(spark, current, history, location).withColumn("refreshed", F.lit(True))
    figures = channel_figures.read_kpis(spark, location).join(changed, "channel_id", "left")
    return figures.withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))
