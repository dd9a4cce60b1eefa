"""Plan shape: native expressions only, pruned scans, bounded top-k."""

import contextlib
import io
import os

import pytest

from pyspark.sql import functions as F

from channel_analytics import jobs
from channel_analytics.operators.quality import InvalidSnapshot
from channel_analytics.operators.ranking import global_rank

WRITERS = {
    "export_csv", "backup_csv", "replace_current", "append_history", "append_run_log",
    "load_landed_runs", "dashboard_views_refresh", "quarantine_summary",
}
READERS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__ and name not in WRITERS
)


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_global_top_k_has_no_full_sort(spark, root):
    text = plan(jobs.top_by_views(spark, root))
    assert "TakeOrderedAndProject" in text


def test_per_channel_top_k_limits_before_the_shuffle(spark, root):
    text = plan(jobs.top_by_views_per_channel(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(jobs.top_by_views(spark, root))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("duration_iso" not in line and "collected_at" not in line for line in schema_lines)


def test_duration_bands_scans_once(spark, root):
    text = plan(jobs.duration_bands(spark, root))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


@pytest.mark.parametrize("name", ["snapshot_growth", "run_summary"])
def test_counter_reports_leave_titles_unread(spark, root, name):
    text = plan(getattr(jobs, name)(spark, root))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("title" not in line and "thumbnail_url" not in line for line in schema_lines)


@pytest.mark.parametrize("partitions", [8, 200])
def test_global_rank_has_no_gaps(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = global_rank(spark.range(300_000).withColumn("v", F.hash("id")), [F.desc("v"), F.asc("id")])
        found = rows.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(found) == (300_000, 300_000, 1, 300_000)


def test_snapshot_without_a_column_raises(spark, root, scratch):
    jobs.scan_current(spark, root).drop("title").write.parquet(os.path.join(scratch, "video_current.parquet"))
    with pytest.raises(InvalidSnapshot):
        jobs.validate_snapshot(spark, scratch)
