"""Streams resumed from their checkpoints end with the batch results."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from channel_analytics.operators import items as I
from channel_analytics.operators import quota as A
from channel_analytics.sources.tables import read_table
from channel_analytics.streaming import quota as quota_stream
from channel_analytics.streaming import video_pages as page_stream


def _write_in_parts(df, order_col, landing, parts):
    # Test input is tiny; one ordered window over it is fine here.
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_page_stream_resumes_and_matches_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    pages = read_table(spark, root, "video_pages")
    runs = read_table(spark, root, "runs")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    late = pages.orderBy(F.desc("landed_at")).limit(2)
    _write_in_parts(pages, "landed_at", landing, 3)
    page_stream.start(spark, landing, runs, out).awaitTermination()
    late.coalesce(1).write.mode("append").parquet(landing)
    page_stream.start(spark, landing, runs, out).awaitTermination()
    got = page_stream.ingested(spark, out)
    expected = I.normalize_video_pages(pages, runs)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_quota_stream_resumes_without_double_counting(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    calls = read_table(spark, root, "api_calls")
    costs = read_table(spark, root, "endpoint_costs")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _write_in_parts(calls, "called_at", landing, 3)
    quota_stream.start(spark, landing, costs, out).awaitTermination()
    calls.filter(F.col("call_id") % 5 == 0).coalesce(1).write.mode("append").parquet(landing)
    quota_stream.start(spark, landing, costs, out).awaitTermination()
    got = quota_stream.running_usage(spark, out)
    usage = A.quota_usage(A.price_api_calls(calls, costs))
    expected = usage.join(A.quota_alert(usage).select("run_id", "alert"), "run_id")
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert got.count() == expected.count()


def _batches(out):
    """Batches that a stream has finished, by its saved progress."""
    return [f for f in os.listdir(os.path.join(out.removeprefix("file:"), "progress", "commits")) if f.isdigit()]


def test_many_small_files_are_taken_together(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for stream, name, other in ((quota_stream, "api_calls", "endpoint_costs"), (page_stream, "video_pages", "runs")):
        landing, out = os.path.join(scratch, name), os.path.join(scratch, f"{name}-out")
        read_table(spark, root, name).repartition(5).write.parquet(landing)
        stream.start(spark, landing, read_table(spark, root, other), out).awaitTermination()
        assert len(_batches(out)) == 1


def test_page_stream_keeps_one_file_for_a_run_and_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    pages = read_table(spark, root, "video_pages")
    pages.repartition(5).write.parquet(landing)
    page_stream.start(spark, landing, read_table(spark, root, "runs"), out).awaitTermination()
    items = spark.read.parquet(os.path.join(out, page_stream.ITEMS))
    assert len(items.inputFiles()) == pages.select("run_id").distinct().count()
