"""Incremental ingest of landed video pages into per-run history partitions.

Pages arrive as files in a landing folder, in any order, late or twice.  Each
micro-batch

1. appends the batch's parsed items (compact rows, not bodies) to an item
   store partitioned by run_id, and
2. rebuilds the normalised rows of just the runs the batch touched, from all
   of their items so far, replacing those runs' output partitions.

Step 2 makes the first copy of a video win even when its page arrives after
a later copy's page, and makes a replayed batch harmless: the item store may
then hold a page twice, and page copies count once.  A run with an
unreadable page keeps a single marker row (``video_id`` NULL) so that its
partition is replaced by "no rows" rather than left stale.  The stream's
checkpoint records which files were processed, so a restart resumes where
it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import items as item_ops
from ..session import written_once

ITEMS = "items"
ROWS = "rows"
PROGRESS = "progress"
#: Landed files are taken in batches of about this size, so that many small files cost no more than a few large ones.
BATCH_BYTES = 1 << 30


def _item_store(out_root: str) -> str:
    return os.path.join(out_root, ITEMS)


def _row_store(out_root: str) -> str:
    return os.path.join(out_root, ROWS)


def _rebuild(spark: SparkSession, out_root: str, runs: DataFrame, touched: DataFrame) -> None:
    stored = spark.read.schema(touched.schema).parquet(_item_store(out_root))
    ids = touched.select("run_id").distinct()
    items = written_once(stored.join(ids, "run_id", "left_semi"), "touched-items")
    rows = item_ops.normalize_items(items, runs)
    bad = item_ops.unreadable_runs(items)
    markers = bad.select(
        "run_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "run_id"],
    ).select(*rows.columns)
    (
        rows.unionByName(markers)
        .hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(_row_store(out_root))
    )


def start(
    spark: SparkSession,
    landing: str,
    runs: DataFrame,
    out_root: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of ``landing`` (Parquet files of landed pages) into ``out_root``."""
    run_times = runs.select("run_id", "collected_at")
    pages = (
        spark.readStream.schema(schemas.LANDED_PAGE)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = written_once(item_ops.parsed_items(batch), "batch-items")
        if parsed.isEmpty():
            return
        # Grouped by run, so that the store holds few files for every run and lists fast.
        grouped = parsed.hint("rebalance", "run_id")
        grouped.write.mode("append").partitionBy("run_id").parquet(_item_store(out_root))
        _rebuild(batch.sparkSession, out_root, run_times, parsed)

    writer = pages.writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", os.path.join(out_root, PROGRESS)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows the stream has appended so far, one per video per run."""
    location = _row_store(out_root)
    schema = item_ops.normalized_schema()
    rows = spark.read.schema(schema).parquet(location)
    return rows.filter(F.col("video_id").isNotNull()).select(*item_ops.NORMALIZED_COLUMNS)
