"""Running quota use per run from the call ledger read as a stream.

Ledger rows may arrive late or twice.  The stream prices each row against
the endpoint costs (a static table of a handful of endpoints), keeps one row
per ``call_id`` in the deduplication state, and maintains per-run totals.
No watermark is set, because a copy that arrives arbitrarily late must still
be recognised; the state holds one key per call, which suits the RocksDB
state store on a cluster.  Each trigger rewrites the complete per-run table,
so a replayed trigger writes the same result, and the checkpoint lets a
restart resume without losing or double-counting calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import quota

TOTALS = "totals"
PROGRESS = "progress"
#: Landed files are taken in batches of about this size, so that many small files cost no more than a few large ones.
BATCH_BYTES = 1 << 30


def start(
    spark: SparkSession,
    landing: str,
    costs: DataFrame,
    out_root: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running totals of the ledger files in ``landing`` into ``out_root``."""
    calls = (
        spark.readStream.schema(schemas.API_CALLS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing)
    )
    unit = costs.select("endpoint", "unit_cost")
    priced = calls.join(unit, "endpoint", "left").select(
        "call_id", "run_id", (F.coalesce("unit_cost", F.lit(1).cast("bigint")) * F.col("quantity")).alias("cost")
    )
    totals = priced.dropDuplicates(["call_id"]).groupBy("run_id").agg(
        F.count("*").alias("calls"), F.sum("cost").alias("quota_used")
    )
    target = os.path.join(out_root, TOTALS)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", os.path.join(out_root, PROGRESS))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def running_usage(spark: SparkSession, out_root: str, limit: int = quota.QUOTA_LIMIT) -> DataFrame:
    """Per run: calls, units used, percent, units left and alert, as of the last trigger."""
    totals = spark.read.parquet(os.path.join(out_root, TOTALS))
    return totals.select(
        "run_id", "calls", "quota_used",
        (F.col("quota_used") * 100 / F.lit(limit)).cast("double").alias("quota_pct"),
        (F.lit(limit) - F.col("quota_used")).alias("quota_left"),
    ).withColumn("alert", quota.alert())
