"""End-to-end batch load of every landed run into the store.

Order of work, each step replay-safe:

1. Leave out the pages of runs already in the run log, parse the rest once
   and keep the compact item rows.
2. Gate every run: channel found, every detail page readable, rows saved.
3. Quarantine rejected items, then write each loading run's history
   partition, then replace the newer channels' snapshot slices.
4. Export the snapshot CSV and one backup per loading run.
5. Write the run-log rows last: they mark the load complete.

A load stopped at any point and started again redoes only unlogged runs and
ends in the same state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from ..operators import items as item_ops
from ..operators import quality
from ..operators import quota
from ..session import written_once
from ..sources import landed
from . import sinks, store


@dataclass
class Landing:
    """The landed pages and the run and ledger tables a load reads."""

    channel_pages: DataFrame
    playlist_pages: DataFrame
    video_pages: DataFrame
    runs: DataFrame
    api_calls: DataFrame
    endpoint_costs: DataFrame


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def not_logged(spark: SparkSession, landing: Landing, store_root: str) -> Landing:
    """The landing without the pages of runs in the run log, which are then never parsed again."""
    logged = store.read(spark, store_root, store.RUN_LOG).select("run_id").distinct()

    def new(pages: DataFrame) -> DataFrame:
        return pages.join(logged, "run_id", "left_anti")

    return replace(
        landing,
        channel_pages=new(landing.channel_pages),
        playlist_pages=new(landing.playlist_pages),
        video_pages=new(landing.video_pages),
    )


def gate(landing: Landing) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid landed runs (run_id, channel_id, collected_at), their saved rows and their rejects.

    The pages are parsed once and the checks evaluated once; the rest reads
    what these two steps have written.
    """
    items = written_once(item_ops.parsed_items(landing.video_pages), "items")
    checks = quality.run_checks(
        landed.scan_channels(landing.channel_pages), landed.scan_upload_ids(landing.playlist_pages), items
    )
    ok = written_once(checks.filter(F.col("status") == "ok").select("run_id"), "valid-runs")
    candidates = ok.join(landing.runs.select("run_id", "channel_id", "collected_at"), "run_id")
    saved = item_ops.normalize_items(items, landing.runs).join(ok, "run_id", "left_semi")
    rejected = item_ops.rejected_items(items).join(ok, "run_id", "left_semi")
    return candidates, written_once(saved, "saved"), rejected


def load_landed_runs(
    spark: SparkSession, landing: Landing, store_root: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Load every valid landed run not yet logged; return the run-log rows of all valid landed runs."""
    candidates, saved, rejected = gate(not_logged(spark, landing, store_root))
    sinks.quarantine(rejected, store_root)
    sinks.append_history(saved, store_root, ntz(loaded_at or _now()))
    sinks.replace_current(spark, store_root, saved, candidates)
    current = store.read(spark, store_root, store.CURRENT)
    sinks.export_csv(current, store.path(store_root, store.CURRENT_CSV))
    sinks.backup_csv(saved, store.path(store_root, store.BACKUPS))
    priced = quota.price_api_calls(landing.api_calls, landing.endpoint_costs)
    sinks.append_run_log(written_once(quota.run_summary(saved, landing.runs, priced), "run-log"), store_root)
    landed_runs = landing.channel_pages.select("run_id").distinct()
    return store.read(spark, store_root, store.RUN_LOG).join(landed_runs, "run_id", "left_semi")


def quarantine_summary(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected items of the stored quarantine, per run and reason."""
    rejected = store.read(spark, store_root, store.QUARANTINE)
    return rejected.groupBy("run_id", "reason").agg(F.count("*").alias("rejected_items"))


def replace_current_from_landing(spark: SparkSession, landing: Landing, store_root: str) -> DataFrame:
    """Replace each channel's snapshot slice with its newest valid landed run, when newer."""
    candidates, saved, _ = gate(landing)
    sinks.replace_current(spark, store_root, saved, candidates)
    return store.read(spark, store_root, store.CURRENT).drop("owner_id")


def append_landed_history(
    spark: SparkSession, landing: Landing, store_root: str, history: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Append every valid landed run that ``history`` lacks to the store; return both together.

    Only the new runs are written; ``history`` is read where it lies.
    """
    _, saved, _ = gate(landing)
    fresh = saved.join(history.select("run_id").distinct(), "run_id", "left_anti")
    sinks.append_history(fresh, store_root, ntz(loaded_at or _now()))
    return history.unionByName(store.read(spark, store_root, store.HISTORY))
