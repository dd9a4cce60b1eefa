"""Stored tables, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema.

    Declaring the schema skips inference, and Catalyst prunes the Parquet
    read down to the columns a job uses.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def scan_current(spark: SparkSession, root: str) -> DataFrame:
    """The stored current snapshot, the input of every report."""
    return read_table(spark, root, "video_current").select(*schemas.VIDEO_NAMES)
