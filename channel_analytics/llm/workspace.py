"""Intermediate tables in the folder that all executors share, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

#: Rows of a narrow stored table up to which it is sent to every executor.
BROADCAST_ROWS = 3_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` once as Parquet and read it back.

    This cuts the lineage: later stages read a file that outlives lost executors, see its real size when
    they choose a join, and agree on values such as generated row numbers.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a narrow stored table for broadcast when its row count allows it; else it is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def boxed(docs: DataFrame, **others: Column) -> DataFrame:
    """All columns of `docs` as one, `row`, next to `others`, whose names then clash with none of them."""
    return docs.select(F.struct(*docs.columns).alias("row"), *[value.alias(name) for name, value in others.items()])


def sampled(frame: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """About `rows` rows of `frame`, or all if there are fewer, picked by a hash of `key`.

    Each row is kept or left where it is read, so the sample has the same size however the table is
    partitioned, and no task gathers candidates for it. Equal keys are picked together.
    """
    total = frame.count()
    if total <= rows:
        return frame
    spot = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    return frame.filter(spot < int((1 << 30) * rows / total))
