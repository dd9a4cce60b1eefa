"""Top-k and global ranking without funnelling a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written_once


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, overall or per group of ``by``.

    Overall, Spark keeps the best ``k`` of each partition and merges them
    (TakeOrderedAndProject).  Per group, a partial group limit before the
    shuffle sends at most ``k`` rows per group from every map task, so a huge
    group costs no more than a small one.
    """
    if not by:
        return df.orderBy(*order).limit(k)
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order``, which must be a total order.

    The rows are range-partitioned, sorted within partitions and written once
    with their partition and position.  Each row then takes its partition's
    offset (from one small count per partition) plus its position.  Counts and
    rows must come from the same written table: Spark may choose other ranges
    each time it evaluates the plan.
    """
    tagged = written_once(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "ranked",
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(offsets.select("_part", "_offset", "_first"), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_mono", "_offset", "_first")
    )
