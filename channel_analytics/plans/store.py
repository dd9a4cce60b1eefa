"""Layout of the table store and partition-level writes.

The store is a folder of Parquet tables:

``current/``
    The current snapshot, partitioned by ``owner_id``, the channel whose run
    saved the rows, so that one channel's slice is replaced without touching
    the others.  A page marked with another channel stays in its run's slice.
``history/``
    Every loaded run's rows, partitioned by ``run_id``.  A run's partition is
    replaced as a whole, so replaying a load never appends it twice.
``run_log/``
    One row per completed load, appended last; it marks the load complete.
``quarantine/``
    Rejected items with their reasons, partitioned by ``run_id``.
``exports/``
    The current CSV and one CSV backup folder per run.

Writes replace whole partitions (dynamic partition overwrite) and never read
the files they replace in the same job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

CURRENT = "current"
HISTORY = "history"
RUN_LOG = "run_log"
QUARANTINE = "quarantine"
CURRENT_CSV = os.path.join("exports", "current_csv")
BACKUPS = os.path.join("exports", "backups")
PENDING = "_pending"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

CURRENT_SCHEMA = T.StructType([*schemas.VIDEO.fields, T.StructField("owner_id", T.StringType())])

LAYOUT = {
    CURRENT: (CURRENT_SCHEMA, "owner_id"),
    HISTORY: (schemas.HISTORY, "run_id"),
    RUN_LOG: (schemas.RUN_LOG, None),
    QUARANTINE: (QUARANTINE_SCHEMA, "run_id"),
}


def path(store: str, table: str) -> str:
    return os.path.join(store, table)


def exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A store table with its declared columns in order; empty if never written."""
    schema, _ = LAYOUT[table]
    location = path(store, table)
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location).select(*[f.name for f in schema.fields])


def replace_partitions(df: DataFrame, store: str, table: str) -> None:
    """Write ``df`` into ``table``, replacing exactly the partitions it holds rows for.

    The rebalance hint groups rows by partition value for few files per
    partition, while adaptive execution splits a huge partition (a very large
    channel or run) over several tasks.
    """
    schema, key = LAYOUT[table]
    (
        df.select(*[f.name for f in schema.fields])
        .hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path(store, table))
    )


def append(df: DataFrame, store: str, table: str) -> None:
    """Add rows to an unpartitioned table, in few files."""
    schema, _ = LAYOUT[table]
    df.select(*[f.name for f in schema.fields]).hint("rebalance").write.mode("append").parquet(path(store, table))


def seed_current(store: str, current: DataFrame, runs: DataFrame) -> None:
    """Create the stored snapshot from a flat table, keeping every row as it is."""
    owners = runs.select("run_id", F.col("channel_id").alias("owner_id"))
    owned = current.join(owners, "run_id", "left").withColumn("owner_id", F.coalesce("owner_id", "channel_id"))
    replace_partitions(owned, store, CURRENT)
