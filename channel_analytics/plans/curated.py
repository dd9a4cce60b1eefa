"""The curated layer as stored tables: versions of every video, and the facts counted under them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.versions import VIDEO, video_facts, video_versions

VERSIONS, FACTS = "video_versions", "video_facts"


def unmatched(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions whose number of facts is not their number of collections, and facts that lack their one version."""
    key = [*VIDEO, "version"]
    counted = facts.groupBy(*key).agg(F.count("*").alias("facts"))
    known = versions.groupBy(*key).agg(F.count("*").alias("versions"), F.sum("collections").alias("collections"))
    return counted.join(known, key, "full").filter(
        ~(F.col("versions").eqNullSafe(F.lit(1)) & F.col("facts").eqNullSafe(F.col("collections")))
    )


def write(deduped: DataFrame, location: str) -> DataFrame:
    """Write both tables below ``location`` and return the facts, once each is known to have its version."""
    spark = deduped.sparkSession
    tables = {}
    for name, rows in ((VERSIONS, video_versions(deduped)), (FACTS, video_facts(deduped))):
        target = os.path.join(location, name)
        rows.write.mode("overwrite").parquet(target)
        tables[name] = spark.read.schema(rows.schema).parquet(target)
    odd = unmatched(tables[FACTS], tables[VERSIONS]).limit(5).collect()
    if odd:
        raise ValueError(f"facts and versions do not match, for example: {odd}")
    return tables[FACTS]
