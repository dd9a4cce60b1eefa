"""Words of video titles, and how the videos that carry them do."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"
WHITE = r"^\p{IsWhite_Space}+$"


@F.pandas_udf(StringType())
def composed_lower(text: pd.Series) -> pd.Series:
    """Text in lower case and Unicode normal form C, which Spark has no function for."""

    def fold(value: str | None) -> str | None:
        return None if value is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).lower())

    return text.map(fold)


def terms(title: Column) -> Column:
    """Distinct words of a title, and pairs of successive words with only white space between them."""
    words, gaps = F.regexp_extract_all(title, F.lit(WORD), F.lit(0)), F.split(title, WORD, -1)
    # The gap at a word's own place is the one before it.
    linked = F.arrays_zip(words.alias("word"), gaps.alias("gap"), F.array_insert(words, 1, F.lit("")).alias("last"))
    pairs = F.filter(linked, lambda p: p["word"].isNotNull() & (p["last"] != "") & p["gap"].rlike(WHITE))
    return F.array_distinct(F.concat(words, F.transform(pairs, lambda p: F.concat_ws(" ", p["last"], p["word"]))))


def title_terms(current: DataFrame) -> DataFrame:
    """Per channel and term of its titles: videos with it, their mean views, and those of the channel's others.

    Every term counts, however rare.  Videos without known views take no part;
    one without a title counts among the others.
    """
    counted = current.filter("views is not null").select("channel_id", "title", F.col("views").cast("decimal(20,0)").alias("views"))
    totals = counted.groupBy("channel_id").agg(F.count("*").alias("all"), F.sum("views").alias("all_views"))
    folded = counted.select("channel_id", "views", composed_lower("title").alias("title"))
    found = folded.select("channel_id", "views", F.explode(terms(F.col("title"))).alias("term"))
    per_term = found.groupBy("channel_id", "term").agg(F.count("*").alias("videos"), F.sum("views").alias("with_term"))
    others = F.nullif(F.col("all") - F.col("videos"), F.lit(0))
    return (
        per_term.join(totals, "channel_id")
        .withColumn("avg_views", F.col("with_term").cast("double") / F.col("videos"))
        .withColumn("other_avg_views", (F.col("all_views") - F.col("with_term")).cast("double") / others)
        .select(
            "channel_id", "term", "videos", "avg_views", "other_avg_views",
            (F.col("avg_views") / F.nullif("other_avg_views", F.lit(0.0))).alias("multiple"),
        )
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.

TITLE_TERMS_PER_CHANNEL_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS id, channel_id, views, nfc_normalize(lower(nfc_normalize(title))) AS title
  FROM video_current WHERE views IS NOT NULL),
w AS (
  SELECT *, regexp_extract_all(title, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*') AS words,
         regexp_split_to_array(title, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*') AS gaps FROM t),
i AS (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM w),
x AS (
  SELECT DISTINCT id, channel_id, views, words[i] AS term FROM i
  UNION
  SELECT DISTINCT id, channel_id, views, words[i - 1] || ' ' || words[i] FROM i
  WHERE i > 1 AND regexp_full_match(gaps[i], '[\t-\r\x{85}\p{Z}]+')),
a AS (SELECT channel_id, count(*) AS n, sum(views) AS s FROM t GROUP BY 1),
b AS (SELECT channel_id, term, count(*) AS videos, sum(views) AS v FROM x GROUP BY 1, 2),
c AS (
  SELECT channel_id, term, videos, v::DOUBLE / videos AS avg_views,
         (s - v)::DOUBLE / nullif(n - videos, 0) AS other_avg_views
  FROM b JOIN a USING (channel_id))
SELECT *, avg_views / nullif(other_avg_views, 0) AS multiple FROM c
"""
