"""Rates, means and rounding.

Ratios are rounded half away from zero on their exact rational value, in
integer arithmetic, so that a rate such as 1.005 never depends on how a
double happens to represent it.  Means of per-row rates are doubles by
nature and use Spark's half-up ``round``.

The helpers take SQL expressions as text so that integer division (``div``)
stays a native expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """SQL for ``num / den`` rounded to ``places`` decimals, halves away from zero.

    NULL when ``den`` is 0 or NULL or ``num`` is NULL.  Computed in 38-digit
    decimals, since a large counter would overflow a long once scaled.
    """
    scale = 10**places
    n = f"(CAST({num} AS DECIMAL(38,0)) * {scale})"
    d = f"CAST({den} AS DECIMAL(38,0))"
    magnitude = f"((abs({n}) * 2 + {d}) div (2 * {d}))"
    return (
        f"CASE WHEN {d} > 0 THEN "
        f"(CASE WHEN {n} < 0 THEN -{magnitude} ELSE {magnitude} END) / {float(scale)}D END"
    )


def ratio(num: str, den: str, places: int = 2) -> Column:
    """Column form of :func:`ratio_sql`."""
    return F.expr(ratio_sql(num, den, places))


def percent(part: str, whole: str, places: int = 2) -> Column:
    """``part * 100 / whole``, rounded exactly; NULL when ``whole`` is 0 or NULL."""
    return ratio(f"CAST({part} AS DECIMAL(38,0)) * 100", whole, places)


def like_rate() -> Column:
    return percent("likes", "views").alias("like_rate")


def comment_rate() -> Column:
    return percent("comments", "views").alias("comment_rate")


def engagement_rate() -> Column:
    return percent("CAST(likes AS DECIMAL(38,0)) + comments", "views").alias("engagement_rate")


#: Exact for counters up to 2^53, and never an overflow.
RAW_ENGAGEMENT = "CASE WHEN views > 0 THEN ((CAST(likes AS DOUBLE) + comments) * 100) / views END"


def raw_engagement() -> Column:
    """Unrounded engagement percent of one row, NULL unless views is positive."""
    return F.expr(RAW_ENGAGEMENT)


def mean(col: str, places: int = 0) -> Column:
    """Mean of the non-NULL values of an integer column, rounded exactly.

    Computed as a ratio of the exact sum to the count, so a mean of x.5
    always rounds up; NULL over no values.
    """
    return ratio(f"sum({col})", f"count({col})", places)


def mean_minutes(col: str = "duration_seconds") -> Column:
    """Mean duration in minutes to one decimal, from whole seconds."""
    return ratio(f"sum({col})", f"count({col}) * 60", 1)


def mean_engagement() -> Column:
    """Mean of the unrounded per-row engagement rates, to 2 decimals."""
    return F.round(F.avg(raw_engagement()), 2)


# Reference SQL fragments for DuckDB, mirroring the expressions above: rates
# and means rounded half away from zero in integer arithmetic.

def duck_rate(num: str, den: str = "views", places: int = 2) -> str:
    scale = 10**places
    n = f"(({num}) * {scale})"
    return (
        f"CASE WHEN {den} > 0 THEN (CASE WHEN {n} < 0 THEN -((-{n} * 2 + {den}) // (2 * {den})) "
        f"ELSE ({n} * 2 + {den}) // (2 * {den}) END) / {scale}::DOUBLE END"
    )


def duck_percent(part: str, whole: str, places: int = 2) -> str:
    return duck_rate(f"({part}) * 100", whole, places)


def duck_mean(col: str, places: int = 0) -> str:
    return duck_rate(f"sum({col})", f"count({col})", places)


def duck_mean_minutes(col: str = "duration_seconds") -> str:
    return duck_rate(f"sum({col})", f"(count({col}) * 60)", 1)


def duck_mean_engagement(cond: str = "TRUE") -> str:
    return (
        f"round(avg(CASE WHEN ({cond}) AND views > 0 THEN ((likes + comments) * 100)::DOUBLE / views END), 2)"
    )
