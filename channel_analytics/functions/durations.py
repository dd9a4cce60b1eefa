"""ISO-8601 durations to whole seconds, and seconds to clock text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"(\d+(?:[.,]\d+)?)"
# P, then years, months, weeks, days, then T with hours, minutes, seconds.
ISO_DURATION = (
    rf"^P(?:{_NUM}Y)?(?:{_NUM}M)?(?:{_NUM}W)?(?:{_NUM}D)?"
    rf"(?:T(?={_NUM[1:-1]}[HMS])(?:{_NUM}H)?(?:{_NUM}M)?(?:{_NUM}S)?)?\z"
)
# Seconds per unit for the groups of ISO_DURATION; years and months add nothing.
_UNIT_SECONDS = (0, 0, 604800, 86400, 3600, 60, 1)


def iso_seconds(text: Column) -> Column:
    """Whole seconds of an ISO-8601 duration, truncated; 0 for anything unparseable.

    Fractions may use '.' or ','.  The sum is taken in decimals, so
    ``PT1.15M`` is exactly 69 seconds.  A duration too long to count gives 0.
    """
    value = F.coalesce(text, F.lit("PT0S"))
    total = F.lit(0).cast("decimal(38,9)")
    for group, unit in enumerate(_UNIT_SECONDS, start=1):
        if unit == 0:
            continue
        part = F.regexp_replace(F.regexp_extract(value, ISO_DURATION, group), ",", ".")
        amount = F.when(part == "", F.lit(0).cast("decimal(38,9)")).otherwise(part.try_cast("decimal(38,9)"))
        total = F.try_add(total, F.try_multiply(amount, F.lit(unit)))
    seconds = F.coalesce(total.try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(value.rlike(ISO_DURATION), seconds).otherwise(F.lit(0).cast("bigint"))


def clock_text(seconds: Column) -> Column:
    """``H:MM:SS`` with unpadded hours, prefixed by ``1 day, `` or ``N days, ``.

    Pass a column reference: the value is used several times.
    """
    days = F.floor(seconds / 86400).cast("bigint")
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor((seconds % 86400) / 3600).cast("bigint"),
        F.floor((seconds % 3600) / 60).cast("bigint"),
        (seconds % 60).cast("bigint"),
    )
    return (
        F.when(days == 0, clock)
        .when(days == 1, F.concat(F.lit("1 day, "), clock))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, "), clock))
    )
