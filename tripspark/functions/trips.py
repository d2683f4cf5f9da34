"""Column expressions shared by the trip queries.

All timestamps are wall-clock ``timestamp_ntz`` values; none of these helpers depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the trip-distance bands, in miles: (-inf, 1], (1, 3], (3, 7], (7, 10], (10, inf).
DISTANCE_EDGES = (1, 3, 7, 10)
DISTANCE_BAND_NAMES = ("up_to_i1", "range_e1_i3", "range_e3_i7", "range_e7_i10", "over_e10")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(ts: str | Column) -> Column:
    """``YYYY-MM`` of a wall-clock timestamp."""
    return F.substring(col(ts).cast("string"), 1, 7)


def date_of(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return col(ts).cast("date")


def month_start(month: str) -> Column:
    """First instant of ``YYYY-MM`` as a timestamp_ntz literal."""
    return F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")


def ts_literal(value: str) -> Column:
    """A date or timestamp string compared as a wall-clock timestamp (a date means midnight)."""
    return F.lit(value).cast("timestamp_ntz")


MICROS_PER_DAY = 86_400_000_000


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 to a wall-clock time, every day being 24 hours long.

    Built from the parts of the time: functions on instants would read it in the session's zone,
    where an hour is missing or repeated once a year.
    """
    t = col(ts)
    in_day = (F.hour(t) * 60 + F.minute(t)).cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return F.unix_date(t.cast("date")).cast("long") * MICROS_PER_DAY + in_day


def wall_time(micros: str | Column) -> Column:
    """The wall-clock time that ``wall_micros`` turns into ``micros``."""
    return F.timestamp_add("MICROSECOND", col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (fractional, microsecond exact)."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(1_000_000.0)


def cents_sum(c: str | Column) -> Column:
    """Sum of a money column taken exactly in whole cents, returned as dollars.

    NULL amounts are skipped and an all-NULL group gives NULL. Summing integers makes the result
    independent of row order, which a floating-point sum across partitions is not.
    """
    return F.sum(F.round(col(c) * 100).cast("long")) / F.lit(100.0)


def distance_band_counts(distance: str | Column = "trip_distance", edges=DISTANCE_EDGES) -> list[Column]:
    """Five conditional counts: open below, closed above; NULL distances fall in no band."""
    d = col(distance)
    e1, e2, e3, e4 = edges
    conds = [d <= e1, (d > e1) & (d <= e2), (d > e2) & (d <= e3), (d > e3) & (d <= e4), d > e4]
    return [F.count_if(c).alias(n) for c, n in zip(conds, DISTANCE_BAND_NAMES)]


def months_in_range(first_month: str, last_month: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first_month`` to ``last_month`` inclusive."""
    y, m = map(int, first_month.split("-"))
    ly, lm = map(int, last_month.split("-"))
    if (y, m) > (ly, lm):
        raise ValueError(f"empty month range {first_month}..{last_month}")
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def next_month(month: str) -> str:
    y, m = map(int, month.split("-"))
    return f"{y + 1:04d}-01" if m == 12 else f"{y:04d}-{m + 1:02d}"


def file_month(file_name: str | Column) -> Column:
    """The ``YYYY-MM`` embedded in a monthly file name."""
    return F.regexp_extract(col(file_name), r"(\d{4}-\d{2})", 1)
