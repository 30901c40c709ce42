"""Column functions over the ISO date text of a post.

Post dates arrive as text such as ``2024-11-02T04:07:17-03:00``. Calendar
parts are sliced from the text as written, so the day is the poster's local
day and the offset is ignored; only ordering by recency reads the offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions._cols import as_col

# Layout of a post's date text: local wall-clock time followed by the UTC offset.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
DAY_PATTERN = "yyyy-MM-dd"
# Layout of the ingest run stamp: 2025_02_10-03:04:05_PM.
RUN_STAMP_PATTERN = "yyyy_MM_dd-hh:mm:ss_a"


def date_parts(date) -> tuple[Column, Column, Column]:
    """Year, month and day as integers from characters 1-4, 6-7 and 9-10.

    Text that is not an integer gives NULL instead of an error.
    """
    c = as_col(date)
    return (
        F.substring(c, 1, 4).try_cast("int"),
        F.substring(c, 6, 2).try_cast("int"),
        F.substring(c, 9, 2).try_cast("int"),
    )


def calendar_day(date) -> Column:
    """The first ten characters as a strict ``yyyy-MM-dd`` DATE, NULL if invalid."""
    return F.try_to_date(F.substring(as_col(date), 1, 10), DAY_PATTERN)


def post_day(date) -> Column:
    """Midnight of the post's local day as TIMESTAMP_NTZ, NULL if the day is invalid.

    TIMESTAMP_NTZ keeps the value independent of the session time zone.
    """
    return calendar_day(date).cast("timestamp_ntz")


def post_instant(date) -> Column:
    """The instant the date text denotes, reading its UTC offset; NULL if unreadable."""
    return F.try_to_timestamp(as_col(date), F.lit(INSTANT_PATTERN))


def local_hour(date) -> Column:
    """Characters 12-13 as the local hour of day, NULL unless an integer 0-23."""
    h = F.substring(as_col(date), 12, 2).try_cast("int")
    return F.when(h.between(0, 23), h)


def run_stamp(ts) -> Column:
    """A TIMESTAMP written in UTC as ``yyyy_MM_dd-hh:mm:ss_a`` (12-hour clock).

    The conversion to UTC wall-clock time goes through TIMESTAMP_NTZ so the
    stamp does not depend on the session time zone.
    """
    utc_wall = F.convert_timezone(None, F.lit("UTC"), as_col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall, RUN_STAMP_PATTERN)


def day_window(date, since: str | None, until: str | None = None) -> Column:
    """True when the post's local day is valid and ``since <= day < until``.

    Either bound may be omitted. Besides the exact test on the parsed day, the
    predicate carries plain text comparisons on the raw column that the exact
    test implies (a valid day is a 10-character ISO prefix, and ISO text sorts
    like the date), so that Parquet scans can skip row groups by min/max.
    """
    raw = as_col(date)
    day = calendar_day(raw)
    cond = day.isNotNull()
    if since is not None:
        cond = cond & (raw >= F.lit(since)) & (day >= F.lit(since).cast("date"))
    if until is not None:
        cond = cond & (raw < F.lit(until)) & (day < F.lit(until).cast("date"))
    return cond
