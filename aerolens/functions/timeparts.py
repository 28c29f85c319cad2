"""UTC calendar parts of timestamps, independent of the session time zone.

Spark formats TIMESTAMP values in the session time zone; these helpers work
from epoch seconds instead, so a day, an hour or a snapshot name is the UTC
one whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date_text(ts, pattern: str = "yyyy-MM-dd") -> Column:
    """The UTC date of a timestamp formatted with a date-only pattern."""
    return F.date_format(utc_day(ts), pattern)


def utc_snapshot_id(ts) -> Column:
    """Zero-padded UTC ``yyyyMMddHHmmss`` name of a snapshot time."""
    sod = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date_text(ts, "yyyyMMdd"),
        two(F.floor(sod / 3600)),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        two(F.pmod(sod, F.lit(60))),
    )


def delay_seconds(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated towards zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).cast("long")


def more_than_an_hour_after(later, earlier) -> Column:
    """True when ``later`` lies strictly more than one hour after ``earlier``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) > F.lit(3_600_000_000)
