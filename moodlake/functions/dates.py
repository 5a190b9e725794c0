"""Date and time expressions.

Instants are parsed with ``try_to_timestamp`` so that bad text gives NULL
instead of failing the job under ANSI mode.  The session zone is UTC (see
``moodlake.session``), which makes day extraction UTC as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 instant: 'Z' or a +hh:mm / -hh:mm offset, optional fraction.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# ISO-8601 local date-time (no zone), optional fraction; read as UTC.
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"
# Plain 'yyyy-MM-dd HH:mm:ss', as the post snapshot writes times; read as UTC.
PLAIN_DATETIME = "yyyy-MM-dd HH:mm:ss"
# Output format of the combined and scored tables' published_date.
DAY_FORMAT = "yyyy/MM/dd"
# Strict run-date format of the post snapshots.
RUN_DATE_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _short_fraction(c: Column | str) -> Column:
    """Date-time text with a fraction of at most nine digits; the rest is below a nanosecond."""
    return F.regexp_replace(_col(c), "(\\.\\d{9})\\d+", "$1")


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 instant text to a timestamp; anything else gives NULL."""
    return F.try_to_timestamp(_short_fraction(c), F.lit(ISO_INSTANT))


def parse_local(c: Column | str) -> Column:
    """ISO-8601 local date-time text, read as UTC; anything else gives NULL."""
    return F.try_to_timestamp(_short_fraction(c), F.lit(ISO_LOCAL))


def parse_feed_time(c: Column | str) -> Column:
    """Either feed's publication text: an ISO instant or 'yyyy-MM-dd HH:mm:ss'."""
    c = _col(c)
    return F.coalesce(parse_instant(c), F.try_to_timestamp(c, F.lit(PLAIN_DATETIME)))


def day_text(ts: Column | str) -> Column:
    """UTC calendar date of an instant written 'yyyy/MM/dd'."""
    return F.date_format(_col(ts), DAY_FORMAT)


def format_dates(df: DataFrame, column: str = "published_date",
                 target_format: str = DAY_FORMAT) -> DataFrame:
    """Rewrite a feed-time text column in place; a table without it passes through.

    Text that is neither an ISO instant nor 'yyyy-MM-dd HH:mm:ss' becomes
    NULL, including text already in the target format.
    """
    if column not in df.columns:
        return df
    return df.withColumn(column, F.date_format(parse_feed_time(column), target_format))


def valid_run_date(c: Column | str) -> Column:
    """True only for exactly eight ASCII digits forming a real yyyyMMdd date."""
    c = _col(c)
    return F.coalesce(
        c.rlike("^[0-9]{8}$") & F.try_to_date(c, RUN_DATE_FORMAT).isNotNull(),
        F.lit(False))


def epoch_to_instant(c: Column | str) -> Column:
    """Epoch seconds (fractions kept) to a timestamp."""
    return F.timestamp_seconds(_col(c))


def epoch_to_text(c: Column | str) -> Column:
    """Epoch seconds to 'yyyy-MM-dd HH:mm:ss' in UTC, fractions of a second dropped."""
    return F.date_format(F.timestamp_seconds(F.floor(_col(c))), PLAIN_DATETIME)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3.6e9)
