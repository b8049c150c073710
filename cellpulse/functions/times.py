"""Time expressions that do not depend on the session time zone.

Dates and hour buckets are computed from epoch microseconds, so a cluster whose
session zone is not UTC still files readings under their UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# An ISO-8601 instant as devices send it: date, 'T', time, an optional fraction
# of one to six digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Instant named by ISO-8601 text; null for any other form or an impossible date."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def _floor_micros(ts, unit: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def date_parts(date_col) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of a date, as used in folder names."""
    d = _col(date_col)
    return (
        F.date_format(d, "yyyy"),
        F.date_format(d, "MM"),
        F.date_format(d, "dd"),
    )


def utc_iso_text(ts) -> Column:
    """Instant as yyyy-MM-ddTHH:mm:ss.ffffff+00:00 in UTC, always six fraction digits."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(
        micros.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+00:00",
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            (of_day / F.lit(MICROS_PER_HOUR)).cast("long"),
            (F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("long"),
            (F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long"),
            F.pmod(of_day, F.lit(MICROS_PER_SECOND)),
        ),
    )


def seconds_between(later, earlier) -> Column:
    """later - earlier in seconds, to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


# DuckDB expression for the event time of the ``timestamp`` text, used by the
# DuckDB statements of the queries in tests.
EVENT_TIME_SQL = (
    r"(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')"
    " THEN try_cast(timestamp AS TIMESTAMPTZ) END)"
)
