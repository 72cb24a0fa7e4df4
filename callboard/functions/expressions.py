"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation.  Time arithmetic goes through epoch seconds or microseconds,
which do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only resolution text that counts as resolved (case and blanks matter).
RESOLVED = "Resolved"
NOT_RESOLVED = "Not Resolved"
#: Name given to agents and supervisors whose name is missing.
UNKNOWN_NAME = "Unknown"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, each instant first cut to a second.

    From 10:30:00.900 to 10:31:30.100 is 90 s.  NULL when either is NULL.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_minutes(start="start_time", end="end_time") -> Column:
    """Handling time in minutes; negative values are kept."""
    return whole_seconds_between(start, end) / F.lit(60.0)


def duration_seconds_from_minutes(minutes="interaction_duration") -> Column:
    """Recover the exact whole seconds from a stored duration in minutes."""
    return F.round(_col(minutes) * F.lit(60.0)).cast("long")


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (exact, as a BIGINT)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond precision."""
    return micros_between(start, end) / F.lit(1e6)


def resolution_status(resolution="resolution") -> Column:
    """'Resolved' only for the exact text 'Resolved'; NULL is not resolved."""
    return F.when(_col(resolution) == F.lit(RESOLVED), F.lit(RESOLVED)) \
        .otherwise(F.lit(NOT_RESOLVED))


def strip_outer_whitespace(c) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def looks_resolved(resolution="resolution") -> Column:
    """True when the text, trimmed and case-folded, starts with 'resolved'."""
    text = F.lower(strip_outer_whitespace(resolution))
    return F.coalesce(text.startswith("resolved"), F.lit(False))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def sum_as_double(c) -> Column:
    """Exact sum of an integer column, returned as a DOUBLE.

    Summing as DECIMAL(38, 0) cannot overflow and does not depend on the order
    of the rows; only the final conversion rounds.
    """
    return F.sum(_col(c).cast("decimal(38,0)")).cast("double")


def utc_timestamp(text) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` with an optional fraction as a UTC instant.

    One space or ``T`` separates date and time.  Other text gives NULL.
    """
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
    return F.when(_col(text).rlike(form), F.concat(_col(text), F.lit("Z")).try_cast("timestamp"))
