"""Calendar arithmetic, ratios and value normalisation as Spark columns.

Calendar helpers work on epoch microseconds, so UTC dates and hours come out
the same whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Customer sources in precedence order: a later source wins a tie on landed_at.
SOURCE_ORDER = ("crm", "billing", "support", "partner_api", "web_signup")

# ISO-8601 date-time that carries a zone: 'Z' or a +hh:mm / -hh:mm offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Whole number of epoch milliseconds (up to 15 digits, so it cannot overflow).
EPOCH_MILLIS = r"^-?\d{1,15}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | datetime | date) -> datetime:
    """Turn a cutoff given as text, date or datetime into an aware UTC datetime.

    Text and naive datetimes are read as UTC; a date means its UTC midnight.
    """
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day)
    else:
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def lit_instant(value: str | datetime | date) -> Column:
    """A TIMESTAMP literal for an instant (see ``instant``)."""
    return F.lit(instant(value))


def lit_duration_micros(value: timedelta) -> int:
    return int(value.total_seconds() * MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_SECOND))


def rate(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double, 0.0 when ``whole`` is 0 or NULL."""
    quotient = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.coalesce(quotient, F.lit(0.0))


def normalize_text(c: Column | str) -> Column:
    """Lower-case with leading and trailing white space removed; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def source_rank(c: Column | str) -> Column:
    """Precedence of a customer source; unknown sources rank after known ones."""
    expr = F.lit(len(SOURCE_ORDER))
    for rank in range(len(SOURCE_ORDER) - 1, -1, -1):
        expr = F.when(_col(c) == SOURCE_ORDER[rank], F.lit(rank)).otherwise(expr)
    return expr


def url_path(c: Column | str) -> Column:
    """Site path of a raw page URL.

    Drops a leading ``http://`` or ``https://`` with its host, everything from
    the first ``?``, lower-cases, and removes one trailing ``/`` unless the
    path is just ``/``.  Other characters, non-ASCII included, are kept.
    """
    no_host = F.regexp_replace(_col(c), r"^https?://[^/]*", "")
    no_query = F.substring_index(no_host, "?", 1)
    lowered = F.lower(no_query)
    # '(.)' needs a character before the slash, so a lone '/' is kept.
    return F.regexp_replace(lowered, r"(?s)(.)/\z", "$1")


def event_time_from_text(c: Column | str) -> Column:
    """Instant of an event time sent as text.

    ISO-8601 text with a zone is parsed; a whole number is read as epoch
    milliseconds; anything else (no zone, junk, NULL) gives NULL.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp")).when(
        text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.cast("long"))
    )
