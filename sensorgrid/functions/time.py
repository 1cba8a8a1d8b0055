"""UTC calendar helpers that do not depend on the session time zone.

Spark renders and truncates ``TIMESTAMP`` values in the session time zone.
Every report here is defined on UTC days and hours, so the helpers work on
microseconds since the epoch instead, which gives the same answer whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as ``DATE``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, MICROS_PER_HOUR)


def bucket_number(ts: Column | str, micros: int) -> Column:
    """Integer number of the epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / micros)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND


def iso_utc(ts: Column | str) -> Column:
    """ISO 8601 text in UTC with six fractional digits, e.g. ``2026-03-02T00:00:01.000250Z``."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / MICROS_PER_DAY)
    in_day = micros - days * MICROS_PER_DAY
    return F.when(micros.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.floor(in_day / MICROS_PER_HOUR).cast("int"),
        (F.floor(in_day / (60 * MICROS_PER_SECOND)) % 60).cast("int"),
        (F.floor(in_day / MICROS_PER_SECOND) % 60).cast("int"),
        (in_day % MICROS_PER_SECOND).cast("int"),
    ))


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ISO 8601 UTC text (``...Z`` or ``+00:00``, optional fraction); NULL if not one."""
    t = _col(text)
    shape = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$")
    body = F.regexp_replace(t, r"(Z|\+00:00)$", "")
    parsed = F.coalesce(
        F.try_to_timestamp(F.concat(body, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ")),
        F.try_to_timestamp(F.concat(body, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
        F.try_to_timestamp(
            F.concat(F.rpad(body, 26, "0"), F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ")
        ),
    )
    return F.when(shape, parsed)
