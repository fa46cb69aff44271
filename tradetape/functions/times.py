"""Time arithmetic on timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and timestamp casts use the session time zone, in which
some wall-clock times do not exist (DST gaps). These expressions are independent of that time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_to_interval(micros: int) -> Column:
    """Return an interval literal of exactly ``micros`` microseconds."""
    return F.expr(f"INTERVAL {micros} MICROSECONDS")


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    dt = dt or datetime.now(UTC)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime | None = None) -> Column:
    """Return the result of :func:`to_naive_utc` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, micros_to_interval(1))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return F.expr(_EPOCH) + micros_to_interval(1) * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the Unix epoch."""
    micros = to_epoch_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period, such as the hour."""
    return from_epoch_micros(period_index(timestamp, period_micros) * period_micros)


def round_to_seconds(micros: Column) -> Column:
    """Convert a non-negative duration in microseconds to whole seconds, rounding half up."""
    return F.call_function("div", micros + SECOND // 2, F.lit(SECOND))
