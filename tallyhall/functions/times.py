"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

MICROS = 1_000_000
HOUR = 3_600
DAY = 86_400


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware ``instant`` to microseconds since the epoch."""
    return (instant - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def _start_micros(ts: str, seconds: int) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {seconds * MICROS}L))"


def period_index(ts: str, seconds: int) -> str:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains ``ts``."""
    return f"({_start_micros(ts, seconds)} div {seconds * MICROS}L)"


def period_start(ts: str, seconds: int) -> str:
    """Return the start of the epoch-aligned period of length ``seconds`` that contains ``ts``."""
    return f"timestamp_micros({_start_micros(ts, seconds)})"


def add_seconds(ts: str, seconds: int) -> str:
    """Add ``seconds`` to the timestamp ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + {seconds * MICROS}L)"


def micros_between(start_ts: str, end_ts: str) -> str:
    """Return the microseconds from ``start_ts`` to ``end_ts``; negative if ``end_ts`` is earlier."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def utc_date(ts: str) -> str:
    """Return the UTC date of ``ts``."""
    return f"date_from_unix_date(int({period_index(ts, DAY)}))"


def utc_hour(ts: str) -> str:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return f"int(pmod({period_index(ts, HOUR)}, 24))"
