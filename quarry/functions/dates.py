"""Time arithmetic: load stamps, ages, ISO text and calendar month offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def run_instant(as_of: dt.datetime | None = None, whole_seconds: bool = False) -> dt.datetime:
    """The single instant a run is stamped with: ``as_of`` or the current UTC time.

    It is fixed on the driver once, so every table written by the run carries the same value.
    """
    instant = (as_of or dt.datetime.now(UTC))
    instant = instant.replace(tzinfo=UTC) if instant.tzinfo is None else instant.astimezone(UTC)
    return instant.replace(microsecond=0) if whole_seconds else instant


def load_timestamp(as_of: dt.datetime | None = None) -> Column:
    """``load_dt``: the run's UTC time truncated to whole seconds, or the supplied ``as_of``."""
    instant = as_of if as_of is not None else run_instant(whole_seconds=True)
    return F.lit(run_instant(instant)).cast("timestamp")


def iso_utc_text(instant: dt.datetime) -> str:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` for a UTC instant."""
    return run_instant(instant).isoformat()


def parse_iso_instant(text: str | Column) -> Column:
    """ISO-8601 text ('Z' meaning UTC) to a timestamp; null when it does not parse or lacks a full date."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^\s*[+-]?\d{4,}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(text))


def age_years(birth: Column, as_of: dt.datetime) -> Column:
    """Whole days from ``birth`` to ``as_of`` (rounded down), over 365.25, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", birth, F.lit(run_instant(as_of)).cast("timestamp"))
    days = F.floor(micros / F.lit(86_400_000_000))
    return (days / F.lit(365.25)).cast("int")


def months_before(day: dt.date, months: int) -> tuple[int, int]:
    """(year, month) of the calendar month ``months`` before the month of ``day``."""
    index = day.year * 12 + (day.month - 1) - months
    return index // 12, index % 12 + 1


def epoch_millis(instant: dt.datetime) -> int:
    return int(run_instant(instant).timestamp() * 1000)


def utc_date_of_millis(millis: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def utc_wall_to_instant(wall: str | Column) -> Column:
    """A zone-less timestamp holding UTC wall time as an instant, whatever the session time zone."""
    wall = F.col(wall) if isinstance(wall, str) else wall
    return F.concat(wall.cast("string"), F.lit("Z")).cast("timestamp")


def instant_to_utc_wall(instant: str | Column) -> Column:
    """An instant as zone-less UTC wall time, whatever the session time zone."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    seconds = F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
