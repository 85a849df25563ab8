"""UTC date and time helpers, based on epoch seconds to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from airlattice.schemas import ALL_TIME

PERIOD_DAYS = 7
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds, matching Spark's ``unix_micros``."""
    return (as_utc(moment) - EPOCH) // timedelta(microseconds=1)


def time_literal(moment: datetime) -> str:
    """Return a timestamp literal that Spark can push down to a Parquet scan."""
    return f"timestamp_micros({to_micros(moment)}L)"


def epoch_hour(timestamp: str) -> str:
    """Return the number of whole hours since the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / 3600)"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour of day, from 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) div 3600)"


def hour_start(hour: str) -> str:
    """Return the start timestamp of an ``epoch_hour``."""
    return f"timestamp_seconds(({hour}) * 3600L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def day_start(day: str) -> str:
    """Return the timestamp for 00:00:00 UTC on a date."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def day_end(day: str) -> str:
    """Return the timestamp for 23:59:59 UTC on a date."""
    return f"timestamp_seconds(unix_date({day}) * 86400L + 86399)"


def period_start(day: str) -> str:
    """Return the start of a date's backfill period: day 1, 8, 15, 22 or 29 of its month."""
    return day_start(_period_first_day(day))


def period_end(day: str) -> str:
    """Return the last second of a date's backfill period, capped at the end of the month."""
    last_day = f"date_add({_period_first_day(day)}, {PERIOD_DAYS - 1})"
    return day_end(f"least({last_day}, last_day({day}))")


def timeframe_label(month: str) -> str:
    """The map's label for a month, like ``2024-02 (February)``; a null month means all time."""
    return f"coalesce(date_format({month}, 'yyyy-MM (MMMM)'), '{ALL_TIME}')"


def iso_text(timestamp: str, separator: str = ":") -> str:
    """A timestamp written like ``2024-02-01T00:00:00Z``, with ``separator`` for the colons."""
    second_of_day = f"pmod(unix_seconds({timestamp}), 86400)"
    return (
        f"format_string('%sT%02d{separator}%02d{separator}%02dZ', string({utc_date(timestamp)}), "
        f"{second_of_day} div 3600, {second_of_day} div 60 % 60, {second_of_day} % 60)"
    )


def _period_first_day(day: str) -> str:
    return f"date_sub({day}, (dayofmonth({day}) - 1) % {PERIOD_DAYS})"
