"""Date and time expressions that are independent of the session time zone."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    trunc,
    try_make_timestamp,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, the resolution of Spark timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with an optional time and zone, defaulting to UTC. Return null for any other input.

    Spark's built-in cast would accept a bare year or time of day and would use the session
    time zone, so the string is validated and normalized before casting.
    """
    no_seconds_pattern = rf"^{_DATE_PATTERN}(?:[T ](\d\d:\d\d))?({_ZONE_PATTERN})?$"

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, no_seconds_pattern, group)
        return when(extracted == "", default).otherwise(extracted)

    normalized = concat(
        text.substr(1, 10),
        lit("T"),
        extract_group(1, "00:00"),
        lit(":00"),
        extract_group(2, "Z"),
    )
    return try_to_timestamp(
        when(text.rlike(f"^{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}$"), text)
        .when(text.rlike(f"^{_DATE_PATTERN}{_TIME_PATTERN}$"), concat(text, lit("Z")))
        .when(text.rlike(no_seconds_pattern), normalized)
    )


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros))


def period_number(instant: Column | str, length: int) -> Column:
    """Return the number of whole periods of ``length`` microseconds from the Unix epoch to the timestamp."""
    return floor(unix_seconds(instant) / (length // MICROS_PER_SECOND))


def period_start(instant: Column | str, length: int) -> Column:
    """Round the timestamp down to a multiple of ``length`` microseconds."""
    return timestamp_micros(period_number(instant, length) * length)


def add_micros(instant: Column | str, length: Column | int) -> Column:
    """Add ``length`` microseconds to the timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(instant) + length)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of the timestamp."""
    return date_from_unix_date(period_number(instant, MICROS_PER_DAY).cast("int"))


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def hour_of_day(instant: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the timestamp's local hour in ``zone``, from 0 to 23."""
    return pmod(
        period_number(from_utc_timestamp(instant, zone), MICROS_PER_HOUR), 24
    ).cast("int")


def weekday(instant: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the ISO day of the week in ``zone``, from 1 for Monday to 7 for Sunday."""
    epoch_days = period_number(from_utc_timestamp(instant, zone), MICROS_PER_DAY)
    return (pmod(epoch_days + 3, 7) + 1).cast(
        "int"
    )  # The Unix epoch fell on a Thursday.


def is_zone_name(zone: Column) -> Column:
    """Return whether the value is an IANA time zone name supported by the JVM.

    The JVM check alone would also accept offsets such as ``+05:30`` and abbreviations such as ``IST``.
    """
    probe = try_make_timestamp(*(lit(part) for part in (2000, 1, 1, 0, 0, 0)), zone)
    return (find_in_set(zone, lit(_timezone_names())) > 0) & probe.isNotNull()


@cache
def _timezone_names() -> str:
    return ",".join(sorted(available_timezones()))
