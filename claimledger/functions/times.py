"""Date and timestamp expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to `instant`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + micros)


def floor_timestamp(instant: Column | str, interval_micros: int) -> Column:
    """Round `instant` down to a multiple of `interval_micros` microseconds."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def _to_utc_ntz(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def to_utc_date(instant: Column | str) -> Column:
    return _to_utc_ntz(instant).cast("date")


def utc_month(instant: Column | str) -> Column:
    """Format `instant` as a UTC month, e.g. '2025-03'."""
    return substring(to_utc_date(instant).cast("string"), 1, 7)


def utc_minute(instant: Column | str) -> Column:
    """Format `instant` in UTC with minute precision, e.g. '2025-03-27 16:05'."""
    return substring(utc_second(instant), 1, 16)


def utc_second(instant: Column | str) -> Column:
    """Format `instant` in UTC with second precision, e.g. '2025-03-27 16:05:09'."""
    return substring(_to_utc_ntz(instant).cast("string"), 1, 19)


def utc_stamp(instant: Column | str) -> Column:
    """Format `instant` in UTC for use in file names, e.g. '20250327_160509_000120'."""
    fraction = pmod(unix_micros(instant), lit(1_000_000))
    return format_string(
        "%s_%06d", translate(utc_second(instant), " -:", "_"), fraction
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def parse_iso_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-mm-dd. Returns null unless it is a valid date in year 1 or later."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_or_slash_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-mm-dd or dd/mm/yyyy. Returns null if invalid."""
    return parse_iso_date(
        regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    with_zone = (
        when(
            text.rlike(rf"\A{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"
            ),
            text,
        )
        .when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), concat(text, lit("T00:00Z")))
    )
    with_seconds = regexp_replace(with_zone, r"\A(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")
