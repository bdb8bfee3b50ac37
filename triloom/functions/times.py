"""Column functions for ISO-formatted UTC timestamps and dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?+\z"
)


def normalize_timestamp(text: Column | str) -> Column:
    """Replace every ``T`` with a space and remove every ``Z``."""
    return F.replace(F.replace(text, F.lit("T"), F.lit(" ")), F.lit("Z"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a UTC time as ``timestamp_ntz``; null unless the normalized text is a valid ``yyyy-MM-dd HH:mm[:ss]``."""
    # The cast accepts either T or a space as the separator, so leaving T in place saves a pass over the string.
    without_zone = F.replace(text, F.lit("Z"))
    return F.when(
        without_zone.rlike(_TIMESTAMP_PATTERN), without_zone.try_cast("timestamp_ntz")
    )


def epoch_seconds(text: Column | str) -> Column:
    """Convert a timestamp string to Unix epoch seconds, or null if it is invalid."""
    return (parse_timestamp(text) - F.expr("timestamp_ntz '1970-01-01 00:00:00'")).cast(
        "long"
    )


def duration_seconds(
    start: Column | str = "start_time", stop: Column | str = "stop_time"
) -> Column:
    """Return ``stop - start`` in seconds, which may be negative, or null if either timestamp is invalid."""
    return (parse_timestamp(stop) - parse_timestamp(start)).cast("long")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for invalid input."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on a date, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = 100 * F.month(as_of) + F.day(as_of) < 100 * F.month(
        birth_date
    ) + F.day(birth_date)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )
