"""Column expressions for ``TIMESTAMP_NTZ`` values that represent UTC.

Nothing here depends on the session time zone. ``date_format`` and ``unix_millis`` are avoided
because they convert through that zone, which shifts times that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_LOG_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} [+-](?:[01]\d|2[0-3])\z"
_BIND_TIME_PATTERN = (
    r"\A\d\d-[A-Z]{3}-\d\d (?:0[1-9]|1[0-2])\.[0-5]\d\.[0-5]\d\.\d{6,9} [AP]M\z"
)
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_TWO_DIGIT_YEAR_PIVOT = 1969


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to milliseconds since the epoch, rounding down."""
    return F.floor((timestamp - F.expr(_EPOCH)).cast("decimal(19,6)") * 1000).cast(
        "bigint"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``2025-03-03 08:05:09``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``2025-03-03 08:05:09.120000``, always with six fractional digits."""
    fraction = F.split_part(timestamp.cast("string"), F.lit("."), F.lit(2))
    return F.concat(
        format_timestamp_seconds(timestamp), F.lit("."), F.rpad(fraction, 6, "0")
    )


def format_rfc3339(timestamp: Column) -> Column:
    """Format a timestamp as ``2025-03-03T08:05:09Z``."""
    return F.concat(
        F.replace(format_timestamp_seconds(timestamp), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def format_epoch_micros(micros: Column) -> Column:
    """Format epoch microseconds as ``2023-11-14 22:13:20.123.456``; return '' for 0 (unset)."""
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    dot = F.lit(".")
    datetime_text = format_timestamp_seconds(from_epoch_micros(micros))
    formatted = F.concat(
        datetime_text, dot, fraction.substr(1, 3), dot, fraction.substr(4, 3)
    )
    return F.when(micros == 0, "").otherwise(formatted)


def parse_log_time(text: Column) -> Column:
    """Parse a server log time like ``2025-03-04 10:59:31.486 +07`` to UTC; null if invalid."""
    local_time = text.substr(1, 23).try_cast("timestamp_ntz")
    utc_offset_hours = text.substr(25, 3).try_cast("int")
    return F.when(
        text.rlike(_LOG_TIME_PATTERN),
        F.timestamp_add("HOUR", -utc_offset_hours, local_time),
    )


def parse_bind_time(text: Column) -> Column:
    """Parse an audit trail bind value like ``04-MAR-25 07.27.45.370900 PM``.

    Truncates to milliseconds. Returns null for any other input.
    """

    def parse_two_digits(start: int) -> Column:
        return text.substr(start, 2).try_cast("int")

    year = _TWO_DIGIT_YEAR_PIVOT + F.pmod(
        parse_two_digits(8) - _TWO_DIGIT_YEAR_PIVOT, F.lit(100)
    )
    month = F.find_in_set(text.substr(4, 3), F.lit(_MONTHS))
    hour = parse_two_digits(11) % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    seconds = text.substr(17, 6).try_cast("decimal(5,3)")
    timestamp = F.try_make_timestamp_ntz(
        year, month, parse_two_digits(1), hour, parse_two_digits(14), seconds
    )
    return F.when(text.rlike(_BIND_TIME_PATTERN), timestamp)
