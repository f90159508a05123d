"""RFC 3339 timestamp handling and UTC date arithmetic, independent of the session time zone.

Spark's cast to timestamp accepts values without a time zone, rejects offsets beyond 18 hours and truncates
nanoseconds, so input timestamps are parsed by position instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_YEAR = int(365.25 * MICROS_PER_DAY)

# Date, 'T', time of day (the hour may have one digit), optional fractional seconds, then 'Z' or an offset.
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.,][0-9]++)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def normalise_time_text(raw: str) -> Column:
    """Zero-pad the hour so that timestamp fields have fixed positions. Returns null for malformed text."""
    return F.expr(
        f"""
        CASE WHEN {raw} RLIKE r'{TIME_PATTERN}'
             THEN IF(substr({raw}, 13, 1) = ':', overlay({raw}, '0', 12, 0), {raw}) END"""
    )


def offset_minutes(normalised: str) -> Column:
    """Return the signed UTC offset of a normalised timestamp string, in minutes."""
    return F.expr(
        f"""
        IF(endswith({normalised}, 'Z'), 0,
           IF(substr({normalised}, -6, 1) = '-', -1, 1)
           * (int(substr({normalised}, -5, 2)) * 60 + int(substr({normalised}, -2))))"""
    )


def to_epoch_seconds(normalised: str, offset: str) -> Column:
    """Convert a normalised timestamp string to epoch seconds, ignoring any fraction; null if the date is invalid."""
    return F.expr(f"""
        unix_date(try_cast(substr({normalised}, 1, 10) AS date)) * 86400L
        + int(substr({normalised}, 12, 2)) * 3600
        + (int(substr({normalised}, 15, 2)) - {offset}) * 60
        + int(substr({normalised}, 18, 2))""")


def to_rounded_timestamp(normalised: str, epoch_seconds: str) -> Column:
    """Build a timestamp from epoch seconds and the string's fractional seconds, rounded to the nearest microsecond."""
    digits = f"substr({normalised}, 21, octet_length({normalised}) - IF(endswith({normalised}, 'Z'), 21, 26))"
    return F.expr(
        f"timestamp_micros({epoch_seconds} * {MICROS_PER_SECOND} + (int(rpad({digits}, 7, '0')) + 5) div 10)"
    )


def _floor_division(micros: str, divisor: int) -> str:
    return f"(({micros} - pmod({micros}, {divisor})) div {divisor})"


def truncate_to_second(timestamp: str) -> Column:
    """Round a timestamp down to the whole second."""
    return F.expr(
        f"timestamp_seconds({_floor_division(f'unix_micros({timestamp})', MICROS_PER_SECOND)})"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return F.expr(
        _floor_division(
            f"(unix_micros({end}) - unix_micros({start}))", MICROS_PER_SECOND
        )
    )


def utc_date(timestamp: str) -> Column:
    return F.expr(
        f"date_from_unix_date({_floor_division(f'unix_micros({timestamp})', MICROS_PER_DAY)})"
    )


def format_rfc3339(timestamp: str) -> Column:
    """Format a timestamp as `YYYY-MM-DDThh:mm:ss.ffffffZ`."""
    micros_of_day = f"pmod(unix_micros({timestamp}), {MICROS_PER_DAY})"
    time_of_day = F.expr(f"""
        concat('T', lpad(string({micros_of_day} div 3600000000), 2, '0'),
               ':', lpad(string({micros_of_day} div 60000000 % 60), 2, '0'),
               ':', lpad(string({micros_of_day} div 1000000 % 60), 2, '0'),
               '.', lpad(string({micros_of_day} % 1000000), 6, '0'), 'Z')""")
    return F.concat(utc_date(timestamp).cast("string"), time_of_day)
