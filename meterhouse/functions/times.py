"""Wall-clock arithmetic on TIMESTAMP_NTZ values.

`date_trunc` and plain casts use the session time zone and give wrong results at daylight saving
transitions, so these functions use date and time fields or the offset from the epoch instead.
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_date(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: str) -> str:
    return f"trunc({to_date(timestamp)}, 'month')"


def hour_start(timestamp: str) -> str:
    return f"(CAST({to_date(timestamp)} AS timestamp_ntz) + hour({timestamp}) * INTERVAL 1 HOUR)"


def minute_diff(start: str, end: str) -> str:
    """Count minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and the reverse is -1."""
    days = f"datediff({to_date(end)}, {to_date(start)})"
    return f"({days} * 1440L + (hour({end}) - hour({start})) * 60 + minute({end}) - minute({start}))"


def ntz_to_utc_timestamp(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH} AS decimal(19,6)))"


def utc_timestamp_to_ntz(timestamp: str) -> str:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return f"({_EPOCH} + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND)"
