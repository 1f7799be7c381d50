"""Conversions between epoch milliseconds and UTC strings, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.text import replaced

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def format_utc(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    truncated_ts = F.timestamp_add(
        "MILLISECOND", floor_to_multiple(epoch_ms, 1000), epoch
    )
    millis = F.lpad(F.pmod(epoch_ms, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(truncated_ts.cast("string"), F.lit("."), millis)


def parse_utc(text: Column) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss,SSS`` timestamp to epoch milliseconds, or null if it is invalid."""
    return F.unix_millis(
        F.concat(replaced(text, (",", ".")), F.lit("Z")).try_cast("timestamp")
    )
