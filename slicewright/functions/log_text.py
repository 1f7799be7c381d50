"""Log level filters and log line parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log levels from least to most severe. Unknown levels rank as TRACE.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Pattern for the first line of a log entry, and the names of its capture groups.
HEADER_PATTERN = (
    r"\A(\w+) +(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \[(.*?)\]"
    r" \[processor: (.*?); event: (.*?)\] (.*?): (.*)\z"
)
HEADER_FIELDS = ("level", "time", "thread", "processor", "event", "logger", "message")


def level_rank(level: Column) -> Column:
    """Return the index of ``level`` in ``LEVELS`` (case-sensitive)."""
    return F.greatest(F.array_position(F.lit(list(LEVELS)), level) - 1, F.lit(0)).cast(
        "int"
    )


def meets_min_level(level: Column, min_level: str | None) -> Column:
    """Check whether ``level`` is at least as severe as ``min_level``, which is case-insensitive.

    Uses an IN list rather than a rank comparison to allow predicate pushdown.
    """
    min_level = (min_level or "").upper()
    if min_level not in LEVELS[1:]:
        return F.lit(True)
    return level.isin(*LEVELS[LEVELS.index(min_level) :])


def is_error(level: Column) -> Column:
    return meets_min_level(level, "ERROR")


def extract_regex_groups(line: Column, pattern: str, n_groups: int) -> Column:
    """Extract all capture groups in one regex pass. The pattern must span a whole line without LF.

    Returns an array of ``n_groups`` strings if the line matches, and a single-element array otherwise.
    """
    replacement = "\n".join(f"${n + 1}" for n in range(n_groups))
    return F.split(F.regexp_replace(line, f"(?s){pattern}", replacement), "\n")
