"""Retention and filtering of structured log entries.

Entries are ordered by ``(epoch_ms, entry_id)``, and redelivered entries are deduplicated.
Each node has a buffer of its latest entries; requests filter that buffer, never the full history.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.clock import format_utc
from slicewright.functions.json_text import (
    array_literal,
    number_literal,
    object_literal,
    string_literal,
)
from slicewright.functions.log_text import level_rank, meets_min_level
from slicewright.functions.text import concat_ordered, contains_ignoring_case
from slicewright.operators.limits import require_positive
from slicewright.operators.newest import get_latest_in_small_groups, get_latest_rows
from slicewright.sources.tables import read_table

BUFFER_CAPACITY = 5000
ENTRY_ORDER = ["epoch_ms", "entry_id"]
SEARCHED_FIELDS = ("message", "logger", "exception")


class LogRequest(NamedTuple):
    """A request for the last ``lines`` entries matching both filters, or all matches if ``lines <= 0``.

    A null or empty ``level`` or ``pattern`` disables that filter.
    """

    lines: int = 100
    level: str | None = None
    pattern: str | None = None

    def passes(self) -> Column:
        level_filter = meets_min_level(F.col("level"), self.level)
        return (
            level_filter & entry_contains(self.pattern)
            if self.pattern
            else level_filter
        )

    def limit(self, capacity: int) -> int:
        return self.lines if self.lines > 0 else capacity


def entry_contains(pattern: str) -> Column:
    """Check whether an entry's message, logger or stack trace contains ``pattern``, ignoring case."""
    in_message, in_logger, in_exception = (
        contains_ignoring_case(field, pattern) for field in SEARCHED_FIELDS
    )
    return in_message | in_logger | in_exception


def filter_by_min_level(entries: DataFrame, level: str | None) -> DataFrame:
    """Return the entries at or above ``level``, with their level rank and a formatted timestamp."""
    columns = ["entry_id", "node_id", "epoch_ms", "level", "logger", "message"]
    matching_entries = (
        entries.where(meets_min_level(F.col("level"), level)).select(columns).distinct()
    )
    return matching_entries.select(
        "entry_id",
        "node_id",
        format_utc(F.col("epoch_ms")).alias("logged_at"),
        "level",
        level_rank(F.col("level")).alias("level_rank"),
        "logger",
        "message",
    )


def filter_by_pattern(entries: DataFrame, pattern: str) -> DataFrame:
    """Return the entries that contain ``pattern``, with flags for the fields that matched."""
    match_flags = (
        contains_ignoring_case(field, pattern).alias(f"in_{field}")
        for field in SEARCHED_FIELDS
    )
    columns = ["entry_id", "node_id", "epoch_ms", "level", "message"]
    return (
        entries.where(entry_contains(pattern)).select(*columns, *match_flags).distinct()
    )


def retain_latest(
    entries: DataFrame,
    capacity: int = BUFFER_CAPACITY,
    per: Sequence[str] = ("node_id",),
) -> DataFrame:
    """Keep the latest ``capacity`` entries per group, adding ``pos`` (oldest first) and the count ``n_kept``."""
    require_positive(capacity, "the capacity")
    return get_latest_rows(entries, per, ENTRY_ORDER, capacity, distinct=True)


def get_recent_entries(
    entries: DataFrame,
    *,
    capacity: int = BUFFER_CAPACITY,
    lines: int = 100,
    level: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Return each node's results for a ``LogRequest``, with ``pos`` numbering them oldest first."""
    request = LogRequest(lines, level, pattern)
    matching_entries = (
        retain_latest(entries, capacity).drop("pos", "n_kept").where(request.passes())
    )
    latest_entries = get_latest_in_small_groups(
        matching_entries, ["node_id"], ENTRY_ORDER, request.limit(capacity)
    )
    return latest_entries.withColumn("logged_at", format_utc(F.col("epoch_ms"))).drop(
        "n_kept"
    )


def _is_recent_match(predicate: Column, limit: int) -> Column:
    """Check whether a retained entry is among its node's last ``limit`` entries matching ``predicate``."""
    newest_first = Window.partitionBy("node_id").orderBy(*map(F.desc, ENTRY_ORDER))
    return predicate & (F.count_if(predicate).over(newest_first) <= limit)


def render_responses(
    entries: DataFrame,
    request: LogRequest = LogRequest(),
    capacity: int = BUFFER_CAPACITY,
) -> DataFrame:
    """Render each node's results for ``request`` as a JSON response."""
    exception = F.col("exception")
    entry_json = object_literal(
        timestamp=F.concat(F.lit('"'), format_utc(F.col("epoch_ms")), F.lit('"')),
        epochMillis=number_literal(F.col("epoch_ms")),
        **{
            name: string_literal(F.col(name))
            for name in ("level", "logger", "message", "thread")
        },
        exception=F.when(exception.isNotNull(), string_literal(exception)),
    )
    buffers = (
        retain_latest(entries, capacity)
        .withColumn(
            "returned", _is_recent_match(request.passes(), request.limit(capacity))
        )
        .select("node_id", "pos", F.when(F.col("returned"), entry_json).alias("entry"))
        .groupBy("node_id")
        .agg(
            F.count("*").alias("buffer_size"),
            F.count("entry").alias("n_returned"),
            concat_ordered("entry", "pos", ",").alias("entries"),
        )
    )
    response = object_literal(
        bufferCapacity=F.lit(str(capacity)),
        bufferSize=number_literal(F.col("buffer_size")),
        count=number_literal(F.col("n_returned")),
        entries=array_literal(F.col("entries")),
    )
    return buffers.withColumn("response", response).drop("entries")


def summarize_requests(
    entries: DataFrame, requests: Sequence[LogRequest], capacity: int = BUFFER_CAPACITY
) -> DataFrame:
    """Return a summary row per request (numbered from 1) and node, in a single pass over the buffers."""
    buffers = retain_latest(entries.drop("thread"), capacity).select(
        "node_id",
        *ENTRY_ORDER,
        "pos",
        *(request.passes().alias(f"passes_{n}") for n, request in enumerate(requests)),
    )
    returned_pos = {
        f"pos_{n}": F.when(
            _is_recent_match(F.col(f"passes_{n}"), request.limit(capacity)),
            F.col("pos"),
        )
        for n, request in enumerate(requests)
    }
    summaries = [
        F.struct(
            F.lit(n + 1).alias("request_no"),
            "node_id",
            F.count("*").alias("buffer_size"),
            F.count_if(f"passes_{n}").alias("n_matched"),
            F.count(pos_col).alias("n_returned"),
            F.min_by("entry_id", pos_col).alias("first_entry_id"),
            F.max_by("entry_id", pos_col).alias("last_entry_id"),
        )
        for n, pos_col in enumerate(returned_pos)
    ]
    node_summaries = (
        buffers.withColumns(returned_pos)
        .groupBy("node_id")
        .agg(F.array(summaries).alias("all"))
    )
    return node_summaries.select(F.inline("all"))


def log_filter_min_level(spark: SparkSession, tables: str) -> DataFrame:
    """Return all entries at WARN or above."""
    return filter_by_min_level(read_table(spark, tables, "log_entries"), "warn")


def log_filter_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Return all entries that contain "timeout"."""
    return filter_by_pattern(read_table(spark, tables, "log_entries"), "TimeOut")


def log_retain_last(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest 5000 entries across all nodes."""
    columns = ["entry_id", "node_id", "epoch_ms", "level", "message"]
    entries = read_table(spark, tables, "log_entries").select(columns)
    return retain_latest(entries, per=[]).select("pos", *columns)


def recent_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's last 100 retained entries at WARN or above that contain "error"."""
    recent_entries = get_recent_entries(
        read_table(spark, tables, "log_entries"), level="warn", pattern="error"
    )
    fields = ["epoch_ms", "level", "logger", "message", "thread", "exception"]
    return recent_entries.select("node_id", "pos", "entry_id", "logged_at", *fields)


def recent_logs_response(spark: SparkSession, tables: str) -> DataFrame:
    """Render each node's last 100 entries as a JSON response."""
    return render_responses(read_table(spark, tables, "log_entries"))


def log_request_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each node's results for six typical requests."""
    requests = [
        LogRequest(100),
        LogRequest(20, "error", ""),
        LogRequest(0, "Info", "TIMEOUT"),
        LogRequest(-1, "verbose", "shelf ["),
        LogRequest(50, "", "タイムアウト"),
        LogRequest(10, "FATAL", "% full"),
    ]
    return summarize_requests(read_table(spark, tables, "log_entries"), requests)
