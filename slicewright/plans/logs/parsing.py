"""Parse raw log lines into structured entries and trace events by correlation id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.clock import HOUR_MS, floor_to_multiple, parse_utc
from slicewright.functions.log_text import (
    HEADER_FIELDS,
    HEADER_PATTERN,
    is_error,
    level_rank,
    extract_regex_groups,
)
from slicewright.functions.text import concat_ordered
from slicewright.operators.sequences import Sequences
from slicewright.plans.logs.files import FILE_KEY, log_lines
from slicewright.scratch import scratch_folder
from slicewright.sinks.tables import LoadResult, publish_load
from slicewright.sources.files import Paths
from slicewright.sources.tables import read_table

_TEXT_FIELDS = [name for name in HEADER_FIELDS if name != "time"]
HEAD_SCHEMA = f"epoch_ms bigint, {', '.join(f'{name} string' for name in _TEXT_FIELDS)}"


def with_head_fields(lines: DataFrame) -> DataFrame:
    """Add the fields parsed from each entry's header line. ``epoch_ms`` is null for all other lines."""
    # Use explode so the regex is evaluated once; a plain column would be inlined into every filter.
    groups = F.explode(
        F.array(extract_regex_groups(F.col("line"), HEADER_PATTERN, len(HEADER_FIELDS)))
    )
    fields = {name: F.get("groups", n) for n, name in enumerate(HEADER_FIELDS)}
    fields["epoch_ms"] = parse_utc(fields.pop("time"))
    return lines.withColumn("groups", groups).withColumns(fields).drop("groups")


def with_head_struct(lines: DataFrame) -> DataFrame:
    """Parse header lines into a ``head`` struct and set their ``line`` to null. Other lines get a null ``head``."""
    is_header = F.col("epoch_ms").isNotNull()
    parsed_columns = {
        "head": F.when(is_header, F.struct("epoch_ms", *_TEXT_FIELDS)),
        "line": F.when(~is_header, F.col("line")),
    }
    return (
        with_head_fields(lines)
        .withColumns(parsed_columns)
        .select(*lines.columns, "head")
    )


def merge_multiline_entries(lines: Sequences) -> DataFrame:
    """Return one row per ``head``, at its position, with its continuation lines as ``line`` (null if none).

    Each line before a file's first header remains a separate row.
    """
    (position,) = lines.order
    header_pos = F.when(F.isnotnull("head"), F.col(position))
    continuation_text = F.when(
        F.count("line") > 0, concat_ordered("line", position, "\n")
    )
    return (
        lines.before(earlier_head=(F.max, header_pos))
        .groupBy(
            *lines.keys,
            F.coalesce(header_pos, "earlier_head", position).alias("entry_pos"),
        )
        .agg(F.any_value("head", True).alias("head"), continuation_text.alias("line"))
        .withColumnRenamed("entry_pos", position)
    )


def entry_fields() -> list[Column]:
    """Return the output columns of a merged multiline entry."""
    return [F.col("head.*"), F.nullif("line", F.lit("")).alias("exception")]


def ingest_logs(
    spark: SparkSession, source: DataFrame | Paths, target: str
) -> LoadResult:
    """Publish one row per log entry, with its continuation lines as ``exception``.

    Truncated lines and lines with invalid timestamps continue the previous entry. Lines before a file's
    first entry are quarantined. A rerun overwrites the table, so it creates no duplicates.
    """
    file_lines = Sequences.of(log_lines(spark, source), FILE_KEY, ["line_pos"])
    return publish_load(
        merge_multiline_entries(
            file_lines.with_rows(with_head_struct(file_lines.rows))
        ),
        target,
        lambda df: df.where(F.isnotnull("head")).select(
            *FILE_KEY, "line_pos", *entry_fields()
        ),
        lambda df: df.where(F.isnull("head")).drop("head"),
    )


def _parse_event_lines(lines: DataFrame) -> DataFrame:
    return with_head_fields(lines).where(
        (F.col("event") != "") & F.col("epoch_ms").isNotNull()
    )


def trace_events(lines: DataFrame) -> DataFrame:
    """Return one row per correlation id, across all files and nodes, with its duration and outcome."""
    level = F.col("level")
    failure = F.when(
        is_error(level), F.struct("epoch_ms", *FILE_KEY, "line_pos", "processor")
    )
    return (
        _parse_event_lines(lines)
        .groupBy("event")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("node_id").alias("n_nodes"),
            F.min("epoch_ms").alias("first_ms"),
            (F.max("epoch_ms") - F.min("epoch_ms")).alias("duration_ms"),
            F.max(level_rank(level)).alias("worst_rank"),
            F.min(failure)["processor"].alias("failed_processor"),
        )
    )


def count_events_hourly(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate hourly counts of distinct and failed correlation ids. The default relative error is under 1%."""

    def approx_distinct(event):
        return F.hll_sketch_estimate(F.hll_sketch_agg(event, sketch_bits))

    return (
        _parse_event_lines(lines)
        .groupBy(floor_to_multiple("epoch_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("n_entries"),
            approx_distinct("event").alias("n_events"),
            approx_distinct(F.when(is_error(F.col("level")), F.col("event"))).alias(
                "n_failed_events"
            ),
        )
    )


def log_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all log files into a table of entries, and return it."""
    lines = read_table(spark, tables, "log_lines")
    return ingest_logs(spark, lines, scratch_folder(spark, "log-entries")).accepted


def log_event_traces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the duration and outcome of each correlation id."""
    return trace_events(read_table(spark, tables, "log_lines"))


def distinct_flow_events(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate hourly counts of distinct and failed correlation ids across all nodes."""
    return count_events_hourly(read_table(spark, tables, "log_lines"))
