"""Validate and process requests to partition files in the drop folder. Limits arrive as raw user input."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import line_sizes
from slicewright.operators.json_arrays import scan_status
from slicewright.operators.limits import UNIT_BYTES, PartitionBudget
from slicewright.operators.lookup import SizedTable, lookup, materialize_with_size
from slicewright.operators.packing import split_runs_by_configs
from slicewright.scratch import checkpoint, scratch_folder
from slicewright.session import task_count
from slicewright.sinks.tables import publish_table
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import (
    parse_json_arrays,
    decode_content,
    filter_by_paths,
    current_contents,
)
from slicewright.status import INVALID_PARAMETER, NOT_FOUND, OK

# Default values for omitted request parameters.
DEFAULTS = {
    "partition_size": "50",
    "size_unit": "MB",
    "max_items": "0",
    "include_header": True,
}

# Requests are deduplicated on these columns, so each result is computed and logged once.
RUN_KEY = ["path", "limit_bytes", "limit_items", "include_header"]

# Maximum number of runs that share one copy of a file's record sizes, to reduce data transfer.
_RUNS_PER_ROW = 32


class RequestResults(NamedTuple):
    """Per-request totals and the persisted run log, which has one row per partition. The join key is ``RUN_KEY``."""

    totals: DataFrame
    run_log: DataFrame


def _parse_integer(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(r"\A-?[0-9]{1,9}\z"), F.col(col_name).try_cast("long")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason``, and resolve ``limit_bytes`` and ``limit_items`` for valid requests."""
    size = _parse_integer("partition_size")
    max_items = _parse_integer("max_items")
    bytes_by_unit = F.map_from_arrays(
        F.lit(list(UNIT_BYTES)), F.lit(list(UNIT_BYTES.values()))
    )
    unit_bytes = F.try_element_at(bytes_by_unit, "size_unit")
    reason = (
        F.when(size.isNull(), "size")
        .when(unit_bytes.isNull(), "unit")
        .when(max_items.isNull(), "items")
        .when((size <= 0) & (max_items <= 0), "no_limit")
    )
    is_valid = F.col("reason").isNull()
    return (
        requests.fillna(DEFAULTS)
        .withColumn("reason", reason)
        .withColumns(
            {
                "status": F.when(is_valid, OK).otherwise(INVALID_PARAMETER),
                "limit_bytes": F.when(
                    is_valid, F.greatest(size, F.lit(0)) * unit_bytes
                ),
                "limit_items": F.when(is_valid, F.greatest(max_items, F.lit(0))),
            }
        )
    )


def run_csv_requests(
    requests: DataFrame, uploads: DataFrame, log_target: str
) -> RequestResults:
    """Compute ``total_bytes`` and ``total_lines`` for each CSV request, including repeated headers."""
    requests = validate_requests(requests)
    files = decode_content(_requested_files(requests, uploads)).select(
        "path", F.lit(OK).alias("outcome"), line_sizes(F.col("text")).alias("sizes")
    )
    files = materialize_with_size(files)
    run_log = _plan_run_partitions(group_runs_by_file(requests, files)).select(
        *RUN_KEY,
        "part_id",
        (F.col("n_bytes") + F.col("header_size")).alias("n_bytes"),
        (F.col("n_items") + F.col("skip")).alias("n_lines"),
    )
    return _build_request_results(
        requests, files, publish_table(run_log, log_target), "lines"
    )


def run_json_requests(
    requests: DataFrame, uploads: DataFrame, log_target: str
) -> RequestResults:
    """Compute ``total_bytes`` (including brackets) and ``total_items`` for each JSON request."""
    requests = validate_requests(requests).withColumn("include_header", F.lit(False))
    arrays = parse_json_arrays(_requested_files(requests, uploads), with_text=False)
    files = materialize_with_size(
        arrays.pieces.rows.select("path", scan_status().alias("outcome"), "sizes")
    )
    run_log = _plan_run_partitions(group_runs_by_file(requests, files)).select(
        *RUN_KEY, "part_id", (F.col("n_bytes") + 1).alias("n_bytes"), "n_items"
    )
    return _build_request_results(
        requests, files, publish_table(run_log, log_target), "items"
    )


def _requested_files(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    valid_requests = requests.where(F.col("status") == OK)
    return filter_by_paths(current_contents(uploads), valid_requests)


def group_runs_by_file(requests: DataFrame, files: SizedTable) -> DataFrame:
    """Group each file's distinct valid request configurations into rows with a bounded ``ways`` array.

    Each row requires several passes over a file, so the rows of a heavily requested file are
    distributed across all tasks to avoid skew.
    """
    distinct_runs = (
        requests.where(F.col("status") == OK)
        .select(RUN_KEY)
        .distinct()
        .sortWithinPartitions("path")
    )
    batched_runs = checkpoint(
        distinct_runs.withColumn(
            "group", F.expr(f"monotonically_increasing_id() div {_RUNS_PER_ROW}")
        )
    )
    repartitioned = batched_runs.repartition(
        task_count(requests.sparkSession, files.n_bytes), "path", "group"
    )
    groups = repartitioned.groupBy("path", "group").agg(
        F.collect_list(F.struct(*RUN_KEY[1:])).alias("ways")
    )
    return lookup(groups, files, ["path"], how="inner")


def _plan_run_partitions(runs: DataFrame) -> DataFrame:
    def add_budget(config: Column) -> Column:
        n_header_lines = config["include_header"].cast("int")
        header_size = F.zeroifnull(F.get("sizes", 0)) * n_header_lines
        budget = PartitionBudget.of(
            config["limit_bytes"], config["limit_items"], header_size
        )
        fields = {name: config[name] for name in RUN_KEY[1:]} | {
            "skip": n_header_lines,
            "header_size": header_size,
        }
        fields |= {"max_items": budget.max_items, "max_bytes": budget.max_bytes}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    valid_runs = runs.where((F.col("outcome") == OK) & F.col("sizes").isNotNull())
    partitions = split_runs_by_configs(
        valid_runs.select(
            "path", "sizes", F.transform("ways", add_budget).alias("ways")
        )
    )
    return partitions.select("*", "way.*")


def _build_request_results(
    requests: DataFrame, files: SizedTable, run_log: DataFrame, count_unit: str
) -> RequestResults:
    aggregations = {
        "n_partitions": F.count("part_id"),
        "total_bytes": F.sum("n_bytes"),
        f"total_{count_unit}": F.sum(f"n_{count_unit}"),
    }
    totals = run_log.groupBy(RUN_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    results = lookup(
        lookup(requests, files.select("path", "outcome"), ["path"]), totals, RUN_KEY
    )
    status = F.coalesce(F.nullif("status", F.lit(OK)), "outcome", F.lit(NOT_FOUND))
    metric_cols = (
        F.when(status == OK, F.zeroifnull(name)).alias(name) for name in aggregations
    )
    return RequestResults(
        results.select("request_id", status.alias("status"), *metric_cols, *RUN_KEY),
        run_log,
    )


def _compute_request_totals(
    spark: SparkSession, tables_dir: str, file_format: str, run_requests
) -> DataFrame:
    requests = read_table(spark, tables_dir, "partition_requests")
    requests = requests.where(F.col("file_format") == file_format)
    uploads = read_table(spark, tables_dir, "uploads")
    return run_requests(
        requests, uploads, scratch_folder(spark, "run-log")
    ).totals.drop(*RUN_KEY)


def partition_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's resolved limits or validation error, without reading the requested files."""
    requests = validate_requests(read_table(spark, tables_dir, "partition_requests"))
    return requests.select(
        "request_id", "status", "reason", "limit_bytes", "limit_items"
    )


def csv_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every CSV request against the drop folder and return its totals or error status."""
    return _compute_request_totals(spark, tables_dir, "csv", run_csv_requests)


def json_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every JSON request against the drop folder and return its totals or error status."""
    return _compute_request_totals(spark, tables_dir, "json", run_json_requests)
