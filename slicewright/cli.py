"""Command-line interface: ``python -m slicewright COMMAND ...``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slicewright.operators.limits import UNIT_BYTES, Limits
from slicewright.plans.drop_folder.catalog import (
    browse,
    browse_tree,
    count_lines,
    tree_usage,
)
from slicewright.plans.drop_folder.concat import concat_files
from slicewright.plans.drop_folder.parts import concat_parts
from slicewright.plans.drop_folder.transfers import serve_downloads
from slicewright.plans.logs.files import list_log_files, search, tail
from slicewright.plans.logs.parsing import ingest_logs
from slicewright.plans.partitioning.csv_files import partition_csv
from slicewright.plans.partitioning.json_files import partition_json, scan_arrays
from slicewright.plans.partitioning.json_lines import partition_json_lines
from slicewright.plans.partitioning.splitting import split_files
from slicewright.scratch import scratch_scope
from slicewright.session import build_session
from slicewright.sinks.tables import publish_table
from slicewright.standard import discover_standard_queries
from slicewright.streaming import folders
from slicewright.streaming.log_files import LogFollower
from slicewright.streaming.metric_folders import MetricsStore


def _partition_csv(spark: SparkSession, **options) -> DataFrame:
    """Partition CSV files into size-limited files, repeating the header in each."""
    return partition_csv(spark, **options).totals()


def _partition_json(spark: SparkSession, **options) -> DataFrame:
    """Partition JSON arrays into size-limited files, each containing a valid array."""
    result = partition_json(spark, **options)
    return result.totals().unionByName(result.rejected, allowMissingColumns=True)


def _partition_json_lines(spark: SparkSession, **options) -> DataFrame:
    """Convert line-delimited JSON into size-limited files, each containing a valid array."""
    result = partition_json_lines(spark, **options).partitions
    malformed_counts = (
        result.rejected.groupBy("file")
        .count()
        .withColumnRenamed("count", "n_malformed")
    )
    return result.totals().join(malformed_counts, "file", "left").fillna(0)


def _concat_parts(spark: SparkSession, **options) -> DataFrame:
    """Concatenate files byte for byte into ordered parts, with an index of their byte offsets."""
    return concat_parts(spark, **options).index.orderBy("target_offset")


def _split(spark: SparkSession, **options) -> DataFrame:
    """Split files into pieces with a fixed number of lines."""
    return split_files(spark, **options).manifest.orderBy("file", "piece_no")


def _count_items(spark: SparkSession, source: list[str]) -> DataFrame:
    """Count the top-level items and bytes of JSON array files."""
    return scan_arrays(spark, source, with_text=False).outcomes()


def _ingest_logs(spark: SparkSession, **options) -> DataFrame:
    """Parse log files into a table of entries."""
    return ingest_logs(spark, **options).accepted


def _serve_download_requests(
    spark: SparkSession, folder: str, paths: list[str]
) -> DataFrame:
    """Serve download requests for files in a folder as JSON responses."""
    return serve_downloads(spark.createDataFrame(zip(paths), "path string"), folder)


def _watch_file_events(
    spark: SparkSession, folder: str, target: str, **options
) -> DataFrame:
    """Record an event for each new or overwritten file in a folder."""
    folders.watch_folder(spark, folder, target, **options).awaitTermination()
    events = folders.read_file_events(spark, target).select(
        "look_no", "path", "event", "size", "sha256"
    )
    return events.unionByName(
        folders.read_path_errors(spark, target), allowMissingColumns=True
    )


def _partition_incoming_files(
    spark: SparkSession, folder: str, target: str, interval: str | None = None, **limits
) -> DataFrame:
    """Partition each new or overwritten CSV or JSON file in a folder into size-limited files."""
    folders.partition_folder(
        spark, folder, target, Limits.of(**limits), interval
    ).awaitTermination()
    return folders.read_partition_manifest(spark, target)


def _tail_logs(spark: SparkSession, folder: str, target: str, **options) -> DataFrame:
    """Incrementally ingest growing and rotating log files into a table of entries."""
    follower = LogFollower(spark, target)
    follower.follow(folder, **options).awaitTermination()
    return follower.entries()


def _stream_metrics(
    spark: SparkSession, folder: str, target: str, **options
) -> DataFrame:
    """Ingest metrics documents as they arrive in a folder, and show each node's status."""
    store = MetricsStore(spark, target)
    store.follow(folder, **options).awaitTermination()
    return store.status()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slicewright")
    parser.add_argument(
        "--out", help="publish the whole result as a Parquet table in this folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print (default: 100)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job, *paths: str, summary: str | None = None, group=commands
    ):
        summary = (summary or inspect.getdoc(job).splitlines()[0]).replace("%", "%%")
        subparser = group.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(
                path.rstrip("+"), nargs="+" if path.endswith("+") else None
            )
        return subparser

    csv_parser = add_command("partition-csv", _partition_csv, "source+", "target")
    csv_parser.add_argument("--no-header", dest="header", action="store_false")
    json_parser = add_command("partition-json", _partition_json, "source+", "target")
    json_lines_parser = add_command(
        "partition-json-lines", _partition_json_lines, "source+", "target"
    )
    arrivals_parser = add_command(
        "partition-arrivals", _partition_incoming_files, "folder", "target"
    )
    for subparser in csv_parser, json_parser, json_lines_parser, arrivals_parser:
        subparser.add_argument("--size", type=int)
        subparser.add_argument("--unit", choices=UNIT_BYTES, help="default: MB")
        subparser.add_argument("--max-items", type=int)

    subparser = add_command("split", _split, "source+", "work_dir")
    subparser.add_argument("--lines-per-piece", type=int, help="default: 10000")
    subparser.add_argument("--correlation-id")
    add_command(
        "concat",
        concat_files,
        "sources+",
        "target",
        summary="Join files byte for byte.",
    )
    subparser = add_command("concat-parts", _concat_parts, "source+", "target")
    subparser.add_argument("--part-bytes", type=int, help="default: 134217728")
    add_command(
        "count-lines",
        count_lines,
        "source+",
        summary="Count the bytes and lines of files.",
    )
    add_command("count-items", _count_items, "source+")
    add_command("browse", browse, "folder", summary="List a folder, subfolders first.")
    add_command(
        "browse-tree",
        browse_tree,
        "root",
        summary="List a folder and every folder below it.",
    )
    add_command(
        "usage",
        tree_usage,
        "root",
        summary="Add up files, bytes and lines for every folder below a folder.",
    )
    add_command("download", _serve_download_requests, "folder", "paths+")
    streaming_jobs = {
        "watch": _watch_file_events,
        "follow-logs": _tail_logs,
        "follow-metrics": _stream_metrics,
    }
    for subparser in arrivals_parser, *(
        add_command(name, job, "folder", "target")
        for name, job in streaming_jobs.items()
    ):
        subparser.add_argument(
            "--interval", help="such as '1 minute' (default: look once)"
        )

    add_command(
        "list-logs",
        list_log_files,
        "source",
        summary="List a folder's log files by name.",
    )
    add_command("ingest-logs", _ingest_logs, "source+", "target")
    subparser = add_command(
        "tail", tail, "source+", summary="Show the last lines of log files."
    )
    subparser.add_argument("--lines", type=int, help="default: 100")
    subparser = add_command(
        "search", search, "pattern", "source+", summary="Find a text in log files."
    )
    subparser.add_argument("--lines", type=int, help="default: 50")

    queries = commands.add_parser(
        "query", help="Run a standard query on a folder of tables."
    )
    queries = queries.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_standard_queries().items():
        add_command(name, query, "tables", group=queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, output_dir, n_rows = (options.pop(name) for name in ("job", "out", "show"))
    spark = build_session()
    with scratch_scope(spark):
        try:
            result = job(spark, **options)
        except (ValueError, OSError) as error:
            parser.exit(1, f"{parser.prog}: {type(error).__name__}: {error}\n")
        (publish_table(result, output_dir) if output_dir else result).show(
            n_rows, truncate=False
        )
