"""Read, partition and compact the files uploaded to the drop folder."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.binary import byte_count
from slicewright.functions.text import split_lines, strip_bom
from slicewright.operators.limits import Limits
from slicewright.operators.packing import split_runs
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.json_files import build_array_partitions
from slicewright.plans.partitioning.runs import prepend_header_if_first, partition_name
from slicewright.scratch import materialize, scratch_folder
from slicewright.sinks.resumable import fingerprint, resumable_output
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import (
    to_csv_runs,
    parse_json_arrays,
    decode_content,
    current_contents,
    distinct_contents,
    filter_by_extension,
)


def explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per physical line, with ``line_no``, ``line`` and ``n_bytes``."""
    exploded_lines = F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    return (
        decode_content(files_df)
        .select("*", exploded_lines)
        .drop("text")
        .withColumns(
            {"line_no": F.col("line_no").cast("long"), "n_bytes": byte_count("line")}
        )
    )


def partition_csv_content(files_df: DataFrame, limits: Limits) -> DataFrame:
    """Split ``content`` into one row per partition, with ``part_id``, ``n_lines`` and ``text``.

    Every partition starts with the header. No shuffle is needed, so this also works on streaming DataFrames.
    """
    key_cols = files_df.drop("content").columns
    run_sequences = Sequences(to_csv_runs(decode_content(files_df)), key_cols)
    return split_runs(
        run_sequences, limits.budget(reserved=F.col("header_size"))
    ).select(
        *key_cols,
        "part_id",
        (F.col("n_items") + 1).alias("n_lines"),
        prepend_header_if_first(F.col("header"), F.col("text")).alias("text"),
    )


def compute_csv_partition_sizes(files_df: DataFrame, limits: Limits) -> DataFrame:
    """Compute ``n_bytes`` and ``n_filled_lines`` for each ``partition_csv_content`` partition from line sizes only."""
    key_cols = files_df.drop("content").columns
    header_size = F.col("header_size")
    runs_df = to_csv_runs(decode_content(files_df)).select(
        *key_cols, "header_size", "sizes"
    )
    # Spans are summed per partition, so giving each non-empty line a span of 1 counts the non-empty lines.
    runs_df = runs_df.withColumn(
        "spans", F.transform("sizes", lambda size: (size > 1).cast("int"))
    )
    return split_runs(
        Sequences(runs_df, key_cols), limits.budget(reserved=header_size)
    ).select(
        *key_cols,
        "part_id",
        (F.col("n_bytes") + header_size).alias("n_bytes"),
        (F.col("span_bytes") + (header_size > 1).cast("long")).alias("n_filled_lines"),
    )


def compact_csv_files(files_df: DataFrame, target: str, limits: Limits) -> DataFrame:
    """Compact CSV files (``path, content``) with the same header, in path order, into files within ``limits``.

    A leading BOM is stripped. Output goes to a version of ``target``, with one folder per header, named
    by the header's hash. Returns the manifest, where ``n_files`` counts the input files that contributed
    lines. Rerunning with the same files and limits resumes an interrupted run.
    """
    decoded_df = decode_content(files_df).withColumn("text", strip_bom(F.col("text")))
    runs_df = materialize(to_csv_runs(decoded_df))
    runs_by_header = Sequences.of(
        runs_df, ["header"], ["path"], n_bytes=F.octet_length("text")
    )
    fragments_df = split_runs(
        runs_by_header, limits.budget(reserved=F.col("header_size"))
    )
    content = prepend_header_if_first(F.col("header"), F.col("text")).alias("content")

    def build_file_name(header: str, part_id: int) -> str:
        return f"{hashlib.sha256(header.encode()).hexdigest()}/{partition_name(part_id, 'csv')}"

    pieces_df = fragments_df.select("header", "part_id", "pos", content)
    column_renames = {"n_pieces": "n_files", "n_records": "n_lines"}
    with resumable_output(
        files_df.sparkSession,
        target,
        "compact",
        fingerprint(runs_df.drop("sizes")),
        limits,
    ) as output:
        return output.write_files(
            pieces_df, ["header", "part_id"], "pos", build_file_name, column_renames
        )


def _build_partition_report(partitions_df: DataFrame, *metric_cols) -> DataFrame:
    """Number each upload's partitions from 1. They all come from one input row, so the window size is bounded."""
    total_partitions = (
        F.count("*").over(Window.partitionBy("upload_id")).alias("total_partitions")
    )
    return partitions_df.select(
        "upload_id",
        (F.col("part_id") + 1).alias("part_no"),
        *metric_cols,
        total_partitions,
    )


def _read_uploads(spark: SparkSession, tables: str, *extensions: str) -> DataFrame:
    return filter_by_extension(read_table(spark, tables, "uploads"), *extensions)


def scan_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the numbered lines of every uploaded CSV and text file, regardless of line endings."""
    return explode_numbered_lines(
        distinct_contents(_read_uploads(spark, tables, "csv", "txt"))
    )


def csv_partition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the size and non-empty line count of each 1 KB partition of every uploaded CSV file."""
    files_df = distinct_contents(_read_uploads(spark, tables, "csv"))
    return _build_partition_report(
        compute_csv_partition_sizes(files_df, Limits.of(1, "KB")),
        "n_bytes",
        "n_filled_lines",
    )


def json_partition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the size and item count of each 1 KB partition of every uploaded JSON array."""
    arrays = parse_json_arrays(
        distinct_contents(_read_uploads(spark, tables, "json")), with_text=False
    )
    return _build_partition_report(
        build_array_partitions(arrays, Limits.of(1, "KB")), "n_bytes", "n_items"
    )


def compact_small_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the drop folder's CSV files into 50 KB files, grouped by header, and return the manifest."""
    files_df = current_contents(_read_uploads(spark, tables, "csv"))
    manifest_df = compact_csv_files(
        files_df, scratch_folder(spark, "compacted"), Limits.of(50, "KB")
    )
    return manifest_df.select(
        "header", "part_id", "n_files", "n_lines", "n_bytes", "sha256"
    )
