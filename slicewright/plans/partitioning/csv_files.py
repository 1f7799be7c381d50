"""Splitting CSV files into bounded ``p_NNNNN.csv`` files that each repeat the header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import line_bytes
from slicewright.operators.limits import Limits
from slicewright.operators.lookup import lookup
from slicewright.operators.packing import split_runs, pack, pack_by_count
from slicewright.operators.pieces import ContentReader, copied_lines, inline_content
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.csv_lines import (
    extract_headers,
    to_line_sequences,
    pack_lines,
)
from slicewright.plans.partitioning.runs import (
    PartitionRun,
    prepend_header_if_first,
    partition_name,
    start_timer,
)
from slicewright.scratch import scratch_folder
from slicewright.sinks.resumable import fingerprint, resumable_output
from slicewright.sources.files import FileSet, Paths
from slicewright.sources.tables import read_table


class LinePieces(NamedTuple):
    """Partition pieces ready to write, keyed by input key, ``part_id`` and ``pos``.

    ``n_bytes`` is the total size of the source files when the pieces are byte ranges.
    """

    pieces: DataFrame
    content: ContentReader
    n_bytes: int = 0


def resolve_line_inputs(
    spark: SparkSession, source: DataFrame | Paths
) -> tuple[DataFrame | FileSet, DataFrame]:
    """Return the resolved source and its input keys: ``file`` for paths, or ``file_id`` for a table of lines."""
    if isinstance(source, DataFrame):
        return (
            source.select("file_id", "line_pos", "line"),
            source.select("file_id").distinct(),
        )
    files = FileSet.at(spark, source)
    return files, files.listing.select(F.col("name").alias("file"))


def build_line_pieces(
    source: DataFrame | FileSet,
    limits: Limits,
    header: bool,
    ordered: Sequences | None = None,
) -> LinePieces:
    """Split text files or a table of lines into partition pieces.

    For a table, pass an existing result of ``build_sized_line_sequences`` as ``ordered`` to reuse it.
    """
    if isinstance(source, DataFrame):
        return LinePieces(
            _build_table_pieces(
                source, ordered or build_sized_line_sequences(source), limits, header
            ),
            inline_content,
        )
    return LinePieces(
        _build_file_pieces(source, limits, header), copied_lines, source.n_bytes
    )


def build_sized_line_sequences(lines: DataFrame) -> Sequences:
    """Return a table's lines in file order, each with its ``size`` in bytes."""
    return to_line_sequences(
        lines.select("file_id", "line_pos", "line", line_bytes("line").alias("size"))
    )


def _build_table_pieces(
    lines: DataFrame, line_sequences: Sequences, limits: Limits, header: bool
) -> DataFrame:
    content = F.concat("line", F.lit("\n"))
    if header:
        packed = lookup(
            pack_lines(line_sequences, limits), extract_headers(lines), ["file_id"]
        )
        content = prepend_header_if_first(F.col("header"), content)
    elif limits.max_bytes > 0:
        packed = pack(line_sequences, F.col("size"), limits.budget())
    else:
        packed = pack_by_count(line_sequences, limits.max_items)
    return packed.select("file_id", "part_id", "pos", content.alias("content"))


def _build_file_pieces(files: FileSet, limits: Limits, header: bool) -> DataFrame:
    """Build pieces as byte ranges of the source files, computing boundaries from line lengths only."""
    is_wide = limits.are_wide(files.listing.sparkSession)
    runs = files.line_runs(
        header=header, partition_bytes=0 if is_wide else limits.max_bytes
    )
    fragments = split_runs(runs, limits.budget(reserved=F.col("header_size")))
    byte_ranges = F.expr(
        """stack(2, pos, start + span_start, span_bytes, if(pos = 0, -1L, NULL), 0L, header_span)
        AS (pos, start, length)"""
    )
    return fragments.select("file", "part_id", "location", byte_ranges).where(
        F.col("pos").isNotNull()
    )


def partition_csv(
    spark: SparkSession,
    source: DataFrame | Paths,
    target: str,
    *,
    size: int = 0,
    unit: str = "MB",
    max_items: int = 0,
    header: bool = True,
) -> PartitionRun:
    """Split each input into files of at most ``size`` units and ``max_items`` data lines.

    ``source`` is file or directory paths, or a table of ``file_id, line_pos, line``. At least one
    limit must be positive. Every output line ends with LF, and an oversized line gets its own
    partition. The files are published atomically as a version of ``target``. An interrupted run is
    resumed by the next run with the same input and limits.
    """
    limits = Limits.of(size, unit, max_items)
    elapsed_ms = start_timer("CSV partition")
    source, input_keys = resolve_line_inputs(spark, source)
    with resumable_output(
        spark, target, "csv", fingerprint(source), limits, header
    ) as output:
        if (manifest := output.whole_manifest()) is None:
            line_pieces = build_line_pieces(source, limits, header)
            manifest = output.write_files(
                line_pieces.pieces,
                [*input_keys.columns, "part_id"],
                "pos",
                lambda file, part_id: f"{file}/{partition_name(part_id, 'csv')}",
                {"n_records": "n_lines"},
                content=line_pieces.content,
                n_bytes=line_pieces.n_bytes,
            )
    return PartitionRun(output.location, input_keys, manifest, elapsed_ms())


def csv_partition_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Write each CSV file in the table as 1 MB partitions, and return output totals per input file."""
    lines = read_table(spark, tables, "csv_lines")
    target = scratch_folder(spark, "csv-partitions")
    return (
        partition_csv(spark, lines, target, size=1, unit="MB")
        .totals()
        .drop("elapsed_ms")
    )
