"""Split files into pieces named ``s_NNNNN`` with a fixed line count, and concatenate them again."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import concat_ordered, line_bytes
from slicewright.operators.limits import Limits, require_positive
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.csv_files import (
    resolve_line_inputs,
    build_line_pieces,
    build_sized_line_sequences,
)
from slicewright.plans.partitioning.csv_lines import to_line_sequences
from slicewright.scratch import scratch_folder, write_table
from slicewright.sinks.files import concat_file_parts, build_manifest, write_files
from slicewright.sinks.tables import read_published
from slicewright.sinks.versions import new_version
from slicewright.sources.files import Paths, read_ranges
from slicewright.sources.tables import read_table
from slicewright.storage import OwnFolder

_COMPARE_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SplitResult:
    """The pieces written by one split run, totaling ``n_bytes``.

    ``manifest`` has one row per input file (identified by the ``key`` column) and ``piece_no``.
    """

    manifest: DataFrame
    key: str
    work_dir: str
    correlation_id: str
    folder: OwnFolder
    n_bytes: int

    def clear(self) -> None:
        """Clear the manifest for this correlation ID and delete the files written by this run."""
        clear_pieces(self.manifest.sparkSession, self.work_dir, self.correlation_id)
        self.folder.remove()


def _work_folder(work_dir: str, correlation_id: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", correlation_id):
        raise ValueError(f"the correlation id {correlation_id!r} can't name a folder")
    return f"{work_dir}/{correlation_id}"


def split_files(
    spark: SparkSession,
    source: DataFrame | Paths,
    work_dir: str,
    *,
    lines_per_piece: int = 10_000,
    correlation_id: str | None = None,
    ordered: Sequences | None = None,
) -> SplitResult:
    """Split files, or a ``file_id, line_pos, line`` table, by line count. Headers count as regular lines.

    The new pieces replace those previously listed for the correlation ID. A failed run leaves no pieces behind.
    If the table's ``build_sized_line_sequences`` result is available, pass it as ``ordered`` to avoid
    recomputing sizes.
    """
    require_positive(lines_per_piece, "the number of lines per piece")
    correlation_id = correlation_id or uuid.uuid4().hex
    work_folder = _work_folder(work_dir, correlation_id)
    source, inputs_df = resolve_line_inputs(spark, source)
    line_pieces, (key,) = (
        build_line_pieces(
            source, Limits(max_items=lines_per_piece), header=False, ordered=ordered
        ),
        inputs_df.columns,
    )
    column_renames = {"part_id": "piece_no", "n_records": "n_lines"}
    size_observation = Observation()

    def write_manifest(written_df: DataFrame) -> DataFrame:
        observed_df = written_df.observe(
            size_observation, F.zeroifnull(F.sum("n_bytes")).alias("n_bytes")
        )
        return write_table(
            build_manifest(observed_df, column_renames), f"{folder.location}/manifest"
        )

    with new_version(spark, work_folder) as folder:
        manifest_df = write_files(
            line_pieces.pieces,
            f"{folder.location}/files",
            [key, "part_id"],
            "pos",
            lambda file_key, piece_no: f"{file_key}/s_{piece_no:05d}",
            content=line_pieces.content,
            n_bytes=line_pieces.n_bytes,
            store=write_manifest,
        )
    return SplitResult(
        manifest_df,
        key,
        work_dir,
        correlation_id,
        folder,
        size_observation.get["n_bytes"],
    )


def list_pieces(spark: SparkSession, work_dir: str, correlation_id: str) -> DataFrame:
    """Return the manifest of the latest split for a correlation ID."""
    return read_published(spark, _work_folder(work_dir, correlation_id), "manifest")


def clear_pieces(spark: SparkSession, work_dir: str, correlation_id: str) -> None:
    """Publish an empty manifest for a correlation ID. Files from earlier runs are superseded, not deleted."""
    empty_df = list_pieces(spark, work_dir, correlation_id).limit(0)
    with new_version(spark, _work_folder(work_dir, correlation_id)) as folder:
        write_table(empty_df, f"{folder.location}/manifest")


def concat_pieces(
    split_result: SplitResult, target_dir: str, *, remove_pieces: bool = False
) -> DataFrame:
    """Concatenate each input's pieces into a file of the same name in ``target_dir``, overwriting if it exists.

    Only the manifest is shuffled; content is streamed from the pieces to the target. Returns metadata
    for the written targets. With ``remove_pieces``, pieces are deleted only after all targets are complete.
    """
    targets_df = concat_file_parts(
        split_result.manifest,
        target_dir,
        [split_result.key],
        "piece_no",
        str,
        n_bytes=split_result.n_bytes,
    )
    if remove_pieces:
        split_result.clear()
    return targets_df.withColumnRenamed("n_records", "n_lines").drop("first", "last")


def compare_targets_with_lines(
    targets_df: DataFrame, lines: DataFrame, ordered: Sequences | None = None
) -> DataFrame:
    """Add an ``identical`` column: whether a target contains exactly its source lines, each terminated by LF.

    Bytes are compared in chunks, so the check for a large file is spread across many tasks.
    See ``split_files`` for ``ordered``.
    """
    line_sequences = ordered or to_line_sequences(lines)
    expected_df = (
        line_sequences.sums_before(offset=line_bytes("line"))
        .groupBy(
            "file_id", F.expr(f"offset div {_COMPARE_CHUNK_BYTES}").alias("stretch")
        )
        .agg(
            F.min("offset").alias("start"),
            F.sum(line_bytes("line")).alias("length"),
            concat_ordered(F.concat("line", F.lit("\n")), "offset")
            .cast("binary")
            .alias("expected"),
        )
    )
    ranges_df = lookup(
        expected_df, targets_df.select("file_id", "location"), ["file_id"]
    )
    comparison_df = (
        read_ranges(ranges_df)
        .groupBy("file_id")
        .agg(
            F.bool_and(F.col("content").eqNullSafe(F.col("expected"))).alias(
                "same_bytes"
            ),
            F.sum("length").alias("expected_bytes"),
        )
    )
    is_identical = F.col("same_bytes") & (F.col("n_bytes") == F.col("expected_bytes"))
    return targets_df.join(comparison_df, "file_id").select(
        *targets_df.columns, is_identical.alias("identical")
    )


def split_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Split every CSV file into pieces of 500 lines and return the manifest."""
    lines_df = read_table(spark, tables, "csv_lines")
    work_dir = scratch_folder(spark, "pieces")
    manifest_df = split_files(spark, lines_df, work_dir, lines_per_piece=500).manifest
    return manifest_df.select(
        "file_id", "piece_no", "name", "n_lines", "n_bytes", "sha256", "location"
    )


def split_concat_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Split every CSV file into pieces of 1000 lines, concatenate them, and compare the result with the input."""
    lines_df = read_table(spark, tables, "csv_lines")
    folder = scratch_folder(spark, "rejoined")
    line_sequences = build_sized_line_sequences(lines_df).totalled(
        offset=line_bytes("line")
    )
    split_result = split_files(
        spark, lines_df, f"{folder}/work", lines_per_piece=1000, ordered=line_sequences
    )
    targets_df = compare_targets_with_lines(
        concat_pieces(split_result, f"{folder}/targets"), lines_df, line_sequences
    )
    return targets_df.select(
        "file_id", "n_pieces", "n_lines", "n_bytes", "sha256", "identical"
    )
