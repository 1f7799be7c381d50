"""Multipart concatenation for targets too large for a single file or write task.

The target is stored as fixed-size *parts* whose names sort in part order. A part boundary may fall anywhere,
including inside a line or a character. Prefix sums determine every byte's offset, so each part is written by
its own task. The *index* has one row per *byte range* where a source file overlaps a part.
"""

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import line_bytes
from slicewright.operators.limits import require_positive
from slicewright.operators.lookup import lookup
from slicewright.operators.pieces import (
    copied_bytes,
    inline_content,
    flat_map_with_files,
)
from slicewright.operators.sequences import SEGMENT_COL, Sequences
from slicewright.plans.drop_folder.concat import resolve_source_files
from slicewright.scratch import checkpoint, measured, scratch_folder
from slicewright.session import task_count
from slicewright.sinks.resumable import fingerprint, resumable_output
from slicewright.sinks.versions import current_version
from slicewright.sources.tables import read_table
from slicewright.storage import READ_BYTES, TaskFiles, literal

PART_BYTES = 128 << 20

# Zero-padded to fit any part number, so lexicographic order matches numeric order.
_PART_NAME = "part_%019d"


class MultipartTarget(NamedTuple):
    """A stored multipart target: the ``folder`` containing its parts, and its ``index``.

    Each index row has ``part_no``, the part's ``name``, the source's ``file_id``, the byte range's offsets in
    the source, part and target, and its ``n_bytes`` and ``sha256`` as read back from the part. When the input
    is a list of files, ``file_id`` is the list position and ``source`` is the file path.
    """

    folder: str
    index: DataFrame


def concat_parts(
    spark: SparkSession,
    source: DataFrame | Sequence[str],
    target: str,
    part_bytes: int = PART_BYTES,
) -> MultipartTarget:
    """Concatenate files byte for byte in list order, or a ``file_id, line_pos, line`` table in ``file_id`` order.

    Table lines are terminated with LF. The last part holds the remainder, and no part is empty. A missing
    source raises an error before anything is written. The parts and index are published together as a
    version of ``target``. An interrupted run resumes on the next call with the same input.
    """
    require_positive(part_bytes, "the size of a part")
    if isinstance(source, DataFrame):
        source = source.select("file_id", "line_pos", "line")
        sizes_df = source.groupBy("file_id").agg(
            F.sum(line_bytes("line")).alias("n_bytes")
        )
    else:
        source = resolve_source_files(spark, source)
        sizes_df = source.listing.withColumnRenamed("pos", "file_id")
    sizes_df, stats = measured(
        sizes_df.where(F.col("n_bytes") > 0), n_bytes=F.zeroifnull(F.sum("n_bytes"))
    )
    file_offsets_df = checkpoint(
        Sequences.of(sizes_df, [], ["file_id"])
        .sums_before(origin=F.col("n_bytes"))
        .drop(SEGMENT_COL)
    )
    ranges_df = _split_at_part_boundaries(
        file_offsets_df, F.col("origin"), F.col("n_bytes"), part_bytes
    )

    with resumable_output(
        spark, target, "parts", fingerprint(source), part_bytes
    ) as output:
        folder = f"{output.location}/files"
        if output.whole_manifest() is None:
            if isinstance(source, DataFrame):
                pieces_df, content_fn = (
                    _build_line_pieces(source, file_offsets_df, part_bytes),
                    inline_content,
                )
            else:
                pieces_df, content_fn = (
                    ranges_df.select("part_no", "at", "location", "start", "length"),
                    copied_bytes,
                )
            options = {"content": content_fn, "n_bytes": stats["n_bytes"]}
            output.write_files(
                pieces_df,
                ["part_no"],
                "at",
                _PART_NAME.__mod__,
                {"n_records": "n_lines"},
                **options,
            )
        if not output.has_table("index"):
            partitioned_df = ranges_df.repartition(
                task_count(spark, stats["n_bytes"]), "part_no"
            )
            output.write_table(_index(partitioned_df, folder, part_bytes), "index")
    return MultipartTarget(folder, output.read_table("index"))


def load_parts(spark: SparkSession, target: str) -> MultipartTarget:
    """Load the latest complete version of a target written by ``concat_parts``."""
    version = current_version(spark, target)
    return MultipartTarget(
        f"{version}/files", spark.read.parquet(f"{literal(version)}/index")
    )


def _split_at_part_boundaries(
    df: DataFrame, start_offset: Column, n_bytes: Column, part_bytes: int
) -> DataFrame:
    """Explode each range of ``n_bytes`` at ``start_offset`` in the target into one row per overlapping ``part_no``.

    ``length`` is the overlap's size, ``start`` its offset in the input range, and ``at`` its offset in the target.
    """
    df = df.withColumns({"_first": start_offset, "_last": start_offset + n_bytes - 1})
    part_no = F.col("part_no")
    part_numbers = F.sequence(
        F.expr(f"_first div {part_bytes}"), F.expr(f"_last div {part_bytes}")
    )
    target_offset = F.greatest("_first", part_no * part_bytes)
    length = F.least(F.col("_last") + 1, (part_no + 1) * part_bytes) - target_offset
    range_cols = {
        "at": target_offset,
        "start": target_offset - F.col("_first"),
        "length": length,
    }
    return (
        df.withColumn("part_no", F.explode(part_numbers))
        .withColumns(range_cols)
        .drop("_first", "_last")
    )


def _build_line_pieces(
    lines_df: DataFrame, file_offsets_df: DataFrame, part_bytes: int
) -> DataFrame:
    line_size = line_bytes("line")
    lines_df = Sequences.of(
        lines_df, ["file_id"], ["line_pos"], n_bytes=line_size
    ).sums_before(before=line_size)
    lines_df = lookup(
        lines_df, file_offsets_df.select("file_id", "origin"), ["file_id"]
    )
    ranges_df = _split_at_part_boundaries(
        lines_df, F.col("origin") + F.col("before"), line_size, part_bytes
    )
    encoded_line = F.concat("line", F.lit("\n")).cast("binary")
    content = F.substring(
        encoded_line, F.col("start").cast("int") + 1, F.col("length").cast("int")
    )
    return ranges_df.select("part_no", "at", content.alias("content"))


def _index(ranges_df: DataFrame, folder: str, part_bytes: int) -> DataFrame:
    def checksum_range(files: TaskFiles, row: dict) -> Iterator[dict]:
        digest = hashlib.sha256()
        n_bytes = 0
        end = row["part_offset"] + row["length"]
        with files.open(f"{folder}/{row['name']}") as part_file:
            for offset in range(row["part_offset"], end, READ_BYTES):
                chunk = part_file.read_at(min(READ_BYTES, end - offset), offset)
                digest.update(chunk)
                n_bytes += len(chunk)
        yield {**row, "n_bytes": n_bytes, "sha256": digest.hexdigest()}

    index_df = ranges_df.select(
        "part_no",
        *(name for name in ("file_id", "source") if name in ranges_df.columns),
        F.format_string(_PART_NAME, "part_no").alias("name"),
        F.col("start").alias("source_offset"),
        (F.col("at") % part_bytes).alias("part_offset"),
        F.col("at").alias("target_offset"),
        "length",
    )
    return flat_map_with_files(
        index_df,
        checksum_range,
        f"{index_df.drop('length').schema.toDDL()}, n_bytes bigint, sha256 string",
    )


def concat_parts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate all CSV files into one target with 1 MiB parts and return its byte range index."""
    return concat_parts(
        spark,
        read_table(spark, tables, "csv_lines"),
        scratch_folder(spark, "parts"),
        1 << 20,
    ).index
