"""Partition CSV files stored in a table with columns ``file_id, line_pos, line``.

Lines are physical lines: empty and duplicate lines are counted, and quoting is ignored unless a function
states otherwise. A line's size is its UTF-8 byte length plus 1. When headers are enabled, a file's first
line is repeated at the start of every partition and counts toward the byte limit but not the item limit,
so a header-only file produces no partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.binary import byte_count, sha256
from slicewright.functions.text import (
    concat_ordered,
    count_char,
    line_bytes,
    split_at_commas,
)
from slicewright.functions.width import halfwidth
from slicewright.operators.limits import Limits
from slicewright.operators.lookup import (
    SizedTable,
    lookup,
    estimate_row_bytes,
    materialize_with_size,
    materialize_sized_views,
)
from slicewright.operators.packing import pack, pack_by_count, pack_evenly
from slicewright.operators.sequences import (
    FIRST_POS_COL,
    SEGMENT_COL,
    Sequences,
    compute_extents,
)
from slicewright.scratch import measured, scratch_folder
from slicewright.session import get_broadcast_threshold
from slicewright.sinks.tables import publish_table
from slicewright.sources.tables import read_table


def to_line_sequences(lines: DataFrame, extents: DataFrame | None = None) -> Sequences:
    return Sequences.of(lines, ["file_id"], ["line_pos"], extents=extents)


def select_line_sizes(lines: DataFrame) -> DataFrame:
    """Replace each line's text with its ``size`` to avoid shuffling the text."""
    return lines.select("file_id", "line_pos", line_bytes("line").alias("size"))


def extract_headers(
    lines: DataFrame, header_positions: SizedTable | None = None
) -> DataFrame:
    """Return each file's first line as ``header`` and its position as ``header_pos``.

    Spark uses sort-based aggregation for strings, so the input is first filtered to the header
    positions. The filter is skipped if they are too large to broadcast, as it would shuffle the text.
    Precomputed positions can be passed as ``header_positions``, with columns ``file_id`` and ``line_pos``.
    """
    header_positions = header_positions or materialize_with_size(
        lines.groupBy("file_id").agg(F.min("line_pos").alias("line_pos"))
    )
    if header_positions.n_bytes <= get_broadcast_threshold(lines.sparkSession):
        lines = lookup(lines, header_positions, ["file_id", "line_pos"], how="inner")
    return lines.groupBy("file_id").agg(
        F.min_by("line", "line_pos").alias("header"),
        F.min("line_pos").alias("header_pos"),
    )


def select_data_lines(
    files: Sequences, header: bool = True, known: SizedTable | None = None
) -> Sequences:
    """Drop the header line, if any, and add ``header_size`` and the file's ``end_pos``.

    The input must have a ``size`` column. If ``end_pos`` is not needed, supply each file's
    precomputed ``header_pos`` and ``header_size`` as ``known`` to save a pass over the data.
    """
    end_pos_agg = {} if known else {"end_pos": F.max("line_pos")}
    files = files.overall(
        known,
        header_pos=F.min("line_pos"),
        header_size=F.min_by("size", "line_pos"),
        **end_pos_agg,
    )
    if header:
        rows = files.rows.where(F.col("line_pos") > F.col("header_pos"))
    else:
        rows = files.rows.withColumn("header_size", F.lit(0))
    return files.with_rows(rows.drop("header_pos"))


def pack_lines(
    files: Sequences,
    limits: Limits,
    header: bool = True,
    known: SizedTable | None = None,
) -> DataFrame:
    """Return ``select_data_lines`` rows with ``part_id``, ``pos`` and ``byte_offset``. Offsets exclude the header."""
    return pack(
        select_data_lines(files, header, known),
        F.col("size"),
        limits.budget(F.col("header_size")),
    )


def assign_line_partitions(lines: DataFrame, limits: Limits) -> DataFrame:
    """Assign each line a ``part_id``, ``pos`` and ``byte_offset`` without repeating the header."""
    return pack(
        to_line_sequences(select_line_sizes(lines)), F.col("size"), limits.budget()
    ).drop("size")


def plan_partitions(
    lines: DataFrame, limits: Limits, *, header: bool = True
) -> DataFrame:
    """Return one row per partition with its line range, its size and the limit that closed it."""
    return (
        pack_lines(to_line_sequences(select_line_sizes(lines)), limits, header)
        .groupBy("file_id", "part_id")
        .agg(
            F.min("line_pos").alias("first_pos"),
            F.max("line_pos").alias("last_pos"),
            F.count("*").alias("n_items"),
            (F.max("header_size") + F.sum("size")).alias("n_bytes"),
            limits.closed_by(F.count("*"), F.max("line_pos") == F.max("end_pos")).alias(
                "closed_by"
            ),
        )
    )


def plan_single_stream(lines: DataFrame, limits: Limits) -> DataFrame:
    """Plan partitions over all files as a single input, ordered by ``file_id``."""
    stream = Sequences.of(select_line_sizes(lines), [], ["file_id", "line_pos"])
    return (
        pack(stream, F.col("size"), limits.budget())
        .groupBy("part_id")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.min_by("line_pos", "pos").alias("first_pos"),
            F.count("*").alias("n_lines"),
            F.sum("size").alias("n_bytes"),
        )
    )


def merge_quoted_records(lines: DataFrame) -> Sequences:
    """Merge lines into CSV records ``line_pos, size, n_lines``, each ending when its quotes are balanced."""
    quote_count = count_char(F.col("line"), '"').alias("quotes")
    files = to_line_sequences(
        lines.select(
            "file_id", "line_pos", line_bytes("line").alias("size"), quote_count
        )
    )
    files = files.then(files.sums_before(quotes=F.col("quotes")))
    record_start = F.when(F.col("quotes") % 2 == 0, F.col("line_pos"))
    segment_agg = [F.min(SEGMENT_COL).alias(SEGMENT_COL)] if files.segmented else []
    return files.then(
        files.before(open_record=(F.max, record_start))
        .groupBy("file_id", F.coalesce(record_start, "open_record").alias("line_pos"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_lines"), *segment_agg)
    )


def plan_quoted_partitions(lines: DataFrame, limits: Limits) -> DataFrame:
    """Plan partitions without splitting quoted fields, so each one is valid CSV with a header."""
    return (
        pack_lines(merge_quoted_records(lines), limits)
        .groupBy("file_id", "part_id")
        .agg(
            F.min("line_pos").alias("first_pos"),
            F.count("*").alias("n_records"),
            F.sum("n_lines").alias("n_lines"),
            (F.max("header_size") + F.sum("size")).alias("n_bytes"),
        )
    )


def paginate_rows(lines: DataFrame, rows_per_page: int = 10_000) -> DataFrame:
    """Return the page ID, position within the page and fields of every line, including the header."""
    return pack_by_count(to_line_sequences(lines), rows_per_page).select(
        "file_id",
        "line_pos",
        F.col("part_id").alias("page_id"),
        "pos",
        split_at_commas(F.col("line")).alias("fields"),
    )


def _convert_to_half_width(lines: DataFrame) -> tuple[Sequences, DataFrame]:
    """Return the half-width lines (``narrow``, with ``size`` and a ``changed`` flag) and the converted headers."""
    extents = compute_extents(lines, ["file_id"], ["line_pos"])
    positions_bytes = F.zeroifnull(
        F.sum(estimate_row_bytes(extents.select("file_id", FIRST_POS_COL)))
    )
    extents, metrics = measured(
        extents, first_bytes=positions_bytes, latest_start=F.max(FIRST_POS_COL)
    )
    header_positions = SizedTable(
        extents.select("file_id", F.col(FIRST_POS_COL).alias("line_pos")),
        metrics["first_bytes"],
    )
    files = to_line_sequences(lines, extents)
    converted = files.rows.withColumn("narrow", halfwidth(F.col("line"))).select(
        *files.segment_keys,
        "line_pos",
        "narrow",
        line_bytes("narrow").alias("size"),
        (F.col("narrow") != F.col("line")).alias("changed"),
    )
    if not files.segmented:
        return files.then(converted), extract_headers(
            lines, header_positions
        ).withColumn("header", halfwidth(F.col("header")))

    # Materialize only the rows that are read more than once: segmented files and candidate header lines.
    is_header_candidate = F.col("line_pos") <= metrics["latest_start"]
    is_reused = F.col(SEGMENT_COL).isNotNull() | is_header_candidate
    materialized = files.then(converted.where(is_reused)).rows
    converted = materialized.unionByName(
        converted.where(~is_reused).drop(SEGMENT_COL), allowMissingColumns=True
    )
    return files.with_rows(converted), extract_headers(
        materialized.where(is_header_candidate).withColumnRenamed("narrow", "line"),
        header_positions,
    )


def partition_as_half_width(lines: DataFrame, limits: Limits) -> DataFrame:
    """Convert files to half-width characters and partition them. Return one row per partition with its ``text``."""
    files, headers = _convert_to_half_width(lines)
    headers = headers.withColumn("header_size", line_bytes("header"))
    header_texts, header_sizes = materialize_sized_views(
        headers, ["file_id", "header"], ["file_id", "header_pos", "header_size"]
    )
    bodies = (
        pack_lines(files, limits, known=header_sizes)
        .groupBy("file_id", "part_id")
        .agg(
            F.count_if("changed").alias("n_changed"),
            (F.count("*") + 1).alias("n_lines"),
            concat_ordered("narrow", "pos", "\n").alias("body"),
        )
    )
    text = F.concat("header", F.lit("\n"), "body", F.lit("\n")).alias("text")
    return lookup(bodies, header_texts, ["file_id"]).select(
        "file_id", "part_id", "n_changed", "n_lines", text
    )


def partition_lines_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan 10 KB partitions with a repeated header for every CSV file, without writing them."""
    return plan_partitions(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(10, "KB")
    )


def partition_lines_by_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each data line to a batch of 25 lines and a position within that batch."""
    files = to_line_sequences(read_table(spark, tables_dir, "csv_lines").drop("line"))
    return pack_by_count(files, 25, skip=1)


def partition_lines_by_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan partitions for every CSV file, limited to 1 KB or 10 lines, whichever is reached first."""
    return plan_partitions(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(1, "KB", max_items=10)
    )


def partition_lines_headless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each line to a 1 KB partition and a position within it, without repeating the header."""
    return assign_line_partitions(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(1, "KB")
    )


def partition_single_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan 10 KB partitions with exact boundaries, treating the whole table as one input."""
    return plan_single_stream(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(10, "KB")
    )


def partition_quoted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan 10 KB partitions for every CSV file without splitting multi-line records."""
    return plan_quoted_partitions(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(10, "KB")
    )


def partition_even_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each line to a partition of roughly 10 KB, a cheaper alternative to exact boundaries."""
    files = to_line_sequences(
        select_line_sizes(read_table(spark, tables_dir, "csv_lines"))
    )
    return pack_evenly(files, F.col("size"), 10_240).withColumnRenamed(
        "size", "n_bytes"
    )


def page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paginate every CSV file at 10,000 rows per page and split each row on commas."""
    return paginate_rows(read_table(spark, tables_dir, "csv_lines"))


def narrow_then_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every CSV file as 10 KB partitions of half-width text and return their metadata."""
    partitions = partition_as_half_width(
        read_table(spark, tables_dir, "csv_lines"), Limits.of(10, "KB")
    )
    published = publish_table(partitions, scratch_folder(spark, "narrowed"))
    return published.withColumns(
        {"n_bytes": byte_count("text"), "sha256": sha256("text")}
    ).drop("text")
