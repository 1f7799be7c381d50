"""Profile CSV files, stored as ``file_id, line_pos, line`` rows, before partitioning them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import BOM, count_char, line_bytes, strip_bom
from slicewright.operators.limits import PartitionBudget
from slicewright.operators.lookup import lookup
from slicewright.operators.packing import split_and_merge_runs
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.csv_lines import (
    select_data_lines,
    extract_headers,
    to_line_sequences,
    select_line_sizes,
)
from slicewright.sources.tables import read_table


def catalog_headers(lines: DataFrame) -> DataFrame:
    """Return one row per distinct header (exact match) with its field count, file count and data volume."""
    file_sizes = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.sum(line_bytes("line")).alias("n_bytes")
    )
    return (
        extract_headers(lines)
        .join(file_sizes, "file_id")
        .groupBy("header")
        .agg(
            (count_char(F.col("header"), ",") + 1).alias("n_fields"),
            F.count("*").alias("n_files"),
            F.sum(F.col("n_lines") - 1).alias("n_data_lines"),
            F.sum(F.col("n_bytes") - line_bytes("header")).alias("data_bytes"),
        )
    )


def audit_shapes(lines: DataFrame, limit_bytes: int) -> DataFrame:
    """Count each file's data lines that fail structural checks or do not fit in a partition of ``limit_bytes``."""
    line, header = F.col("line"), F.col("header")
    header_info = extract_headers(lines).select(
        "file_id",
        "header_pos",
        header.startswith(BOM).alias("has_bom"),
        strip_bom(header).alias("header"),
        count_char(header, ",").alias("header_commas"),
        line_bytes(header).alias("header_size"),
    )
    is_data = F.col("line_pos") > F.col("header_pos")
    quality_checks = {
        "n_empty": line == "",
        "n_ragged": (line != "") & (count_char(line, ",") != F.col("header_commas")),
        "n_odd_quotes": count_char(line, '"') % 2 == 1,
        "n_header_copies": strip_bom(line) == header,
        "n_oversize": F.col("header_size") + line_bytes(line) > limit_bytes,
    }
    return (
        lookup(lines, header_info, ["file_id"])
        .groupBy("file_id", "has_bom")
        .agg(
            F.count_if(is_data).alias("n_data_lines"),
            *(
                F.count_if(is_data & is_violation).alias(name)
                for name, is_violation in quality_checks.items()
            ),
            F.max(F.when(is_data, line_bytes(line))).alias("max_line_bytes"),
        )
    )


def estimate_size_quantiles(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each file's exact line count and maximum line size, along with approximate size percentiles."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    file_stats = (
        select_line_sizes(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.max("size").alias("max_bytes"),
            F.percentile_approx(
                "size", list(quantiles.values()), int(1 / rank_error)
            ).alias("found"),
        )
    )
    return file_stats.withColumns(
        {name: F.col("found")[i] for i, name in enumerate(quantiles)}
    ).drop("found")


def sweep_sizes(lines: DataFrame, candidate_sizes: Sequence[int]) -> DataFrame:
    """Partition every file at each candidate size, repeating the header, and summarize each result."""
    limit = F.explode(F.lit(sorted(set(candidate_sizes))).cast("array<bigint>")).alias(
        "limit_bytes"
    )
    keys = ["file_id", "limit_bytes"]

    # Collect each segment's line sizes once, so a candidate adds one row per segment rather than one per line.
    data_lines = select_data_lines(to_line_sequences(select_line_sizes(lines)))
    runs = data_lines.rows.groupBy(*data_lines.segment_keys, "header_size").agg(
        F.min("line_pos").alias("line_pos"),
        F.sort_array(F.collect_list(F.struct("line_pos", "size")))["size"].alias(
            "sizes"
        ),
    )
    runs = data_lines.then(runs).rows.select("*", limit)
    candidate_runs = Sequences(
        runs,
        keys,
        data_lines.order if data_lines.segmented else [],
        data_lines.n_segments,
    )
    budget = PartitionBudget.of(
        F.col("limit_bytes"), F.lit(0), reserved=F.col("header_size")
    )

    n_bytes = F.col("header_size") + F.col("n_bytes")
    file_limit_pairs = lines.select("file_id").distinct().select("file_id", limit)
    return (
        split_and_merge_runs(candidate_runs, budget)
        .unionByName(file_limit_pairs, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.count(n_bytes).alias("n_partitions"),
            F.zeroifnull(F.sum(n_bytes)).alias("total_bytes"),
            F.zeroifnull(F.max(n_bytes)).alias("max_bytes"),
            F.count_if(n_bytes > F.col("limit_bytes")).alias("n_oversize"),
        )
    )


def header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the data volume for each distinct CSV header."""
    return catalog_headers(read_table(spark, tables_dir, "csv_lines"))


def csv_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every CSV file for empty lines, field count mismatches, unbalanced quotes and lines too large for 1 KB."""
    return audit_shapes(read_table(spark, tables_dir, "csv_lines"), 1024)


def line_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the line size distribution of every CSV file."""
    return estimate_size_quantiles(read_table(spark, tables_dir, "csv_lines"))


def partition_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return partition statistics for every CSV file at limits of 1 KB, 10 KB, 1 MB and 50 MB."""
    candidate_sizes = [1 << 10, 10 << 10, 1 << 20, 50 << 20]
    return sweep_sizes(read_table(spark, tables_dir, "csv_lines"), candidate_sizes)
