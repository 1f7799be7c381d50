"""Throughput metrics for partition runs, parsed from their completion log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.log_text import extract_regex_groups
from slicewright.sources.tables import read_table

# The pattern for the end of a run's completion line, and the names of the metrics it captures.
COMPLETION_PATTERN = (
    r"SFTP (CSV|JSON) partition complete: file=.* partitions=(\d{1,12}) totalBytes=(\d{1,12})"
    r" total(?:Lines|Items)=(\d{1,12}) elapsed=(\d{1,12})ms\z"
)
RUN_METRICS = ("n_partitions", "total_bytes", "total_records", "elapsed_ms")

_MIB = 1 << 20


def parse_completed_runs(lines: DataFrame) -> DataFrame:
    """Parse each completion message into a row of ``node_id``, ``file_format`` and ``RUN_METRICS``."""
    groups = extract_regex_groups(
        F.col("line"), rf"\A.*?{COMPLETION_PATTERN}", len(RUN_METRICS) + 1
    )
    return (
        lines.where(F.col("line").contains(" partition complete: file="))
        .select("node_id", groups.alias("groups"))
        .where(F.size("groups") > 1)
        .select(
            "node_id",
            F.get("groups", 0).alias("file_format"),
            *(
                F.get("groups", n + 1).cast("long").alias(name)
                for n, name in enumerate(RUN_METRICS)
            ),
        )
    )


def aggregate_throughput(runs: DataFrame) -> DataFrame:
    """Aggregate run volume and throughput by node and file format."""
    totals = runs.groupBy("node_id", "file_format").agg(
        F.count("*").alias("n_runs"), *(F.sum(name).alias(name) for name in RUN_METRICS)
    )
    throughput = F.try_divide(F.col("total_bytes") / _MIB, F.col("elapsed_ms") / 1000)
    return totals.withColumn("mib_per_second", throughput)


def fit_run_time(runs: DataFrame) -> DataFrame:
    """Fit a linear regression of run time on file size for each format, excluding zero-duration runs."""
    elapsed_ms = F.col("elapsed_ms")
    size_mib = F.col("total_bytes") / _MIB
    return (
        runs.where(elapsed_ms > 0)
        .groupBy("file_format")
        .agg(
            F.count("*").alias("n_runs"),
            F.regr_slope(elapsed_ms, size_mib).alias("ms_per_mib"),
            F.regr_intercept(elapsed_ms, size_mib).alias("fixed_ms"),
            F.try_divide(
                F.regr_sxy(elapsed_ms, size_mib) ** 2,
                F.regr_sxx(elapsed_ms, size_mib) * F.regr_syy(elapsed_ms, size_mib),
            ).alias("r2"),
            (F.max("total_bytes") > F.min("total_bytes")).alias("sizes_differ"),
        )
        .where("sizes_differ")
        .drop("sizes_differ")
    )


def partition_run_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Return the volume and throughput of logged partition runs by node and file format."""
    return aggregate_throughput(
        parse_completed_runs(read_table(spark, tables, "log_lines"))
    )


def partition_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Model run time as a function of file size, and predict the run time for a 4 GiB file."""
    model = fit_run_time(parse_completed_runs(read_table(spark, tables, "log_lines")))
    return model.withColumn(
        "predicted_ms_4gib", F.col("fixed_ms") + F.col("ms_per_mib") * 4096
    )
