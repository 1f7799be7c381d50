"""Readers for tables stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slicewright.session import scan_with_conf
from slicewright.sources.schemas import TABLE_SCHEMAS

# By default, a file stream ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"

# Rows in these tables hold files or chunks of 10 MiB or more, too large for Spark's default 4,096-row batches.
_LARGE_ROW_TABLES = ("uploads", "transfer_calls")
_READER_BATCH = "spark.sql.parquet.columnarReaderBatchSize"
_LARGE_ROWS_AT_ONCE = 32


def scan_large_rows(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan Parquet with a small reader batch size, unless the session sets one. Other scans aren't affected."""
    if spark.conf.get(_READER_BATCH, None) is not None:
        return read(spark)
    return scan_with_conf(spark, {_READER_BATCH: _LARGE_ROWS_AT_ONCE}, read)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""

    def read(session: SparkSession) -> DataFrame:
        reader = (
            session.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else session.read
        )
        return reader.parquet(f"{folder}/{name}.parquet")

    return scan_large_rows(spark, read) if name in _LARGE_ROW_TABLES else read(spark)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""

    def read(session: SparkSession) -> DataFrame:
        reader = session.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{folder}/{{{name}.parquet}}"
        )

    return scan_large_rows(spark, read) if name in _LARGE_ROW_TABLES else read(spark)
