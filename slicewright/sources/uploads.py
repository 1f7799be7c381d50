"""Read the drop folder as a table of uploads.

An upload may be delivered more than once. Paths are compared exactly, and the current version of a path
is the upload with the greatest ``(uploaded_at, upload_id)``.
"""

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.paths import base_name
from slicewright.functions.text import (
    line_bytes,
    line_sizes,
    decode_utf8,
    normalize_line_endings,
)
from slicewright.operators.json_arrays import JsonArrays
from slicewright.operators.lookup import SizedTable, lookup, estimate_row_bytes
from slicewright.operators.pieces import flat_map_with_files
from slicewright.operators.sequences import Sequences
from slicewright.scratch import measured
from slicewright.sources.files import FileSet, is_unchanged_since_listing
from slicewright.storage import TaskFiles

VERSION_ORDER = ["uploaded_at", "upload_id"]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files into the uploads schema, so that any uploads job can process them.

    These jobs need each file's content in a single row, so they fail if a file is unreadable or too large.
    """

    def read_file(storage: TaskFiles, row: dict) -> Iterator[dict]:
        content = storage.read(row["location"])
        if not is_unchanged_since_listing(storage, row):
            raise OSError(f"{row['location']} has changed since it was listed")
        yield {**row, "path": row["name"], "content": content}

    file_set = FileSet.at(spark, folder)
    schema = "path string, modified_ms bigint, n_bytes bigint, content binary"
    files = flat_map_with_files(
        file_set.listing.repartition(file_set.n_tasks), read_file, schema
    )
    return files.select(*upload_attributes("modified_ms", "n_bytes"), "content")


def upload_attributes(*version_cols: str) -> list[Column]:
    """Derive all upload columns except ``content`` from ``path, modified_ms, n_bytes``.

    ``upload_id`` is a hash of the path and ``version_cols``. The user is unknown, so ``username`` is null.
    """
    return [
        F.xxhash64("path", *version_cols).alias("upload_id"),
        F.timestamp_millis("modified_ms").alias("uploaded_at"),
        F.col("path"),
        base_name(F.col("path")).alias("filename"),
        F.col("n_bytes").alias("size"),
        F.lit(None).cast("string").alias("username"),
        F.lit("upload").alias("event"),
    ]


def filter_by_extension(uploads: DataFrame, *extensions: str) -> DataFrame:
    """Return the uploads whose path ends in one of ``extensions``, ignoring case."""
    return uploads.where(F.col("path").rlike(rf"(?i)\.({'|'.join(extensions)})\z"))


def distinct_contents(uploads: DataFrame) -> DataFrame:
    """Return ``upload_id`` and ``content``, deduplicated by ``upload_id``."""
    return _latest_contents(uploads, "upload_id", [])


def current_contents(uploads: DataFrame) -> DataFrame:
    """Return the ``content`` of the latest upload for each ``path``."""
    return _latest_contents(uploads, "path", VERSION_ORDER)


def _latest_contents(uploads: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Select the latest row per key using only narrow columns, so content is read once and isn't shuffled.

    Duplicate deliveries are distinguished by source file and row index. If that metadata is unavailable,
    content is read twice and only the duplicates' content is shuffled.
    """
    try:
        metadata = uploads.metadataColumn("_metadata")
        uploads = uploads.withColumn(
            "place", F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        uploads = uploads.withColumn("place", F.lit(0))
    version = F.struct(*order_cols, "place")
    duplicate_keys = (
        uploads.groupBy(key, *order_cols, "place")
        .count()
        .groupBy(key)
        .agg(
            F.max(version).alias("latest"),
            F.max_by("count", version).alias("count"),
            F.sum("count").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    duplicate_keys, metrics = measured(
        duplicate_keys,
        n_bytes=F.sum(estimate_row_bytes(duplicate_keys)),
        n_tied=F.count_if(F.col("count") > 1),
    )
    joined = lookup(
        uploads.select(key, *order_cols, "place", "content"),
        SizedTable(duplicate_keys, metrics["n_bytes"] or 0),
        [key],
    )
    latest = joined.where(F.col("latest").isNull() | (version == F.col("latest")))
    is_tied = F.zeroifnull("count") > 1
    if not metrics["n_tied"]:
        return latest.select(key, "content")
    unique_rows, tied_rows = (
        latest.where(condition).select(key, "content")
        for condition in (~is_tied, is_tied)
    )
    return unique_rows.union(tied_rows.dropDuplicates([key]))


def filter_by_paths(uploads: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the uploads whose ``path`` appears in ``paths``."""
    distinct_paths = paths.select("path").distinct()
    return lookup(uploads, distinct_paths, ["path"], how="inner")


def get_latest_files(uploads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given narrow ``columns`` of the latest upload for each path.

    The columns are projected first and partial aggregation keeps one version per path in each task, which
    avoids shuffling unused content or every version of a frequently updated path.
    """
    versions = uploads.select("path", *VERSION_ORDER, F.struct(*columns).alias("file"))
    latest = versions.groupBy("path").agg(
        F.max_by("file", F.struct(*VERSION_ORDER)).alias("file")
    )
    return latest.select("path", "file.*")


def decode_content(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text``, decoded as UTF-8 and normalized so every line ends with LF."""
    decoded = files.withColumn("text", decode_utf8(F.col("content"))).drop("content")
    return decoded.withColumn("text", normalize_line_endings(F.col("text")))


def to_csv_runs(decoded_files: DataFrame) -> DataFrame:
    """Extract ``header`` and ``header_size``, leaving the data lines in ``text`` with their ``sizes``."""
    return (
        decoded_files.withColumn("header", F.substring_index("text", "\n", 1))
        .withColumn("header_size", line_bytes("header"))
        .withColumn("text", F.substr("text", F.length("header") + 2))
        .withColumn("sizes", line_sizes(F.col("text")))
    )


def parse_json_arrays(files: DataFrame, *, with_text: bool = True) -> JsonArrays:
    """Parse each ``content`` as a JSON array. The remaining columns form the file's key."""
    return JsonArrays.scan(
        Sequences(files, files.drop("content").columns), with_text=with_text
    )
