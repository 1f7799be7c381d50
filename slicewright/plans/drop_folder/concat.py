"""Concatenate files byte for byte, in list order, with nothing added or removed."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.binary import byte_count
from slicewright.functions.paths import (
    ancestors,
    base_name,
    confine_path,
    limit_path_length,
    parent,
    safe_segment,
)
from slicewright.operators.batches import create_local_df
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize, scratch_folder
from slicewright.session import task_count
from slicewright.sinks.files import concat_file_parts, write_segments
from slicewright.sources.files import FileSet
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import filter_by_paths, current_contents
from slicewright.status import INVALID_PARAMETER, IO_OPERATION_FAILED, OK
from slicewright.storage import qualify_location

# Used when a request has no target path. Like any target, it is resolved under the output folder.
DEFAULT_TARGET = "/tmp/result.csv"


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> DataFrame:
    """Concatenate files into ``target``, replacing it only once the write completes. Sources are preserved."""
    if qualify_location(spark, target) in [
        qualify_location(spark, source) for source in sources
    ]:
        raise ValueError("the target can't be one of its own sources")
    # Prepend a zero-length piece so that an empty source list still produces an empty file.
    pieces_df = resolve_source_files(spark, sources).listing.unionByName(
        spark.range(-1, 0).toDF("pos"), True
    )
    folder, name = posixpath.split(qualify_location(spark, target))
    written_df = concat_file_parts(
        pieces_df.withColumn("name", F.lit(name)), folder, ["name"], "pos", str
    )
    return written_df.select("location", "n_bytes", "sha256")


def resolve_source_files(spark: SparkSession, sources: Sequence[str]) -> FileSet:
    """Resolve paths to a ``pos, source, location, n_bytes`` listing. Raises ``OSError`` if any path is not a file."""
    locations = [qualify_location(spark, source) for source in sources]
    files = FileSet.at(spark, locations)
    paths_df = create_local_df(
        spark,
        ({"pos": i, "source": path} for i, path in enumerate(locations)),
        "pos long, source string",
    )
    resolved_df = paths_df.join(
        files.listing.select("source", "location", "n_bytes"), "source", "left"
    )
    if unmatched_row := resolved_df.where(F.col("n_bytes").isNull()).first():
        raise IsADirectoryError(unmatched_row.source)
    return replace(
        files, listing=resolved_df, fingerprint=repr((locations, files.fingerprint))
    )


def run_concat_requests(
    requests_df: DataFrame, uploads_df: DataFrame, output_dir: str
) -> DataFrame:
    """Concatenate each request's ``source_paths`` from the drop folder into its target under ``output_dir``.

    A request that references a missing file is rejected and writes nothing. If valid requests share a
    target, only the latest is written; the others still get a size and checksum. A target that conflicts
    with an existing folder or file in ``output_dir`` fails only its own request. Invalid file names are
    sanitized, and ``location`` reports the resulting path.
    """
    requests_df = materialize(
        _with_file_names(
            _validate_concat_requests(requests_df, uploads_df),
            qualify_location(uploads_df.sparkSession, output_dir),
        )
    )
    valid_df = requests_df.where(F.col("status") == OK)
    entries_df = valid_df.select(
        "request_id",
        "file_name",
        F.posexplode_outer("source_paths").alias("pos", "path"),
    )
    sources = current_contents(filter_by_paths(uploads_df, entries_df)).withColumn(
        "n_bytes", byte_count("content")
    )
    sources = materialize_with_size(sources, materialize)

    # Plan segments from the file sizes so that the contents are joined only once.
    sized_df = lookup(entries_df, sources.select("path", "n_bytes"), ["path"])
    sequences = Sequences.of(
        sized_df, ["request_id", "file_name"], ["pos"], n_bytes=F.zeroifnull("n_bytes")
    )
    partitioned_df = sequences.rows.repartition(
        task_count(uploads_df.sparkSession, sources.n_bytes), *sequences.segment_keys
    )
    pieces_df = lookup(
        partitioned_df, sources.select("path", "content"), ["path"]
    ).drop("path", "n_bytes")
    pieces_df = pieces_df.withColumn("content", F.coalesce("content", F.lit(b"")))
    written_df = write_segments(
        sequences.with_rows(pieces_df),
        output_dir,
        lambda _, name: name,
        skip_blocked=True,
    )

    is_done = F.isnotnull("sha256")
    status = F.when(~is_done & (F.col("status") == OK), IO_OPERATION_FAILED).otherwise(
        F.col("status")
    )
    n_files = F.when(is_done, F.zeroifnull(F.array_size("source_paths")).cast("long"))
    return (
        requests_df.join(written_df, "request_id", "left")
        .withColumns({"status": status, "n_files": n_files})
        .select(
            "request_id",
            "target_path",
            "status",
            "n_files",
            "n_bytes",
            "sha256",
            "location",
        )
    )


def _validate_concat_requests(
    requests_df: DataFrame, uploads_df: DataFrame
) -> DataFrame:
    known_paths_df = uploads_df.select("path", F.lit(True).alias("known")).distinct()
    entries_df = requests_df.select(
        "request_id", F.explode("source_paths").alias("path")
    )
    unmatched_df = lookup(entries_df, known_paths_df, ["path"]).where(F.isnull("known"))
    rejected_df = unmatched_df.select(
        "request_id", F.lit(INVALID_PARAMETER).alias("status")
    ).distinct()
    validated_df = requests_df.join(rejected_df, "request_id", "left")
    return validated_df.fillna({"status": OK, "target_path": DEFAULT_TARGET})


def _with_file_names(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Add ``file_name`` to the latest valid request for each target."""
    valid_df = requests_df.where(F.col("status") == OK)
    latest_df = valid_df.groupBy(
        confine_path(F.col("target_path"), output_dir).alias("name")
    ).agg(
        F.max(F.struct("requested_at", "request_id"))["request_id"].alias("request_id")
    )
    # Add a suffix to any file name that collides with an ancestor folder of another target.
    folders_df = latest_df.select(
        F.explode(ancestors(F.col("name"))).alias("name")
    ).distinct()
    targets_df = latest_df.join(
        folders_df.withColumn("taken", F.lit(True)), "name", "left"
    )
    name = F.col("name")
    suffixed = safe_segment(F.concat(base_name(name), F.lit("%file")))
    suffixed = limit_path_length(
        F.concat_ws("/", F.nullif(parent(name), F.lit("")), suffixed), output_dir
    )
    names_df = targets_df.select(
        "request_id",
        F.when(F.col("taken"), suffixed).otherwise(name).alias("file_name"),
    )
    return requests_df.join(names_df, "request_id", "left")


def concat_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run every concatenation request against the drop folder and return one result row per request."""
    requests_df, uploads_df = (
        read_table(spark, tables, name) for name in ("concat_requests", "uploads")
    )
    return run_concat_requests(
        requests_df, uploads_df, scratch_folder(spark, "joined")
    ).drop("location")
