"""Drop folder catalog: line counts, listings, per-folder usage and diffs between file versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.binary import byte_count, lf_count, sha256
from slicewright.functions.paths import ancestors, base_name, parent
from slicewright.functions.text import split_lines, normalize_line_endings
from slicewright.operators.sequences import Sequences
from slicewright.sources.files import (
    Listing,
    Paths,
    list_paths,
    plan_byte_ranges,
    read_ranges,
)
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import (
    VERSION_ORDER,
    get_latest_files,
    distinct_contents,
)
from slicewright.status import IO_OPERATION_FAILED, NOT_FOUND, OK
from slicewright.storage import entry_at, qualify_location


def count_lines(spark: SparkSession, source: DataFrame | Paths) -> DataFrame:
    """Return ``path, status, n_bytes, n_lines`` for each file in an uploads table or under filesystem paths.

    Counts LF bytes without decoding, so an unterminated last line isn't counted. Missing or
    unreadable files get an error status and null counts.
    """
    n_bytes = byte_count("content")
    n_lines = lf_count(F.col("content"))
    if isinstance(source, DataFrame):
        count_cols = n_bytes.alias("n_bytes"), n_lines.alias("n_lines")
        return get_latest_files(source, F.lit(OK).alias("status"), *count_cols)

    listing = Listing.of(spark, source)
    files_df = listing.openable(
        listing.entries.where(F.col("kind").isin("file", "missing"))
    )
    status = (
        F.when(F.bool_or(F.col("kind") == "missing"), NOT_FOUND)
        .when(F.count("error") > 0, IO_OPERATION_FAILED)
        .otherwise(OK)
    )
    return (
        read_ranges(plan_byte_ranges(files_df, listing.task_count()))
        .groupBy(F.col("file").alias("path"))
        .agg(
            status.alias("status"),
            F.when(status == OK, F.sum(n_bytes)).alias("n_bytes"),
            F.when(status == OK, F.sum(n_lines)).alias("n_lines"),
        )
    )


def _with_listing_position(
    children_df: DataFrame, within: DataFrame | None = None
) -> DataFrame:
    """Add ``pos``, the position within each folder: subfolders first, then by case-insensitive name."""
    sortable_df = children_df.withColumns(
        {"is_file": ~F.col("is_dir"), "lower_name": F.lower("name")}
    )
    sequences = Sequences.of(
        sortable_df, ["folder"], ["is_file", "lower_name", "name"], within=within
    )
    return sequences.numbered("pos").select(
        "folder", "name", "is_dir", "n_bytes", "pos"
    )


def _derive_folder_children(uploads_df: DataFrame) -> DataFrame:
    path = F.col("path")
    files_df = get_latest_files(uploads_df, byte_count("content").alias("n_bytes"))
    ancestors_df = files_df.select(
        "*", F.posexplode(ancestors(path)).alias("depth", "folder")
    )
    is_dir = F.col("folder") != parent(path)
    return ancestors_df.select(
        "folder",
        F.split(path, "/")[F.col("depth")].alias("name"),
        is_dir.alias("is_dir"),
        F.when(is_dir, 0).otherwise(F.col("n_bytes")).alias("n_bytes"),
    ).distinct()


def list_folders(uploads_df: DataFrame) -> DataFrame:
    """Return one row per direct child of every folder, numbered in file browser order."""
    ancestors_df = uploads_df.select(
        F.explode(ancestors(F.col("path"))).alias("folder")
    )
    return _with_listing_position(
        _derive_folder_children(uploads_df), within=ancestors_df
    )


def list_folder(uploads_df: DataFrame, folder: str) -> DataFrame:
    """List the direct children of one folder. Raises ``FileNotFoundError`` or ``NotADirectoryError``."""
    folder = folder.strip("/")
    descendants_df = (
        uploads_df.where(F.col("path").startswith(f"{folder}/"))
        if folder
        else uploads_df
    )
    if folder and descendants_df.isEmpty():
        is_missing = uploads_df.where(F.col("path") == folder).isEmpty()
        raise (FileNotFoundError if is_missing else NotADirectoryError)(folder)
    children_df = _derive_folder_children(descendants_df).where(
        F.col("folder") == folder
    )
    return _with_listing_position(children_df, within=descendants_df.select())


def browse(spark: SparkSession, folder: str) -> DataFrame:
    """List a filesystem folder in the same format as ``list_folder``."""
    return _with_listing_position(
        _list_filesystem_children(spark, folder, recursive=False).withColumn(
            "folder", F.lit(folder)
        )
    )


def browse_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list a filesystem folder like ``list_folders``, including empty folders. No files are opened.

    ``folder`` is relative to ``root``. Folders with many children are sorted across multiple tasks.
    """
    path = F.col("name")
    entries_df = _list_filesystem_children(spark, root, recursive=True)
    return _with_listing_position(
        entries_df.withColumns({"folder": parent(path), "name": base_name(path)})
    )


def tree_usage(spark: SparkSession, root: str) -> DataFrame:
    """Run ``aggregate_folder_usage`` on a filesystem folder, adding an ``n_unreadable`` file count.

    Unreadable files are excluded from the byte and line totals. Folders with no files at any depth
    are omitted. Large files are counted across multiple tasks.
    """
    _require_folder(spark, root)
    return aggregate_folder_usage(
        count_lines(spark, root), n_unreadable=F.count_if(F.col("status") != OK)
    ).fillna(0)


def _list_filesystem_children(
    spark: SparkSession, folder: str, recursive: bool
) -> DataFrame:
    _require_folder(spark, folder)
    entries_df = list_paths(spark, folder, recursive=recursive)
    return entries_df.select(
        "name", (F.col("kind") == "folder").alias("is_dir"), "n_bytes"
    ).fillna(0, "n_bytes")


def _require_folder(spark: SparkSession, folder: str) -> None:
    if (kind := entry_at(spark, qualify_location(spark, folder)).kind) != "folder":
        raise (FileNotFoundError if kind == "missing" else NotADirectoryError)(folder)


def aggregate_folder_usage(
    files_df: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Roll up ``path, n_bytes, n_lines`` rows and any ``extra_aggregates`` per folder, including subfolders."""
    path = F.col("path")
    return (
        files_df.select("*", F.posexplode(ancestors(path)).alias("depth", "folder"))
        .groupBy("folder", "depth")
        .agg(
            F.count_if(F.col("folder") == parent(path)).alias("n_direct_files"),
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_lines").alias("n_lines"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )


def diff_file_versions(uploads_df: DataFrame) -> DataFrame:
    """Report whether each re-upload matches the previous version, and how many lines it added and removed.

    Lines are compared as multisets of raw byte strings, and full contents by SHA-256.
    """
    versions_df = uploads_df.select("path", *VERSION_ORDER).distinct()
    pairs_df = (
        Sequences.of(versions_df, ["path"], VERSION_ORDER, within=uploads_df)
        .with_previous("previous")
        .where(F.col("previous").isNotNull())
        .select("upload_id", "path", F.col("previous.upload_id").alias("previous_id"))
    )
    pair_cols = pairs_df.columns
    sides_df = pairs_df.select(
        *pair_cols, F.expr("stack(2, upload_id, 1, previous_id, -1) AS (side_id, sign)")
    )
    contents_df = distinct_contents(uploads_df).withColumnRenamed(
        "upload_id", "side_id"
    )

    # Latin-1 decodes bytes losslessly. The digest is counted as a line, with an LF prefix that no real line has.
    text = normalize_line_endings(F.col("latin"))
    items = F.array_append(
        split_lines(F.col("text")), F.concat(F.lit("\n"), sha256("content"))
    )
    deltas_df = (
        sides_df.join(contents_df.hint("merge"), "side_id")
        .withColumn("latin", F.decode("content", "ISO-8859-1"))
        .withColumn("text", text)
        .select(*pair_cols, "sign", F.explode(items).alias("item"))
        .groupBy(*pair_cols, "item")
        .agg(F.sum("sign").alias("surplus"))
    )
    line_delta = F.when(~F.col("item").startswith("\n"), F.col("surplus"))
    return deltas_df.groupBy(pair_cols).agg(
        F.bool_and(F.col("surplus") == 0).alias("identical"),
        F.sum(F.greatest(line_delta, F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-line_delta, F.lit(0))).alias("n_removed"),
    )


def file_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact byte and line counts for every file in the drop folder."""
    return count_lines(spark, read_table(spark, tables, "uploads")).drop("status")


def folder_listing(spark: SparkSession, tables: str) -> DataFrame:
    """List the contents of every folder in the drop folder, numbered in file browser order."""
    return list_folders(read_table(spark, tables, "uploads"))


def folder_usage_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return recursive file, byte and line totals for every folder in the drop folder."""
    return aggregate_folder_usage(file_line_counts(spark, tables))


def reupload_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Report what each re-upload changed, so that unchanged files can be skipped."""
    return diff_file_versions(read_table(spark, tables, "uploads"))
