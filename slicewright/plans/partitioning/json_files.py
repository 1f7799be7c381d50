"""Scan and partition JSON array files, and count their elements.

A partition consists of compact, comma-separated elements enclosed in ``[`` and ``]``. The closing
bracket does not count toward the byte limit, and an oversized element gets its own partition.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.json_text import array_literal, join_json_lines, json_type
from slicewright.operators.batches import Batches
from slicewright.operators.json_arrays import JsonArrays
from slicewright.operators.json_boundaries import count_items
from slicewright.operators.limits import Limits
from slicewright.operators.packing import split_runs, split_and_merge_runs
from slicewright.operators.pieces import copied_bytes, inline_content
from slicewright.plans.partitioning.runs import (
    PartitionRun,
    partition_name,
    start_timer,
)
from slicewright.scratch import scratch_folder, write_table
from slicewright.sinks.resumable import ResumableOutput, fingerprint, resumable_output
from slicewright.sinks.tables import LoadResult
from slicewright.sinks.versions import new_version
from slicewright.sources.files import FileSet, Paths
from slicewright.sources.tables import read_table
from slicewright.storage import TaskFiles


def scan_arrays(
    spark: SparkSession, source: DataFrame | FileSet | Paths, *, with_text: bool = True
) -> JsonArrays:
    """Scan JSON files, keyed by ``file``, or a table with columns ``file_id, block_pos, block``."""
    if isinstance(source, DataFrame):
        return JsonArrays.from_blocks(
            source, ["file_id"], "block_pos", with_text=with_text
        )
    files = source if isinstance(source, FileSet) else FileSet.at(spark, source)
    return JsonArrays.scan(files.blocks(), copied_bytes, with_text=with_text)


def build_array_partitions(arrays: JsonArrays, limits: Limits) -> DataFrame:
    """Return one row per partition of the valid files, including ``payload`` if the scan retained the text."""
    runs = arrays.runs()
    partitions = split_and_merge_runs(runs, limits.budget())
    first_item = F.col("first_item") + F.col("first")
    is_last = first_item + F.col("n_items") == F.col("file_items")
    payload = array_literal(join_json_lines(F.col("text"))).alias("payload")
    return partitions.select(
        *runs.keys,
        "part_id",
        first_item.alias("first_item"),
        "n_items",
        (F.col("n_bytes") + 1).alias("n_bytes"),
        limits.closed_by(F.col("n_items"), is_last).alias("closed_by"),
        *([payload] if "text" in partitions.columns else []),
    )


def load_elements(
    spark: SparkSession, source: DataFrame | Paths, target: str
) -> LoadResult:
    """Publish the array elements of valid files as rows and quarantine invalid files."""
    arrays = scan_arrays(spark, source).stored()
    elements = arrays.elements().withColumn("kind", json_type(F.col("element")))
    with new_version(spark, target) as folder:
        return LoadResult(
            write_table(elements, f"{folder.location}/rows"),
            write_table(arrays.rejected(), f"{folder.location}/quarantine"),
        )


def build_array_pieces(arrays: JsonArrays, limits: Limits) -> DataFrame:
    """Return the partitions of the valid files as ``part_id, pos, content`` chunks for ``closed_array``."""
    runs = arrays.runs()
    content = array_piece_content(join_json_lines(F.col("text")))
    return split_runs(runs, limits.budget()).select(
        *runs.keys, "part_id", "pos", content
    )


def array_piece_content(elements: Column) -> Column:
    """Build ``content`` by prefixing ``elements`` with an opening bracket if ``pos`` is 0, or a comma otherwise."""
    return F.concat(F.when(F.col("pos") == 0, "[").otherwise(","), elements).alias(
        "content"
    )


def closed_array(pieces: Batches, files: TaskFiles) -> Iterator[bytes]:
    yield from inline_content(pieces, files)
    yield b"]"


def partition_json(
    spark: SparkSession,
    source: DataFrame | Paths,
    target: str,
    *,
    size: int = 0,
    unit: str = "MB",
    max_items: int = 0,
) -> PartitionRun:
    """Split each array into ``p_NNNNN.json`` files limited by ``size`` (in ``unit``) and ``max_items``.

    At least one limit must be positive. Malformed and non-array files are listed in ``rejected``
    and do not fail the run. The output is published as a version of ``target``. An interrupted
    run resumes when rerun with the same input and limits.
    """
    limits = Limits.of(size, unit, max_items)
    stop_timer = start_timer("JSON partition")
    if isinstance(source, DataFrame):
        source, file_keys = (
            source.select("file_id", "block_pos", "block"),
            source.select("file_id").distinct(),
        )
    else:
        source = FileSet.at(spark, source)
        file_keys = source.listing.select(F.col("name").alias("file"))
    with resumable_output(spark, target, "json", fingerprint(source), limits) as output:
        if (manifest := output.whole_manifest()) is None:
            arrays = scan_arrays(spark, source).stored()
            rejected = output.write_table(arrays.rejected(), "quarantine")
            manifest = write_arrays(
                output, build_array_pieces(arrays, limits), *file_keys.columns
            )
        else:
            rejected = output.read_table("quarantine")
    return PartitionRun(
        output.location,
        file_keys.join(rejected, file_keys.columns, "anti"),
        manifest,
        stop_timer(),
        rejected,
    )


def write_arrays(output: ResumableOutput, pieces: DataFrame, key_col: str) -> DataFrame:
    """Write the chunks as JSON array files, one directory per input, and return the manifest."""
    return output.write_files(
        pieces,
        [key_col, "part_id"],
        "pos",
        lambda file, part_id: f"{file}/{partition_name(part_id, 'json')}",
        {"n_records": "n_items"},
        content=closed_array,
        count=count_items,
    )


def _scan_table_arrays(
    spark: SparkSession, tables_dir: str, with_text: bool = False
) -> JsonArrays:
    return scan_arrays(
        spark, read_table(spark, tables_dir, "json_blocks"), with_text=with_text
    )


def count_json_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each JSON file's top-level item count and byte size, or an error status if it is not a valid array."""
    return _scan_table_arrays(spark, tables_dir).outcomes().drop("reason")


def scan_json_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every JSON array as ordered rows, one compact element per row."""
    blocks = read_table(spark, tables_dir, "json_blocks")
    target = scratch_folder(spark, "elements")
    return load_elements(spark, blocks, target).accepted.select(
        "file_id", "item_no", "kind", "element"
    )


def partition_json_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan 10 KB partitions for every JSON array, without writing them."""
    return build_array_partitions(
        _scan_table_arrays(spark, tables_dir), Limits.of(10, "KB")
    )


def partition_json_by_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every JSON array into valid array payloads of up to 10 items."""
    batches = build_array_partitions(
        _scan_table_arrays(spark, tables_dir, with_text=True), Limits(max_items=10)
    )
    return batches.select("file_id", "part_id", "n_items", "payload")


def partition_json_by_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan partitions for every JSON array, limited to 1 KB or 10 items, whichever is reached first."""
    return build_array_partitions(
        _scan_table_arrays(spark, tables_dir), Limits.of(1, "KB", max_items=10)
    )


def json_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every JSON array into 10 KB files, each a valid array, and return their metadata."""
    blocks = read_table(spark, tables_dir, "json_blocks")
    target = scratch_folder(spark, "json-partitions")
    run = partition_json(spark, blocks, target, size=10, unit="KB")
    return run.manifest.select(
        "file_id", "part_id", "name", "n_items", "n_bytes", "sha256"
    )
