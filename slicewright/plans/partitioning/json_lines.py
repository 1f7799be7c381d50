"""Convert line-delimited JSON into size-limited files, each containing a valid JSON array."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.text import line_bytes
from slicewright.operators.limits import Limits
from slicewright.operators.packing import pack
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.json_files import array_piece_content, write_arrays
from slicewright.plans.partitioning.runs import PartitionRun, start_timer
from slicewright.sinks.resumable import resumable_output
from slicewright.sources.files import Paths
from slicewright.sources.json_lines import JsonLines


class JsonLinesRun(NamedTuple):
    """The written ``partitions`` and each line's partition assignment: ``file, line_no, status, element, part_id``.

    ``status`` is ``ok``, or ``malformed`` for a quarantined line, whose ``element`` and ``part_id`` are null.
    """

    partitions: PartitionRun
    lines: DataFrame


def partition_json_lines(
    spark: SparkSession,
    source: Paths,
    target: str,
    *,
    size: int = 0,
    unit: str = "MB",
    max_items: int = 0,
) -> JsonLinesRun:
    """Partition each file's well-formed lines as one JSON array, producing the same files as ``partition_json``.

    At least one limit must be positive. Malformed lines are listed in ``rejected`` with their file, line number
    and text, and do not fail the run. An interrupted run resumes when rerun with the same input and limits.
    """
    limits = Limits.of(size, unit, max_items)
    stop_timer = start_timer("JSON lines partition")
    scanned = JsonLines.scan(spark, source)
    element_size = line_bytes("element")
    elements = scanned.lines.where(F.isnotnull("element")).drop("line")
    packed = pack(
        Sequences.of(elements, ["file"], ["line_no"], n_bytes=element_size),
        element_size,
        limits.budget(),
    )
    with resumable_output(
        spark, target, "json lines", scanned.fingerprint, limits
    ) as output:
        rejected = output.write_table(
            scanned.lines.where(F.isnull("element")).drop("element"), "quarantine"
        )
        if (manifest := output.whole_manifest()) is None:
            chunks = packed.select(
                "file", "part_id", "pos", array_piece_content(F.col("element"))
            )
            manifest = write_arrays(output, chunks, "file")

    status = F.when(F.isnull("element"), "malformed").otherwise("ok").alias("status")
    lines = packed.unionByName(rejected, allowMissingColumns=True)
    run = PartitionRun(output.location, scanned.files, manifest, stop_timer(), rejected)
    return JsonLinesRun(
        run, lines.select("file", "line_no", status, "element", "part_id")
    )
