"""Deliver partitions to a receiver, in order within each input, and resume after failures.

Inputs are delivered in parallel. Each task persists an attempt's result immediately as a *receipt*, so
neither a task retry nor a later run resends an accepted partition. When a run ends, its receipts are
committed as one batch of the delivery log. An interrupted run is finalized by the next one.

Delivery is at-least-once: the sender can crash after a partition is accepted but before its receipt is
written. That partition is then resent with the same idempotency ``key``, so the receiver can deduplicate it.
"""

import hashlib
import json
import posixpath
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    extend_schema,
    group_batches,
)
from slicewright.operators.lookup import lookup
from slicewright.plans.partitioning.csv_files import partition_csv
from slicewright.plans.partitioning.runs import PartitionRun
from slicewright.scratch import measured, write_table
from slicewright.session import task_count
from slicewright.sinks.batches import (
    appearing_whole,
    count_batches,
    batch_folder,
    read_batches,
)
from slicewright.sources.files import Paths
from slicewright.storage import TaskFiles, get_file_status

_DELIVERY_ATTEMPT_SCHEMA = """part_id bigint, run_no bigint, accepted boolean, n_bytes bigint, n_lines bigint, sha256 string,
    error string"""


class DeliveryAttempt(NamedTuple):
    """One of the ``n_parts`` partitions of the input ``file``. ``key`` is an idempotency key, stable across retries."""

    file: str | int
    part_id: int
    n_parts: int
    key: str
    content: bytes


# Runs on the executors and returns whether the partition was accepted. Exceptions are logged as rejections.
Receiver = Callable[[DeliveryAttempt], bool]


def deliver_csv(
    spark: SparkSession,
    source: DataFrame | Paths,
    work_dir: str,
    receiver: Receiver,
    **limits,
) -> DataFrame:
    """Run ``partition_csv`` into ``work_dir``, then ``deliver``. Changing the input or limits starts a new delivery."""
    return deliver(partition_csv(spark, source, work_dir, **limits), receiver)


def deliver(partitions: PartitionRun, receiver: Receiver) -> DataFrame:
    """Send ``receiver`` every partition it has not yet accepted and return the delivery log.

    A rejection pauses only the affected input, until the next run. A run with nothing to send gets no run number.
    """
    spark = partitions.manifest.sparkSession
    run_no = count_batches(spark, f"{partitions.folder}/offers") + 1
    if get_file_status(spark, _receipts_path(partitions, run_no)) is not None:
        _run_delivery(partitions, run_no, None)
        run_no += 1
    _run_delivery(partitions, run_no, receiver)
    return read_delivery_log(partitions)


def read_delivery_log(partitions: PartitionRun) -> DataFrame:
    """Return every logged attempt with its input, ``part_id``, 1-based ``run_no``, result and content statistics."""
    schema = f"{partitions.inputs.schema.toDDL()}, {_DELIVERY_ATTEMPT_SCHEMA}"
    return read_batches(
        partitions.manifest.sparkSession, f"{partitions.folder}/offers", "rows", schema
    )


def _receipts_path(partitions: PartitionRun, run_no: int) -> str:
    return f"{partitions.folder}/receipts/run={run_no}"


def _run_delivery(
    partitions: PartitionRun, run_no: int, receiver: Receiver | None
) -> None:
    """Deliver pending partitions and log the attempts. Without a ``receiver``, only log the run's existing receipts."""
    manifest, (key_col,) = partitions.manifest, partitions.inputs.columns
    spark = manifest.sparkSession
    schema = extend_schema(manifest.select(key_col), _DELIVERY_ATTEMPT_SCHEMA)
    files = TaskFiles.of(spark)
    receipts_dir = _receipts_path(partitions, run_no)
    delivery_id = posixpath.basename(partitions.folder)

    def deliver_in_order(batches: Batches) -> Iterator[dict]:
        for (file,), file_batches in group_batches(batches, [key_col]):
            for part in (row for batch in file_batches for row in batch.to_pylist()):
                part_path = f"{file}/{part['name']}"
                if files.entry(f"{receipts_dir}/{part_path}").kind == "file":
                    result = json.loads(files.read(f"{receipts_dir}/{part_path}"))
                elif receiver is None:
                    break
                else:
                    content = files.read(part["location"])
                    attempt = DeliveryAttempt(
                        file,
                        part["part_id"],
                        part["n_parts"],
                        f"{delivery_id}/{part_path}",
                        content,
                    )
                    result = _attempt_delivery(receiver, attempt)
                    files.put(
                        f"{receipts_dir}/{part_path}", json.dumps(result).encode()
                    )
                yield {
                    key_col: file,
                    "part_id": part["part_id"],
                    "run_no": run_no,
                    **result,
                }
                if not result["accepted"]:
                    break

    accepted = read_delivery_log(partitions).where("accepted")
    progress = manifest.select(key_col).unionByName(
        accepted.select(key_col, "accepted"), allowMissingColumns=True
    )
    progress = progress.groupBy(key_col).agg(
        F.count_if(F.isnull("accepted")).alias("n_parts"),
        F.count("accepted").alias("n_accepted"),
    )
    pending = lookup(manifest, progress, [key_col]).where(
        F.col("part_id") >= F.col("n_accepted")
    )
    pending, metrics = measured(pending, n_bytes=F.sum("n_bytes"))
    if not metrics["n_bytes"]:
        return
    ordered = pending.repartition(
        task_count(spark, metrics["n_bytes"]), key_col
    ).sortWithinPartitions(key_col, "part_id")
    attempts = ordered.mapInArrow(
        lambda batches: rows_to_batches(deliver_in_order(batches), schema), schema
    )
    with appearing_whole(
        spark, batch_folder(f"{partitions.folder}/offers", run_no - 1)
    ) as folder:
        write_table(attempts, f"{folder}/rows")


def _attempt_delivery(receiver: Receiver, attempt: DeliveryAttempt) -> dict:
    content = attempt.content
    stats = {
        "n_bytes": len(content),
        "n_lines": content.count(b"\n"),
        "sha256": hashlib.sha256(content).hexdigest(),
    }
    try:
        return {**stats, "accepted": bool(receiver(attempt))}
    except Exception as error:
        return {**stats, "accepted": False, "error": f"{type(error).__name__}: {error}"}
