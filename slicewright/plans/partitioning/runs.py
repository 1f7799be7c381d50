"""Shared file naming and reporting helpers for jobs that write partition files."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionRun:
    """A completed run. ``folder`` contains the ``manifest`` and one subdirectory per input under ``files``."""

    folder: str
    inputs: DataFrame
    manifest: DataFrame
    elapsed_ms: int
    rejected: DataFrame | None = None

    def totals(self) -> DataFrame:
        """Return partition, byte and line or item counts per input, with the run's elapsed time."""
        keys = self.inputs.columns
        metric_names = [
            name
            for name in ("bytes", "lines", "items")
            if f"n_{name}" in self.manifest.columns
        ]
        return (
            self.manifest.unionByName(self.inputs, allowMissingColumns=True)
            .groupBy(keys)
            .agg(
                F.count("part_id").alias("n_partitions"),
                *(
                    F.zeroifnull(F.sum(f"n_{name}")).alias(f"total_{name}")
                    for name in metric_names
                ),
            )
            .withColumn("elapsed_ms", F.lit(self.elapsed_ms).cast("long"))
        )


def start_timer(job_name: str) -> Callable[[], int]:
    """Start a timer and return a function that logs and returns the elapsed milliseconds."""
    start_time = time.monotonic()

    def stop() -> int:
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        log.info("%s complete: elapsed=%dms", job_name, elapsed_ms)
        return elapsed_ms

    return stop


def partition_name(part_id: int, extension: str) -> str:
    return f"p_{part_id:05d}.{extension}"


def prepend_header_if_first(header: Column, text: Column) -> Column:
    """Prepend the header line to ``text`` if it is the first chunk of its partition."""
    return F.when(F.col("pos") == 0, F.concat(header, F.lit("\n"), text)).otherwise(
        text
    )
