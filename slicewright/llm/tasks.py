"""Helpers for running Arrow kernels in bounded memory and sizing partition counts by data volume."""

import math
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slicewright.operators.batches import (
    Batches,
    limit_batch_size,
    extend_schema,
    append_columns,
)

# Fixed per-row overhead, so that empty rows still count toward the workload estimate.
_ROW_BYTES = 32
_TRANSFER = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with low off-heap memory usage.

    Spark transfers batches of up to 64 MB and holds several copies in both the JVM and Python, so this
    lowers the session's batch size unless it is already set. Python workers are reused across tasks,
    so unused Arrow memory is released after each task.
    """
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER, None) is None:
        conf.set(_TRANSFER, _TRANSFER_BYTES)

    def run_kernel(batches: Batches) -> Batches:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_kernel, schema)


def map_column(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], dict],
    fields: str,
    max_batch_bytes: int = 2 << 20,
) -> DataFrame:
    """Replace ``column`` with ``fields``, computed by applying ``kernel`` to size-limited batches of it."""
    result_schema = arrow_schema(fields)

    def run_kernel(batches: Batches) -> Batches:
        for batch in limit_batch_size(batches, column, max_batch_bytes):
            result = pa.record_batch(kernel(batch[column]), schema=result_schema)
            yield append_columns(
                batch.drop_columns(column),
                dict(zip(result_schema.names, result.columns)),
            )

    return map_batches(df, run_kernel, extend_schema(df.drop(column), fields))


def cache_per_worker(
    spark: SparkSession, source: Any, factory: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Return a getter that lazily builds ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of bounded size, such as a vocabulary.
    """
    broadcast_cache = spark.sparkContext.broadcast({"source": source})

    def get_instance():
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_instance


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the uncompressed size of ``column`` plus per-row overhead. Triggers a Spark job."""
    return (
        df.agg(F.sum(F.octet_length(column).cast("long") + _ROW_BYTES)).first()[0] or 0
    )


def get_partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the number of partitions needed for ``total_size``, with at least one per core."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )
