"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from slicewright.storage import OwnFolder, literal

# A single row can be many megabytes. By default, the Parquet writer buffers hundreds of rows between
# size checks and produces row groups that are too large for one reader batch once decompressed.
PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 32,
    "parquet.block.size": 8 << 20,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="slicewright-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique scratch path on shared storage."""
    return f"{_scope.get() or _checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new folder that is deleted on exit.

    Results written to an explicit target are kept. All others must be consumed inside the block.
    """
    folder = OwnFolder(spark, scratch_folder(spark, "scope"))
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing a scratch table. Downstream reads benefit from column pruning."""
    return write_table(rows, scratch_folder(rows.sparkSession, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which is cheaper than ``materialize`` for small, narrow results.

    Inside a scratch scope with Spark's checkpoint cleanup disabled, falls back to ``materialize`` so that
    the data is deleted when the scope exits.
    """
    spark = rows.sparkSession
    if (
        _scope.get()
        and spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", None)
        != "true"
    ):
        return materialize(rows)
    _checkpoint_folder(spark)
    return rows.checkpoint()


def measured(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist ``rows`` with ``store`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, observation.get
