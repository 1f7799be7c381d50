"""Parquet tables published as full snapshots."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slicewright.scratch import write_table
from slicewright.sinks.versions import current_version, new_version
from slicewright.storage import literal

Transform = Callable[[DataFrame], DataFrame]


class LoadResult(NamedTuple):
    """The stored result of a job that splits its input into accepted and quarantined rows."""

    accepted: DataFrame
    quarantine: DataFrame


def publish_table(df: DataFrame, target: str) -> DataFrame:
    """Publish ``df`` as the current version of ``target`` and return the written table."""
    with new_version(df.sparkSession, target) as folder:
        return write_table(df, f"{folder.location}/rows")


def publish_load(
    df: DataFrame,
    target: str,
    select_accepted: Transform,
    select_quarantined: Transform,
) -> LoadResult:
    """Publish a table and its quarantine table in the same version, computing ``df`` only once."""
    df = df.persist()
    try:
        with new_version(df.sparkSession, target) as folder:
            return LoadResult(
                write_table(select_accepted(df), f"{folder.location}/rows"),
                write_table(select_quarantined(df), f"{folder.location}/quarantine"),
            )
    finally:
        df.unpersist()


def read_published(spark: SparkSession, target: str, table: str = "rows") -> DataFrame:
    """Read a table, such as ``rows`` or ``quarantine``, from the current version of ``target``."""
    return spark.read.parquet(f"{literal(current_version(spark, target))}/{table}")
