"""Spark session helpers and the library's configuration settings."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

SEGMENT_ROWS_KEY = "spark.slicewright.segmentRows"
SEGMENT_BYTES_KEY = "spark.slicewright.segmentBytes"
BROADCAST_BYTES_KEY = "spark.slicewright.broadcastBytes"

_SEGMENTS_PER_TASK = 8
# With smaller segments, task startup overhead would exceed the processing time.
_MIN_SEGMENT_BYTES = 1 << 17

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Choose broadcast joins from runtime sizes only, never from estimates based on compressed files.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("slicewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def create_child_session(
    spark: SparkSession, conf: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` with its current settings and apply ``conf`` to the clone only."""
    child_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        child_session.conf.set(key, value)
    return child_session


def scan_with_conf(
    spark: SparkSession,
    conf: Mapping[str, str | int],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the result of ``read`` bound to ``spark``, with the reader settings ``conf`` applied to that scan only.

    A file scan keeps the settings of the session that created it, regardless of which session runs the query.
    """
    scan_plan = read(create_child_session(spark, conf))._jdf.queryExecution().analyzed()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, scan_plan), spark)


def segment_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task. Larger groups are split."""
    return int(spark.conf.get(SEGMENT_ROWS_KEY, str(1 << 16)))


def get_segment_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of text per key in a single task, which is also the file block size."""
    return int(spark.conf.get(SEGMENT_BYTES_KEY, str(16 << 20)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def task_count(spark: SparkSession, n_bytes: float = 0) -> int:
    """Return the task count for ``n_bytes`` of work that adaptive query execution can't measure, such as file I/O."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        min_task_count(spark, n_bytes),
    )


def min_task_count(spark: SparkSession, n_bytes: float = 0) -> int:
    """Return the minimum task count that uses every core and caps each task's share of ``n_bytes``.

    Intended for work that runs frequently.
    """
    n_tasks_for_size = math.ceil(
        n_bytes
        / (_SEGMENTS_PER_TASK * max(get_segment_bytes(spark), _MIN_SEGMENT_BYTES))
    )
    return max(spark.sparkContext.defaultParallelism, n_tasks_for_size)
