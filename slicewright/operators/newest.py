"""Select the latest rows per group without sending an entire large group to a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewright.operators.batches import Batches, group_start_mask
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import all_fit_one_segment

_TASKS_PER_SALT = 1024


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    *,
    distinct: bool = False
) -> DataFrame:
    """Return the latest ``n`` rows per key, ranked by ``order_by``. With ``distinct``, deduplicate rows first.

    Adds ``pos``, starting at 0 for the earliest retained row, and ``n_kept``, the key's retained row count.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold and not distinct:
        df = _get_latest_per_salt(df, keys, order_by, n)
    elif not all_fit_one_segment(df, keys):
        df = _filter_by_cutoff(df, keys, order_by, n)
    elif keys:
        df = df.repartition(*keys)
    if distinct:
        df = df.distinct()
    if not keys:
        df = df.orderBy(*map(F.desc, order_by)).limit(max(n, 0))
    return get_latest_in_small_groups(df, keys, order_by, n)


def get_latest_in_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Like ``get_latest_rows``, for groups that are known to be small."""
    n_kept = F.count("*").over(Window.partitionBy(*keys))
    latest_df = _with_recency_rank(df, keys, order_by).where(F.col("_age") <= n)
    return latest_df.withColumns(
        {"pos": n_kept - F.col("_age"), "n_kept": n_kept}
    ).drop("_age")


def _with_recency_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_fn=F.row_number
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return df.withColumn("_age", rank_fn().over(window))


def _get_latest_per_salt(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_fn=F.row_number,
) -> DataFrame:
    """Keep the latest rows per key and salt, spreading hot keys across tasks.

    The salt is derived from the input partition ID, so Spark can drop all but ``n`` rows before the shuffle.
    """
    salted_df = df.withColumn(
        "_lane", F.floor(F.spark_partition_id() / _TASKS_PER_SALT)
    )
    return (
        _with_recency_rank(salted_df, [*keys, "_lane"], order_by, rank_fn)
        .where(F.col("_age") <= n)
        .drop("_lane", "_age")
    )


def get_latest_positions_per_task(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` distinct ``order_by`` values per key within each input task, without a shuffle."""

    def take_top_n_per_key(batches: Batches) -> Batches:
        carryover, prev_rank = [], 1
        for batch in filter(len, batches):
            # Prepend the previous batch's last row so that ranks continue across batch boundaries.
            batch = pa.concat_batches([*carryover, batch])
            is_new_position = group_start_mask(batch, [*keys, *order_by])
            is_key_start = group_start_mask(batch, keys)
            running_count = np.cumsum(is_new_position) + prev_rank - 1
            is_key_start[0], is_new_position[0] = False, not carryover
            ranks = running_count - np.maximum.accumulate(
                (running_count - 1) * is_key_start
            )
            carryover, prev_rank = [batch[-1:]], ranks[-1]
            yield batch.filter(is_new_position & (ranks <= n))

    positions_df = df.select(*keys, *order_by).sortWithinPartitions(
        *keys, *map(F.desc, order_by)
    )
    return positions_df.mapInArrow(take_top_n_per_key, positions_df.schema)


def _filter_by_cutoff(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Find each key's ``n``-th latest position from only the key and sort columns, and drop older rows pre-shuffle."""
    positions_df = _get_latest_per_salt(
        get_latest_positions_per_task(df, keys, order_by, n),
        keys,
        order_by,
        n,
        F.dense_rank,
    )
    position = F.struct(*order_by)
    cutoffs_df = _with_recency_rank(positions_df, keys, order_by, F.dense_rank).where(
        F.col("_age") == n
    )
    cutoffs_df = cutoffs_df.select(*keys, position.alias("_cutoff")).distinct()
    if keys:
        df = lookup(df, cutoffs_df, keys)
    else:
        df = df.withColumn("_cutoff", cutoffs_df.scalar())
    return df.where(F.col("_cutoff").isNull() | (position >= F.col("_cutoff"))).drop(
        "_cutoff"
    )
