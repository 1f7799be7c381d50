"""Deduplication of redelivered rows in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, no matter how late its duplicates arrive.

    Spark shuffles all rows with the same key to the task that holds that key's state. To keep a heavily
    duplicated row from causing skew, each input task first deduplicates within its Arrow batches.
    """
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return df.where(is_first(F.struct(*keys))).dropDuplicates(list(keys))


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    row_indices = np.arange(len(keys))
    groups = table.append_column("_n", pa.array(row_indices)).group_by(
        table.column_names, use_threads=False
    )
    return pa.array(np.isin(row_indices, groups.aggregate([("_n", "min")])["_n_min"]))
