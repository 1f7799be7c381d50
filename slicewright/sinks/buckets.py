"""Streaming state stored as a hash-bucketed Parquet table. Each batch rewrites only the affected buckets.

A batch writes its buckets to a new folder under ``shares``, then commits an index that maps every bucket
to its current folder. The index has at most one entry per bucket, regardless of the number of keys and batches.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.scratch import PARQUET_OPTIONS
from slicewright.sinks.batches import (
    appearing_whole,
    count_batches,
    batch_folder,
    has_batch,
)
from slicewright.storage import OwnFolder, literal, read_blocks, write_text


class BucketedTable:
    """A hash-bucketed table stored under ``target``. Only one writer at a time is supported.

    Buckets written by this instance are deleted one batch after they are replaced, since a reader may
    still be reading the previous batch. Buckets written by earlier runs are not deleted.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._written: dict[str, tuple[OwnFolder, set[str]]] = {}

    def read(self) -> DataFrame:
        """Read the table as of the latest batch. Raises ``FileNotFoundError`` if no batch has been committed."""
        if not (n_batches := count_batches(self._spark, self._target)):
            raise FileNotFoundError(f"no batch has been stored under {self._target}")
        index = self._index(n_batches - 1)
        return self._rows(self._spark, index, index["shares"])

    def update(
        self,
        df: DataFrame,
        batch_id: int,
        key_cols: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        n_buckets: int,
    ) -> None:
        """Upsert ``df`` by ``key_cols``, rewriting the affected buckets as the ``merge`` of new and existing rows.

        ``merge`` receives the columns of ``df`` and must keep a row for every key. Replaying a committed
        ``batch_id`` is a no-op. The first batch sets ``n_buckets`` permanently.
        """
        if has_batch(self._spark, self._target, batch_id):
            return
        previous_index = (
            self._index(batch_id - 1)
            if batch_id
            else {"n_buckets": n_buckets, "shares": {}}
        )
        bucket_col = F.pmod(F.xxhash64(*key_cols), F.lit(previous_index["n_buckets"]))
        affected_buckets = {
            str(bucket) for (bucket,) in df.select(bucket_col).distinct().collect()
        }
        if existing_buckets := affected_buckets & previous_index["shares"].keys():
            df = df.union(
                self._rows(df.sparkSession, previous_index, existing_buckets).select(
                    df.columns
                )
            )

        merged_df = merge(df)
        folder_name = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        folder = OwnFolder(self._spark, f"{self._target}/shares/{folder_name}")
        self._written[folder_name] = folder, set(affected_buckets)
        writer = (
            merged_df.withColumn("bucket", bucket_col)
            .repartition("bucket")
            .write.options(**PARQUET_OPTIONS)
        )
        writer.partitionBy("bucket").mode("append").parquet(folder.location)
        index = {
            **previous_index,
            "schema": merged_df.schema.toDDL(),
            "shares": previous_index["shares"]
            | dict.fromkeys(affected_buckets, folder_name),
        }
        with appearing_whole(
            self._spark, batch_folder(self._target, batch_id)
        ) as staging_folder:
            write_text(self._spark, f"{staging_folder}/index.json", json.dumps(index))
        self._remove_replaced(previous_index["shares"], index["shares"])

    def _index(self, batch_id: int) -> dict:
        return json.loads(
            b"".join(
                read_blocks(
                    self._spark, f"{batch_folder(self._target, batch_id)}/index.json"
                )
            )
        )

    def _rows(
        self, spark: SparkSession, index: dict, buckets: Iterable[str]
    ) -> DataFrame:
        folders = (
            f"{literal(self._target)}/shares/{index['shares'][bucket]}/bucket={bucket}"
            for bucket in buckets
        )
        return spark.read.schema(index["schema"]).parquet(*folders)

    def _remove_replaced(self, *active_mappings: dict[str, str]) -> None:
        for folder_name, (folder, buckets) in list(self._written.items()):
            for bucket in [
                bucket
                for bucket in buckets
                if all(
                    mapping.get(bucket) != folder_name for mapping in active_mappings
                )
            ]:
                folder.remove(f"bucket={bucket}")
                buckets.remove(bucket)
            if not buckets:
                folder.remove()
                del self._written[folder_name]
