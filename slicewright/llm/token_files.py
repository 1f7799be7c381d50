"""Read and write a tokenized corpus as ORC files sorted by ascending ``doc_id``.

``FOLDER/tokens`` has one file per shard and one row per document. ORC stores the token ids with
integer run-length encoding, in stripes that tasks read independently. Row indexes and Bloom
filters on ``doc_id`` let predicate pushdown skip whole stripes and row groups.

``FOLDER/shards`` records each shard's offset in the global token stream. It is written last, so a
folder without it is incomplete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.arrays import to_list_array
from slicewright.llm.rows import DOC_KEY, select_keyed_text
from slicewright.llm.tasks import (
    arrow_schema,
    map_batches,
    get_partition_count,
    total_bytes,
)
from slicewright.llm.tokenizing import broadcast_tokenizer, append_end_token
from slicewright.operators.batches import Batches, limit_batch_size
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.session import segment_rows
from slicewright.storage import literal

_TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_bytes: int = 32 << 20,
    stripe_bytes: int = 8 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``folder``.

    Each shard holds about ``shard_bytes`` of text. A null or empty text encodes to just ``end_id``.
    Null document ids sort first, ties are broken by text hash, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    schema = arrow_schema(_TOKEN_SCHEMA)

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in limit_batch_size(batches, "text"):
            ids, offsets = append_end_token(
                get_tokenizer().encode(batch["text"]), end_id
            )
            token_columns = [
                tokens_written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["shard"], *token_columns], schema=schema
            )
            tokens_written += len(ids)

    texts = select_keyed_text(docs)
    n_shards = get_partition_count(spark, total_bytes(texts, "text"), shard_bytes)
    # Salt the range key with the source partition id so that duplicate rows can span shards.
    partitioned = texts.withColumn("task", F.spark_partition_id()).repartitionByRange(
        n_shards, *DOC_KEY, "task"
    )
    ordered = partitioned.sortWithinPartitions(*DOC_KEY).select("doc_id", "text")
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_batches(
        ordered.withColumn("shard", F.spark_partition_id()), encode_shard, _TOKEN_SCHEMA
    )
    encoded.write.options(**options).orc(f"{folder}/tokens")

    shard_stats = (
        _table(spark, folder, "tokens", _TOKEN_SCHEMA)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.count("*").alias("n_docs"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    shards = Sequences.of_numbered(
        shard_stats, [], "shard", n_shards, segment_rows(spark)
    )
    with_offsets = shards.sums_before(shard_start=F.col("n_tokens"))
    with_offsets.select(arrow_schema(_SHARD_SCHEMA).names).write.orc(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is pruned if unused.
    """
    shard_offsets = _table(spark, folder, "shards", _SHARD_SCHEMA).select(
        "shard", "shard_start"
    )
    with_offsets = lookup(
        _table(spark, folder, "tokens", _TOKEN_SCHEMA), shard_offsets, ["shard"]
    )
    start = F.col("shard_start") + F.col("start_in_shard")
    return with_offsets.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{literal(folder)}/{name}")
