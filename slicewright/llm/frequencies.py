"""Compute exact corpus-wide counts of hashed features and join them back to their texts.

One row per feature would shuffle many times the corpus size. Instead, texts are partitioned into blocks
of bounded size, and hashes into buckets. Each block sends each bucket one packed request row with its
distinct hashes, and receives one response row of totals in the same order. Even a feature present in
every text therefore reaches its bucket only once per block.

Block and bucket counts both grow with the corpus, so the request count would grow quadratically. Above a
fan-out limit, requests are tree-aggregated through *relays*: a group of blocks sends a range of buckets to one
relay, which sums the counts and forwards requests like a block. The fan-out thus caps the rows per block or relay.
"""

import math
from collections.abc import Callable
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import to_binary_array, run_start_mask, flatten_bytes
from slicewright.llm.tasks import arrow_schema, get_partition_count, total_bytes

_BLOCK_BYTES = 2 << 20
_BLOCKS_PER_TASK = 8
_BUCKET_HASHES = 1 << 20
_BUCKETS_PER_TASK = 4
_FAN_OUT = 1024
# The requester (asker) is a block, or a group's relay for one bucket range (part). The target is the requested range.
_RESPONSE_SCHEMA = "asker long, part long, target long, counts binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"


class Features(NamedTuple):
    """A block's sorted distinct ``hashes``, with the hash index and position of each occurrence."""

    hashes: np.ndarray
    occurrences: np.ndarray
    places: Any

    @classmethod
    def of(cls, hashes: np.ndarray, positions: Any) -> Self:
        return cls(*np.unique(hashes, return_inverse=True), positions)


def map_with_counts(
    rows: DataFrame,
    extract_features: Callable[[pa.ChunkedArray], Features],
    process_block: Callable[[pa.Table, Features, np.ndarray], dict],
    fields: str,
    features_per_byte: float,
) -> DataFrame:
    """Apply ``process_block(block, features, counts)`` to each block of ``rows``, with output schema ``fields``.

    ``features`` is ``extract_features(block["text"])``, and ``counts`` holds the frequency of each hash across
    all of ``rows``. Buckets compare hashes on 32 bits, so about one count in 4,000 includes a colliding
    feature. Counts are never underestimated, and a feature has the same count in every block.
    """
    spark = rows.sparkSession
    schema = arrow_schema(fields)
    n_bytes = total_bytes(rows, "text")
    n_blocks = get_partition_count(spark, n_bytes, _BLOCK_BYTES)
    n_buckets = get_partition_count(spark, n_bytes * features_per_byte, _BUCKET_HASHES)
    n_tasks = get_partition_count(spark, n_blocks, _BLOCKS_PER_TASK)
    routing = _ShuffleRouting.to(n_buckets)

    def build_requests(block: pa.Table) -> pa.Table:
        hashes, occurrences, _ = extract_features(block["text"])
        return routing.requests(
            block["block"][0].as_py(), 0, hashes, np.bincount(occurrences)
        )

    def apply_counts(block: pa.Table, totals: pa.Table) -> pa.Table:
        features, (counts, _) = extract_features(block["text"]), _unpack_counts(
            totals.sort_by("target")["counts"]
        )
        if len(counts) != len(features.hashes):
            raise RuntimeError("the input gave other rows when it was read again")
        return pa.table(process_block(block, features, counts), schema=schema)

    # Salt with the source partition id so that even identical rows can spread across blocks.
    block_id = F.pmod(
        F.xxhash64(*rows.drop("text").columns, F.spark_partition_id()), F.lit(n_blocks)
    )
    blocks = (
        rows.withColumn("block", block_id)
        .repartition(n_tasks, "block")
        .groupBy("block")
    )
    totals = _resolve_count_requests(
        blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), routing
    ).repartition(n_tasks, "asker")
    return blocks.cogroup(totals.groupBy("asker")).applyInArrow(apply_counts, fields)


class _ShuffleRouting(NamedTuple):
    """Routing for one tree level: ``span`` consecutive buckets per target, ``radix`` consecutive requesters per group."""

    n_buckets: int
    radix: int
    span: int

    @classmethod
    def to(cls, n_buckets: int) -> Self:
        n_levels = max(math.ceil(math.log(n_buckets, _FAN_OUT)), 1)
        radix = math.ceil(n_buckets ** (1 / n_levels))
        return cls(n_buckets, radix, radix ** (n_levels - 1))

    def requests(
        self, asker: int, part: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build ``_REQUEST_SCHEMA`` rows from sorted hashes. Relays need the full hash, buckets only the low 32 bits."""
        targets = ((hashes >> 32) * np.uint64(self.n_buckets) >> 32).astype(
            np.int64
        ) // self.span
        offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(hashes))
        keys = _pack_values(hashes, offsets, np.uint32 if self.span == 1 else np.uint64)
        routing_columns = {
            "asker": np.full(len(keys), asker),
            "part": np.full(len(keys), part),
            "target": targets[offsets[:-1]],
        }
        return pa.table(
            routing_columns | {"counts": _pack_values(counts, offsets), "keys": keys}
        )


def _resolve_count_requests(requests: DataFrame, routing: _ShuffleRouting) -> DataFrame:
    """Return one ``_RESPONSE_SCHEMA`` row per request, with the total counts of its hashes."""
    n_tasks = get_partition_count(
        requests.sparkSession, routing.n_buckets, _BUCKETS_PER_TASK
    )
    if routing.span == 1:
        return (
            requests.repartition(n_tasks, "target")
            .groupBy("target")
            .applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
        )
    next_routing = routing._replace(span=routing.span // routing.radix)

    def deduplicate_hashes(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            flatten_bytes(asked["keys"])[0].view(np.uint64), return_inverse=True
        )

    def forward_requests(asked: pa.Table) -> pa.Table:
        (hashes, ids), group_id, part = (
            deduplicate_hashes(asked),
            asked["team"][0].as_py(),
            asked["target"][0].as_py(),
        )
        return next_routing.requests(group_id, part, hashes, _sum_counts(ids, asked))

    def relay_responses(asked: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_responses(
            asked,
            _unpack_counts(totals.sort_by("target")["counts"])[0][
                deduplicate_hashes(asked)[1]
            ],
        )

    keyed_requests = requests.withColumn("team", F.expr(f"asker div {routing.radix}"))
    relays = keyed_requests.repartition(n_tasks, "team", "target").groupBy(
        "team", "target"
    )
    totals = _resolve_count_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_routing
    ).repartition(n_tasks, "asker", "part")
    return relays.cogroup(totals.groupBy("asker", "part")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    ids = (
        pa.array(_unpack_counts(asked["keys"])[0])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return _build_responses(asked, _sum_counts(ids, asked)[ids])


def _sum_counts(ids: np.ndarray, asked: pa.Table) -> np.ndarray:
    return np.minimum(
        np.bincount(ids, _unpack_counts(asked["counts"])[0]), np.iinfo(np.uint32).max
    )


def _build_responses(asked: pa.Table, totals: np.ndarray) -> pa.Table:
    counts = _pack_values(totals, _unpack_counts(asked["counts"])[1])
    return asked.select(["asker", "part", "target"]).append_column("counts", counts)


def _pack_values(
    values: np.ndarray, edges: np.ndarray, kind: type = np.uint32
) -> pa.Array:
    return to_binary_array(values.astype(kind), edges).cast(pa.binary())


def _unpack_counts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(np.uint32), offsets // 4
