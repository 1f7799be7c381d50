"""Bin packing of tokenized documents into as few training sequences as possible.

Chunks are sorted by length and assigned round-robin to shards of bounded size, so each shard mirrors the
corpus's length distribution. An island-model genetic algorithm packs each shard, with islands spread across
tasks. After every epoch, a shuffle migrates each island's best packing to the next island of the same shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import to_binary_array, lengths_to_offsets, parent_indices
from slicewright.llm.genetic import Island
from slicewright.llm.rows import select_keyed_text
from slicewright.llm.tasks import arrow_schema, map_batches, get_partition_count
from slicewright.llm.tokenizing import broadcast_tokenizer, append_end_token
from slicewright.operators.batches import Batches, limit_batch_size, extend_schema
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize, measured

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLAND_SCHEMA = "shard long, island int, sizes array<int>, packings array<binary>"
_ISLANDS_PER_TASK = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 5
    epochs: int = 2
    children: int = 100
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``capacity`` are split, and all chunks after the first are full. Duplicate rows are chunked independently.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    schema = arrow_schema(_CHUNK_SCHEMA)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in limit_batch_size(batches, "text"):
            ids, offsets = append_end_token(
                get_tokenizer().encode(batch["text"]), end_id
            )
            n_tokens = np.diff(offsets)
            chunk_offsets = lengths_to_offsets(-(-n_tokens // capacity))
            doc_idx = parent_indices(chunk_offsets)
            chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
            end = (n_tokens[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            start = np.maximum(end - capacity, 0)
            encoded = to_binary_array(
                ids.astype("<u4"), lengths_to_offsets(end - start)
            )
            yield pa.record_batch(
                [batch["doc_id"].take(doc_idx), chunk_idx, start, end - start, encoded],
                schema=schema,
            )

    return map_batches(
        select_keyed_text(docs).drop("text_key"), chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    Every row, including duplicates, is packed exactly once. Raises ``ValueError`` if a ``length`` is null or
    not between 1 and ``capacity``. The result is deterministic for the same rows and seed.
    """
    length = F.col("length")
    wrapped = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), length.cast("long").alias("length")
    )
    tiebreakers = {
        "tie": F.xxhash64(F.col("row").cast("string")),
        "serial": F.monotonically_increasing_id(),
    }
    materialized, stats = measured(
        wrapped.withColumns(tiebreakers),
        materialize,
        n_pieces=F.count("*"),
        n_fitting=F.count_if(length.between(1, capacity)),
    )
    if stats["n_fitting"] != stats["n_pieces"]:
        raise ValueError(f"every length must be from 1 to {capacity}")

    n_shards = max(math.ceil(stats["n_pieces"] / config.shard_pieces), 1)
    ranked = Sequences.of(materialized, [], ["length", *tiebreakers]).numbered("rank")
    sharded = materialize(
        ranked.select(
            "row", "length", "rank", (F.col("rank") % n_shards).alias("shard")
        )
    )
    n_partitions = get_partition_count(
        chunks.sparkSession, n_shards * config.islands, _ISLANDS_PER_TASK
    )

    islands = (
        sharded.groupBy("shard")
        .agg(F.sort_array(F.collect_list(length.cast("int"))).alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
        .withColumn("packings", F.array().cast("array<binary>"))
    )
    for epoch in range(config.epochs):
        islands = _run_epoch(
            islands.repartition(n_partitions, "shard", "island"),
            capacity,
            config,
            epoch,
        )
    return _apply_best_packings(sharded, islands, capacity).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered ``doc_ids`` and ``lengths``, and its concatenated ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _decode_packings(table: pa.Table) -> list[np.ndarray]:
    buffers = table["packings"].combine_chunks().flatten().to_pylist()
    return [np.frombuffer(buffer, np.int32).astype(np.int64) for buffer in buffers]


def _run_epoch(
    islands: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve each island, emitting one row with its population and one that migrates its elite to the next island."""
    schema = arrow_schema(_ISLAND_SCHEMA)

    def evolve_island(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = table["sizes"].drop_null()[0].values.to_numpy()
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        packings = sorted(
            _decode_packings(table), key=np.ndarray.tobytes
        ) or island.founders(config.population)
        survivors = island.evolve(packings, config.children)[: config.population]
        encoded = [packing.astype(np.int32).tobytes() for packing in survivors]
        next_id = (island_id + 1) % config.islands
        return pa.table(
            [[shard] * 2, [island_id, next_id], [sizes, None], [encoded, encoded[:1]]],
            schema=schema,
        )

    return islands.groupBy("shard", "island").applyInArrow(
        evolve_island, _ISLAND_SCHEMA
    )


def _apply_best_packings(
    sharded: DataFrame, islands: DataFrame, capacity: int
) -> DataFrame:
    """Apply each shard's best packing, using the rank of a sequence's first chunk as its id."""

    def assign_sequences(chunks: pa.Table, elites: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("rank")
        island = Island(chunks["length"].to_numpy(), capacity, np.random.default_rng(0))
        best_packing = min(
            _decode_packings(elites.sort_by("island")) or island.founders(1),
            key=island.cost,
        )
        order = np.argsort(best_packing, kind="stable")
        first_idx = np.searchsorted(best_packing[order], best_packing[order])
        offsets = lengths_to_offsets(island.sizes[order])[:-1]
        sequence_ids = chunks["rank"].to_numpy()[order][first_idx]
        columns = [
            chunks["row"].take(order),
            sequence_ids,
            offsets - offsets[first_idx],
        ]
        return pa.table(columns, names=["row", "sequence_id", "offset"])

    elites = islands.where(F.col("sizes").isNull()).groupBy("shard")
    schema = extend_schema(sharded.select("row"), "sequence_id long, offset long")
    return (
        sharded.groupBy("shard").cogroup(elites).applyInArrow(assign_sequences, schema)
    )
