"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. *Features*
are word n-grams, joined by a single space and hashed into buckets with CRC-32.

1. Bucket counts are computed over the full corpus and the full target. Each bucket's weight is the
   log ratio of its smoothed target and corpus probabilities.
2. Tasks sum the bucket weights of a document's features to get its importance *weight*. Adding Gumbel
   noise gives its *score*. Taking the top scores samples without replacement in proportion to the ratios.
3. The scores are materialized, and count jobs find the exact cutoff by bisecting on score, then on id for ties.
4. Only the sampled rows are range-partitioned and sorted to assign ranks.

Weights and noise are fixed-point integers (thousandths), so sums don't depend on evaluation order.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import lengths_to_offsets, concat_ranges
from slicewright.llm.rows import (
    DOC_KEY,
    left_join_results,
    select_keyed_text,
    text_or_empty,
)
from slicewright.llm.tasks import map_batches, map_column
from slicewright.llm.words import Words, split_normalized_words
from slicewright.operators.batches import Batches, limit_batch_size
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize, measured

_SCALE = 1000
# Bucket weights are collected to the driver and broadcast, at eight bytes each.
_MAX_BUCKETS = 1 << 22
# One job computes the row counts for every midpoint that this many bisection steps could need.
_HALVINGS_PER_JOB = 10
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class HashedFeatures:
    """All n-grams of ``shortest`` to ``longest`` words, including repeats, hashed into ``n_buckets`` buckets."""

    shortest: int = 1
    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= _MAX_BUCKETS
        ):
            raise ValueError(
                f"a feature has at least one word, and there are from 1 to {_MAX_BUCKETS} buckets"
            )

    def buckets(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features' bucket indices and per-document offsets for each n-gram length."""
        vocabulary = words.vocabulary.to_pylist()
        n_words = np.diff(words.offsets)
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.uint32)[words.ids]
        if self.shortest == 1:
            yield checksums % self.n_buckets, words.offsets
        for length in range(2, self.longest + 1):
            counts = np.maximum(n_words - length + 1, 0)
            starts = concat_ranges(words.offsets[:-1], counts)
            # CRCs are incremental, so each distinct (prefix checksum, next word) pair is hashed only once.
            pairs = (
                words.ids[starts + length - 1].astype(np.int64) << 32
                | checksums[starts]
            )
            pairs, inverse = np.unique(pairs, return_inverse=True)
            pair_checksums = (
                zlib.crc32(b" " + vocabulary[pair >> 32], pair & 0xFFFFFFFF)
                for pair in pairs.tolist()
            )
            checksums[starts] = np.fromiter(pair_checksums, np.uint32)[inverse]
            if length >= self.shortest:
                yield checksums[starts] % self.n_buckets, lengths_to_offsets(counts)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("the percentage must be from 0 to 100")

    def noise(self) -> Column:
        """Derive Gumbel noise from the SHA-256 of ``<seed>:<doc_id>``, deterministic across runs and retries."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / float(1 << 32)
        return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each document.

    ``rank`` starts at 1 and is null for documents that aren't sampled. ``target`` must have a ``text`` column.
    Null and empty texts have no features and a weight of 0, and an empty target gives a uniform bucket
    distribution. Ties go to the smaller id. Null ids sort last and are omitted from the noise hash.
    Duplicate rows are counted separately and get consecutive ranks, so the cutoff may fall between them.
    """
    weighted = compute_importance_weights(
        docs, compute_bucket_weights(docs, target, features), features
    )
    scored = weighted.withColumns(
        {
            "score": F.col("weight") + draw.noise(),
            "row": F.monotonically_increasing_id(),
        }
    )
    is_eligible = F.col("n_words") >= draw.min_words
    scored, metrics = measured(scored, materialize, n=F.count_if(is_eligible))

    sort_keys = {"lack": -F.col("score"), "tie": F.coalesce("doc_id", F.lit(_MAX_ID))}
    scored = scored.withColumns(sort_keys)
    sort_keys = [*sort_keys, "text_key", "row"]
    is_sampled = is_eligible & top_n_condition(
        scored.where(is_eligible), sort_keys, metrics["n"] * draw.percent // 100
    )
    sampled = (
        Sequences.of(scored.where(is_sampled), [], sort_keys)
        .numbered("rank")
        .withColumn("rank", F.col("rank") + 1)
    )
    all_docs = sampled.unionByName(scored.where(~is_sampled), allowMissingColumns=True)
    return all_docs.select(*weighted.columns, "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``rank_documents``, keeping all duplicates of any sampled row."""
    sampled = rank_documents(docs, target, features, draw).where(
        F.col("rank").isNotNull()
    )
    joined = left_join_results(
        docs, sampled.groupBy(DOC_KEY).agg(F.min("rank").alias("rank"))
    )
    return joined.where(F.col("rank").isNotNull()).select("row.*")


def kl_divergence(
    docs: DataFrame, target: DataFrame, features: HashedFeatures = HashedFeatures()
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) of the smoothed bucket distributions, in nats.

    The reduction after ``resample`` measures the benefit of sampling without training a model.
    A DataFrame with no features has a uniform bucket distribution.
    """
    source_freqs, target_freqs = (
        _bucket_counts(texts, features) + 1 for texts in (docs, target)
    )
    source_freqs = source_freqs / source_freqs.sum()
    target_freqs = target_freqs / target_freqs.sum()
    return float(target_freqs @ np.log(target_freqs / source_freqs))


def compute_bucket_weights(
    docs: DataFrame, target: DataFrame, features: HashedFeatures
) -> np.ndarray:
    """Return each bucket's fixed-point log probability ratio of ``target`` to ``docs``, with add-one smoothing."""
    source_counts, target_counts = (
        _bucket_counts(texts, features) + 1 for texts in (docs, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def compute_importance_weights(
    docs: DataFrame, bucket_weights: np.ndarray, features: HashedFeatures
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``n_words``, ``n_features`` and ``weight`` (its summed bucket weights)."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(bucket_weights)

    def sum_weights(texts: pa.Array) -> dict:
        words = split_normalized_words(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for buckets, offsets in features.buckets(words):
            n_features += np.diff(offsets)
            weights += np.diff(
                lengths_to_offsets(broadcast_weights.value[buckets])[offsets]
            )
        return {
            "n_words": np.diff(words.offsets),
            "n_features": n_features,
            "weight": weights,
        }

    return map_column(
        select_keyed_text(docs),
        "text",
        sum_weights,
        "n_words long, n_features long, weight long",
    )


def top_n_condition(df: DataFrame, sort_keys: Sequence[str], n: int) -> Column:
    """Build a predicate that matches exactly the first ``n`` rows of ``df``, using counts instead of a sort.

    ``sort_keys`` must name non-null integer columns that together form a unique key, and ``df`` must have
    at least ``n`` rows. Later keys are only used to break ties at the cutoff.
    """
    if not n:
        return F.lit(False)
    value = F.col(sort_keys[0])
    low, high, n_in_range = df.agg(F.min(value), F.max(value), F.count("*")).first()
    while n < n_in_range and low < high:
        bin_id = F.shiftright(
            value, max((high - low).bit_length() - _HALVINGS_PER_JOB, 0)
        )
        histogram = (
            df.where(value.between(low, high))
            .groupBy(bin_id)
            .agg(F.min(value), F.max(value), F.count("*"))
        )
        for _, low, high, n_in_range in sorted(histogram.collect()):
            if n <= n_in_range:
                break
            n -= n_in_range
    if n == n_in_range:
        return value <= high
    return (value < low) | (value == low) & top_n_condition(
        df.where(value == low), sort_keys[1:], n
    )


def _bucket_counts(texts: DataFrame, features: HashedFeatures) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates its counts, so frequent features don't cause skew."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in limit_batch_size(batches, "text", 2 << 20):
            for buckets, _ in features.buckets(split_normalized_words(batch["text"])):
                counts += np.bincount(buckets, minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        texts.select(text_or_empty()), count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(features.n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts
