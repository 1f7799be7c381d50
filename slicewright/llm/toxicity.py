"""Toxicity scoring with k-nearest neighbours over labeled examples.

Every text, regardless of length, is split into passages, each represented as a TF-IDF vector over all its terms.
Terms associated with toxic labels are upweighted, since neighbours would otherwise match on topic. A block-max
index finds each passage's nearest reference examples by exact cosine similarity, and their votes are weighted by
inverse distance. A text's score is its highest passage vote, calibrated to a probability with Platt scaling.
That passage's neighbours are returned as evidence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
)
from slicewright.llm.block_max import BlockMaxIndex, SparseVectors
from slicewright.llm.rows import select_keyed_text, exclude_rejected
from slicewright.llm.tasks import map_batches, map_column, cache_per_worker
from slicewright.llm.terms import Passages, lookup_term_indices, unit_vectors
from slicewright.llm.words import split_normalized_words
from slicewright.operators.batches import Batches, limit_batch_size, group_batches
from slicewright.scratch import materialize

THRESHOLD = 0.3

# A term's log rate ratio is reduced by this many standard errors plus the margin, and each remaining unit
# boosts the term's weight by the gain. Chosen by cross-validation on training labels.
_STANDARD_ERRORS, _MARGIN, _GAIN = 1.5, 0.5, 1.5
# Added to every distance so that an exact match doesn't dominate the vote.
_MIN_DISTANCE = 0.05
# Total and toxic weight of the smoothing prior, so that a few distant neighbours can't decide the score.
_PRIOR_WEIGHT, _PRIOR_TOXIC = 3.0, 0.1
_BATCH_BYTES = 1 << 20
_NUM_STRIPES = 16
_SCORES_SCHEMA = "score double, first_word long, evidence array<struct<example: long, cosine: double, toxic: boolean>>"


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the labeled sample, which is drawn by hashing document ids.

    Up to ``max_examples`` are used for term weighting and calibration, and stay on the executors. A subset with
    at most ``max_postings`` postings across all passages becomes the reference set, which bounds the model size.
    """

    max_examples: int = 20_000
    max_postings: int = 1_000_000
    neighbours: int = 15


class ToxicityModel(NamedTuple):
    """The reference set's term hashes, term weights (plus an out-of-vocabulary weight) and per-example vectors."""

    vocabulary: np.ndarray
    weights: np.ndarray
    vectors: tuple[np.ndarray, ...]
    ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: np.ndarray | None


def fit(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on the ``docs`` that ``labels`` marks as ``toxic`` 0 or 1. IDF is computed over all ``docs``.

    Null labels and labels without a matching document are ignored, and an id is toxic if any of its labels is 1.
    Exact and near duplicates are mostly deduplicated, so that a large cluster doesn't make its words look toxic.
    Each reference example is represented by the passage most likely to be toxic, as its label says most about that.
    """
    examples = materialize(_sample_labeled_examples(docs, labels, limits.max_examples))
    passages, ids, toxic = _select_reference_examples(examples, limits.max_postings)
    vocabulary = passages.hashes
    n_texts, frequencies = _document_frequencies(_texts(docs), vocabulary)
    lifts = _log_ratio_lower_bounds(
        *(
            _document_frequencies(examples.where(condition), vocabulary)
            for condition in ("toxic", "NOT toxic")
        )
    )
    weights = (np.log((1 + n_texts) / (1 + frequencies)) + 1) * (1 + _GAIN * lifts)

    vectors, (terms, counts, offsets) = (
        unit_vectors(passages, vocabulary, weights),
        passages.counts,
    )
    top_passages = _segmented_argmax(
        np.add.reduceat(vectors.weights**2 * lifts[terms], offsets[:-1]), passages.edges
    )
    # Sort reference examples by label and most frequent term to keep the block-max bounds tight.
    order = np.lexsort([terms[_segmented_argmax(counts, offsets)][top_passages], toxic])
    vectors = tuple(vectors.take(top_passages[order]))
    model = ToxicityModel(
        vocabulary, weights, vectors, ids[order], toxic[order], limits.neighbours, None
    )
    return model._replace(curve=_fit_platt_scaling(examples, model))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``score`` from 0 to 1, ``first_word`` and ``evidence``.

    ``first_word`` is the word offset of the highest-scoring passage, and ``evidence`` lists its neighbours, nearest
    first. The score depends only on the text. Passage ties are broken by position and neighbour ties by model order.
    A text with no words, or no terms in common with the reference set, scores 0 and has no evidence.
    """
    get_scorer = _get_worker_scorer(docs, model)
    return map_column(
        _texts(docs),
        "text",
        lambda texts: get_scorer().score(texts),
        _SCORES_SCHEMA,
        _BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return exclude_rejected(docs, score(docs, model).where(F.col("score") >= threshold))


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._index = BlockMaxIndex(
            SparseVectors(*model.vectors), len(model.vocabulary)
        )
        # Append a sentinel for row -1, which marks a missing neighbour.
        self._ids = np.append(model.ids, 0)
        self._toxic = np.append(model.toxic, False)

    def score(self, texts: pa.Array) -> dict:
        passages, rows, cosines = self._neighbours(texts, self._model.neighbours)
        votes = _weighted_vote_scores(cosines, self._toxic[rows])
        has_neighbour = rows[:, 0] >= 0
        top_passages = _segmented_argmax(votes + has_neighbour, passages.edges)
        rows, cosines, is_valid = (
            rows[top_passages],
            cosines[top_passages],
            rows[top_passages] >= 0,
        )
        neighbours = [
            self._ids[rows[is_valid]],
            cosines[is_valid],
            self._toxic[rows[is_valid]],
        ]

        has_words = np.diff(passages.edges) > 0
        scores, (first_words, n_neighbours) = np.zeros(len(texts)), np.zeros(
            (2, len(texts)), np.int64
        )
        scores[has_words] = (
            _sigmoid(np.polyval(self._model.curve, votes[top_passages]))
            * has_neighbour[top_passages]
        )
        first_words[has_words], n_neighbours[has_words] = passages.first_words[
            top_passages
        ], is_valid.sum(axis=1)
        evidence = to_list_array(
            pa.StructArray.from_arrays(neighbours, ["example", "cosine", "toxic"]),
            lengths_to_offsets(n_neighbours),
        )
        return {"score": scores, "first_word": first_words, "evidence": evidence}

    def votes_of_others(self, texts: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return each text's highest leave-one-out vote, excluding reference examples with its own id."""
        k = self._model.neighbours
        passages, rows, cosines = self._neighbours(texts, k + 1)
        text_idx = parent_indices(passages.edges)
        max_votes = np.zeros(len(texts))
        is_other = self._ids[rows] != ids[text_idx, None]
        np.maximum.at(
            max_votes,
            text_idx,
            _weighted_vote_scores(
                cosines * (is_other & (is_other.cumsum(axis=1) <= k)), self._toxic[rows]
            ),
        )
        return max_votes

    def _neighbours(
        self, texts: pa.Array, k: int
    ) -> tuple[Passages, np.ndarray, np.ndarray]:
        passages = Passages.of(texts)
        return passages, *self._index.nearest(
            unit_vectors(passages, self._model.vocabulary, self._model.weights), k
        )


def _get_worker_scorer(df: DataFrame, model: ToxicityModel):
    return cache_per_worker(
        df.sparkSession, tuple(model), lambda fields: _Scorer(ToxicityModel(*fields))
    )


def _texts(docs: DataFrame) -> DataFrame:
    return select_keyed_text(docs).withColumn("text", F.make_valid_utf8("text"))


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample rows of ``doc_id``, ``text`` and ``toxic``, deduplicated by label and word-shingle MinHash."""

    def compute_minhash(texts: pa.Array) -> dict:
        text_idx, hashes = split_normalized_words(texts).shingle_hashes(8)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_idx, hashes.view(np.int64))
        return {"text": texts, "sketch": min_hashes}

    valid_labels = labels.where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = _texts(docs).drop("text_key").join(F.broadcast(sample), "doc_id")
    with_minhash = map_column(
        texts, "text", compute_minhash, "text string, sketch long"
    )
    return (
        with_minhash.groupBy("sketch", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("x"))
        .select("x.*", "toxic")
    )


def _select_reference_examples(
    examples: DataFrame, max_postings: int
) -> tuple[Passages, np.ndarray, np.ndarray]:
    """Greedily select examples with words, in hash order, up to ``max_postings``. Return passages, ids and labels."""

    def count_postings(texts: pa.Array) -> dict:
        passages = Passages.of(texts)
        return {"n_postings": np.diff(passages.counts.offsets[passages.edges])}

    def build_postings(texts: pa.Array) -> dict:
        hashes, (terms, counts, offsets), edges, _ = Passages.of(texts)
        postings = {
            "hashes": to_list_array(hashes[terms], offsets[edges]),
            "counts": to_list_array(counts, offsets[edges]),
        }
        return postings | {"sizes": to_list_array(np.diff(offsets), edges)}

    examples = examples.withColumn("turn", F.xxhash64("doc_id", "text"))
    selected_keys = []
    sizes = map_column(
        examples.select("turn", "text"),
        "text",
        count_postings,
        "n_postings long",
        _BATCH_BYTES,
    )
    for sort_key, n_postings in sizes.orderBy("turn").limit(max_postings).collect():
        if 0 < n_postings <= max_postings:
            selected_keys.append(sort_key)
            max_postings -= n_postings
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.int64())})
    )
    fields = "hashes array<long>, counts array<short>, sizes array<long>"
    table = (
        map_column(
            examples.join(F.broadcast(keys_df), "turn"), "text", build_postings, fields
        )
        .toArrow()
        .sort_by("turn")
    )

    (hashes, _), (counts, _), (sizes, edges) = (
        flatten_lists(column.combine_chunks()) for column in table.columns[-3:]
    )
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    passages = Passages(
        vocabulary,
        SparseVectors(terms, counts.astype(float), lengths_to_offsets(sizes)),
        edges,
        None,
    )
    return passages, table["doc_id"].to_numpy(), table["toxic"].to_numpy()


def _document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the number of texts and each term's document frequency, with 0 for out-of-vocabulary terms."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            full_texts = Passages.of(batch["text"], most_words=1 << 31)
            indices = lookup_term_indices(broadcast_vocab.value, full_texts.hashes)
            n_texts = counts[-1] + len(batch)
            counts[indices] += np.bincount(full_texts.counts.terms)
            counts[-1] = n_texts
        if counts[-1]:
            yield pa.record_batch(
                {
                    "stripe": np.arange(_NUM_STRIPES),
                    "counts": np.array_split(counts, _NUM_STRIPES),
                }
            )

    def merge_counts(batches: Batches) -> Batches:
        for stripe, stripe_batches in group_batches(batches, ["stripe"]):
            total = sum(
                cell.values.to_numpy()
                for batch in stripe_batches
                for cell in batch["counts"]
            )
            yield pa.record_batch({"stripe": stripe, "counts": [total]})

    schema = "stripe long, counts array<long>"
    stripes = (
        map_batches(texts.select("text"), count_partition, schema)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    counts = flatten_lists(
        map_batches(stripes, merge_counts, schema)
        .toArrow()
        .sort_by("stripe")["counts"]
        .combine_chunks()
    )[0]
    return (
        (counts[-1], np.append(counts[:-1], 0))
        if len(counts)
        else (0, np.zeros(len(vocabulary) + 1))
    )


def _log_ratio_lower_bounds(
    toxic_stats: tuple[int, np.ndarray], clean_stats: tuple[int, np.ndarray]
) -> np.ndarray:
    """Return a lower confidence bound on each term's toxic-to-clean log rate ratio, clipped at 0."""
    (n_toxic, toxic_freq), (n_clean, clean_freq) = toxic_stats, clean_stats
    log_ratio = np.log(
        (toxic_freq + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean_freq + 0.5)
    )
    std_error = np.sqrt(1 / (toxic_freq + 0.5) + 1 / (clean_freq + 0.5))
    return np.maximum(log_ratio - _STANDARD_ERRORS * std_error - _MARGIN, 0) * (
        toxic_freq > 0
    )


def _segmented_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each non-empty segment."""
    return np.lexsort([-values, parent_indices(offsets)])[
        offsets[:-1][np.diff(offsets) > 0]
    ]


def _weighted_vote_scores(cosines: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    weights = cosines / (1 - cosines + _MIN_DISTANCE)
    return ((weights * toxic).sum(axis=1) + _PRIOR_TOXIC) / (
        weights.sum(axis=1) + _PRIOR_WEIGHT
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _fit_platt_scaling(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Fit Platt scaling to the examples' leave-one-out votes and return the slope and intercept."""
    get_scorer = _get_worker_scorer(examples, model)

    def compute_votes(batches: Batches) -> Batches:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            votes = get_scorer().votes_of_others(
                batch["text"], batch["doc_id"].to_numpy()
            )
            yield pa.record_batch({"vote": votes.round(4), "toxic": batch["toxic"]})

    histogram = (
        map_batches(examples, compute_votes, "vote double, toxic boolean")
        .groupBy("vote", "toxic")
        .count()
        .collect()
    )
    votes, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    # Regularize toward a prior that maps a vote of 0.5 to probability 0.5. It dominates when examples are scarce.
    features = np.vander(votes, 2)
    coefs = np.zeros(2)
    prior = np.array([6.0, -3.0])
    reg_strength = 0.01
    for _ in range(50):
        p = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (p - labels)) + reg_strength * (coefs - prior)
        coefs -= 0.5 * np.linalg.solve(
            (features.T * counts * p * (1 - p)) @ features + reg_strength * np.eye(2),
            gradient,
        )
    return coefs
