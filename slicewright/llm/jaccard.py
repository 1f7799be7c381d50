"""Exact Jaccard similarity join on word shingles, using prefix filtering (Xiao et al., WWW 2008).

1. Sort each shingle set by ascending document frequency. Similar sets must share a shingle in their
   prefixes. Shingles unique to one document are never emitted, which prunes most documents, and
   identical sets are deduplicated into a single *node*.
2. Join nodes on their prefix shingles, applying the length and positional filters.
3. Apply the suffix filter to each distinct candidate pair, then verify it once against the actual words.

Clustering does not need to verify pairs that are already known to be connected, so nodes are first
compared with one pivot per shingle. This connects a large cluster of near-duplicates with a linear
number of pairs, and the full join only considers pairs that are still in different components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    mix_hashes,
    lengths_to_offsets,
)
from slicewright.llm.frequencies import Features, map_with_counts
from slicewright.llm.groups import with_canonical_id
from slicewright.llm.rows import DOC_KEY, left_join_results, select_keyed_text
from slicewright.llm.tasks import map_batches, get_partition_count
from slicewright.llm.words import Words
from slicewright.operators.batches import Batches, limit_batch_size
from slicewright.operators.components import label_connected_components
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.scratch import materialize, measured

_SUFFIX_BITS = 5
_TILE_ROWS = 512
_WORDS_PER_BYTE = 1 / 6
_SHINGLES_PER_TASK = 2 << 20
_PROFILE_SCHEMA = "doc_id long, text_key long, size long, digest binary, n_shared long, prefix array<long>, suffix array<int>"
_OVERLAP_SCHEMA = "a long, b long, n_common long, n_either long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent`` / 100.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width`` words
    is a single shingle. A null or blank text has no shingles and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage is from 1 to 100"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def possible(self, x: Column, y: Column) -> Column:
        """Check whether two postings of the same shingle pass the length and positional filters."""
        passes_length_filter = 100 * F.least(
            x["size"], y["size"]
        ) >= self.percent * F.greatest(x["size"], y["size"])
        return passes_length_filter & self.reached(
            F.least(x["rest"], y["rest"]), x["size"], y["size"]
        )


class ShingleJoin:
    """Similarity self-join of ``docs``. The constructor eagerly sorts the sets and builds the prefix index.

    Set sizes and set equality are based on 64-bit shingle hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        tile_rows: int = _TILE_ROWS,
    ):
        self._similarity = similarity
        self._tile_rows = tile_rows
        shingle_fn = partial(_build_shingle_sets, similarity.width)
        profile_fn = partial(_profiles, similarity.percent)
        self._profiles = materialize(
            map_with_counts(
                select_keyed_text(docs),
                shingle_fn,
                profile_fn,
                _PROFILE_SCHEMA,
                _WORDS_PER_BYTE,
            )
        )

        first_doc = F.min(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
        ).alias("first")
        self._nodes = materialize(
            self._profiles.where(F.size("prefix") > 0)
            .groupBy("digest")
            .agg(
                first_doc,
                *(
                    F.first(name).alias(name)
                    for name in ("size", "n_shared", "prefix", "suffix")
                ),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self._postings = materialize(self._shared_postings())
        candidates = self._nodes.drop("prefix").join(
            self._postings.select("x.node").distinct(), "node", "semi"
        )
        candidates = materialize_with_size(
            candidates.select(
                "node", "size", "suffix", "first.doc_id", "first.text_key"
            )
        )
        self._suffixes = candidates.select("node", F.struct("size", "suffix"))
        texts = lookup(
            select_keyed_text(docs),
            candidates.select(*DOC_KEY, "node"),
            DOC_KEY,
            "inner",
        )
        self._texts = materialize_with_size(
            texts.select("node", "text").dropDuplicates(["node"]), materialize
        )

    def groups(self) -> DataFrame:
        """Return ``DOC_KEY``, ``n_shingles``, ``component_id``, ``set_id`` and ``kept`` for each document.

        ``component_id`` is the minimum id in the connected component, and ``set_id`` is the minimum id with an
        identical shingle set. Null ids sort last. Exactly one ``DOC_KEY`` per component is marked ``kept``.
        """
        x, pivot = F.col("x"), F.col("pivot")
        pivot_candidates = self._postings.where(
            (x["node"] != pivot["node"]) & self._similarity.possible(x, pivot)
        )
        pivot_pairs = _distinct_pairs(pivot_candidates, x, pivot)
        edges = materialize(self._verified(pivot_pairs))
        labels = materialize_with_size(label_connected_components(edges))

        labelled_postings = lookup(
            self._postings.withColumn("node", x["node"]), labels, ["node"]
        )
        cross_component_pairs = self._pairs_across(
            labelled_postings.withColumn("label", F.coalesce("label", "node"))
        )
        unverified_pairs = cross_component_pairs.join(pivot_pairs, ["a", "b"], "anti")
        new_edges, metrics = measured(
            self._verified(unverified_pairs), materialize, n_links=F.count("*")
        )
        if metrics["n_links"]:
            labels = label_connected_components(edges.union(new_edges))

        canonical_ids = with_canonical_id(
            self._nodes.select("node", "first", "digest"), labels
        ).drop("node")
        grouped = lookup(
            self._profiles.select(*DOC_KEY, "size", "digest"), canonical_ids, ["digest"]
        )
        is_canonical = F.struct(*DOC_KEY).eqNullSafe(
            F.col("keeper").dropFields("unnamed")
        )
        return grouped.select(
            *DOC_KEY,
            F.col("size").alias("n_shingles"),
            F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
            F.coalesce("first.doc_id", "doc_id").alias("set_id"),
            (F.col("keeper").isNull() | is_canonical).alias("kept"),
        )

    def links(self) -> DataFrame:
        """Return ``set_id``, ``other_set_id`` and ``jaccard`` for every matching pair of distinct sets.

        Unlike ``groups``, this is quadratic in the size of a near-duplicate cluster.
        """
        edges = self._verified(
            self._pairs_across(self._postings.withColumn("label", F.col("x.node")))
        )
        doc_ids = materialize_with_size(self._nodes.select("node", "first.doc_id"))
        for side in "ab":
            edges = lookup(edges, doc_ids.named(side, f"id_{side}"), [side])
        return edges.select(
            F.least("id_a", "id_b").alias("set_id"),
            F.greatest("id_a", "id_b").alias("other_set_id"),
            (F.col("n_common") / F.col("n_either")).alias("jaccard"),
        )

    def _shared_postings(self) -> DataFrame:
        """Return ``shingle``, posting ``x`` and the shingle's ``pivot`` for shingles that can produce a match.

        A posting's ``rest`` counts the shingles in its set from this position onward. The pivot is the
        posting with the earliest relative position, which in a cluster of edited copies is the original.
        """
        postings = self._nodes.select(
            "node", "size", "n_shared", F.posexplode("prefix").alias("at", "shingle")
        )
        postings = postings.withColumn("rest", F.col("n_shared") - F.col("at"))
        size = F.col("size")
        remaining = F.col("rest")
        fields = ["node", "size", "rest"]
        pivot_score = remaining / size + F.xxhash64("node") / 2.0**83
        shingles = postings.groupBy("shingle").agg(
            F.struct(
                *(F.max_by(name, pivot_score).alias(name) for name in fields)
            ).alias("pivot"),
            # In any match, the smaller set must pass the positional filter against a set of its own size.
            (
                (F.count("*") > 1)
                & F.bool_or(self._similarity.reached(remaining, size, size))
            ).alias("useful"),
        )
        pivots = shingles.where("useful").select("shingle", "pivot.*")
        with_pivots = lookup(
            postings.select("shingle", F.struct(*fields).alias("x")),
            pivots,
            ["shingle"],
            "inner",
        )
        return with_pivots.select("shingle", "x", F.struct(*fields).alias("pivot"))

    def _pairs_across(self, labelled_postings: DataFrame) -> DataFrame:
        """Return the candidate pairs whose labels differ.

        For each shingle, postings outside its most frequent label are joined to all its postings in bounded-size tiles.
        """
        n = F.col("count")
        multi_label_shingles = (
            labelled_postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("label", n).alias("largest"),
                F.ceil((F.sum(n) - F.max(n)) / self._tile_rows).alias("n_rows"),
                F.ceil(F.sum(n) / self._tile_rows).alias("n_columns"),
            )
            .where(F.col("n_rows") > 0)
        )
        postings = lookup(
            labelled_postings.select("shingle", "x", "label"),
            multi_label_shingles,
            ["shingle"],
            "inner",
        )

        def assign_tiles(
            df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return df.select(
                "shingle",
                F.col("x").withField("label", F.col("label")).alias(alias),
                F.pmod(F.xxhash64("x.node"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)
                ).alias(replicate_axis),
            )

        minority_postings = assign_tiles(
            postings.where(F.col("label") != F.col("largest")), "x", "row", "column"
        )
        joined = minority_postings.join(
            assign_tiles(postings, "y", "column", "row").hint("merge"),
            ["shingle", "row", "column"],
        )
        x, y = F.col("x"), F.col("y")
        return _distinct_pairs(
            joined.where((x["label"] != y["label"]) & self._similarity.possible(x, y)),
            x,
            y,
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold. Text is joined only to those that pass the suffix filter."""
        for side, alias in zip("ab", "xy"):
            pairs = lookup(pairs, self._suffixes.named(side, alias), [side])
        size = F.col("x.size")
        other_size = F.col("y.size")
        min_counts = F.zip_with("x.suffix", "y.suffix", lambda m, n: F.least(m, n))
        max_overlap = F.aggregate(
            min_counts, F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        pairs = pairs.where(self._similarity.reached(max_overlap, size, other_size))
        pairs, metrics = measured(
            pairs.select("a", "b", (size + other_size).alias("n")),
            n_shingles=F.sum("n"),
        )
        if not metrics["n_shingles"]:
            return pairs.selectExpr("a", "b", "n AS n_common", "n AS n_either").limit(0)

        pairs = pairs.repartition(
            get_partition_count(
                pairs.sparkSession, metrics["n_shingles"], _SHINGLES_PER_TASK
            ),
            "a",
            "b",
        )
        for side in "ab":
            pairs = lookup(pairs, self._texts.named(side, f"text_{side}"), [side])
        overlaps = map_batches(
            pairs, partial(_compute_overlaps, self._similarity.width), _OVERLAP_SCHEMA
        )
        return overlaps.where(
            100 * F.col("n_common") >= self._similarity.percent * F.col("n_either")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the minimum id, even if that row is repeated.

    Documents with no words are not clustered and are all kept.
    """
    groups = ShingleJoin(docs, similarity).groups().where(F.col("n_shingles") > 0)
    duplicates = (
        groups.groupBy(*DOC_KEY, "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates, metrics = measured(
        duplicates.drop("count"), materialize, repeated=F.bool_or("kept")
    )
    flagged = left_join_results(docs, duplicates)
    deduplicated = flagged.where(F.col("kept").isNull())
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.where("kept").dropDuplicates(DOC_KEY)
        )
    return deduplicated.select("row.*")


def _distinct_pairs(df: DataFrame, x: Column, y: Column) -> DataFrame:
    node_ids = x["node"], y["node"]
    return df.select(
        F.least(*node_ids).alias("a"), F.greatest(*node_ids).alias("b")
    ).distinct()


def _distinct_text_ids(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text index, id) pairs."""
    pairs = np.sort(text_indices << 32 | ids)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_shingle_sets(width: int, column: pa.ChunkedArray) -> Features:
    text_indices, hashes = Words.of(pc.ascii_lower(column)).shingle_hashes(width)
    hashes, occurrences, text_indices = Features.of(hashes, text_indices)
    text_indices, occurrences = _distinct_text_ids(text_indices, occurrences)
    return Features(hashes, occurrences, text_indices)


def _profiles(
    percent: int, block: pa.Table, sets: Features, counts: np.ndarray
) -> dict:
    """Compute each document's set digest, plus a prefix and a sketch of the shingles it shares with other documents.

    ``suffix`` is a histogram of the shared shingles over fixed hash ranges. The overlap of two sets is at most
    the sum of their per-bucket minimum counts, which is the upper bound used by the suffix filter.
    """
    hashes = sets.hashes[sets.occurrences]
    n_docs = len(block)
    sizes = np.bincount(sets.places, minlength=n_docs)
    hash_sums = np.cumulative_sum(
        [hashes, mix_hashes(hashes)], axis=1, include_initial=True
    )
    digests = np.diff(hash_sums[:, lengths_to_offsets(sizes)]).T.ravel()

    frequency_order = np.argsort(counts, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    is_shared = counts[sets.occurrences] > 1
    text_indices, ranks = _distinct_text_ids(
        sets.places[is_shared], ranks[sets.occurrences[is_shared]]
    )
    hashes = sets.hashes[frequency_order[ranks]]
    n_shared = np.bincount(text_indices, minlength=n_docs)
    remaining = np.cumsum(n_shared)[text_indices] - np.arange(len(text_indices))
    in_prefix = 100 * remaining >= percent * sizes[text_indices]

    buckets = text_indices << _SUFFIX_BITS | (hashes >> (64 - _SUFFIX_BITS)).astype(
        np.int64
    )
    suffixes = np.bincount(buckets, minlength=n_docs << _SUFFIX_BITS)
    return {
        **{name: block[name] for name in DOC_KEY},
        "size": sizes,
        "digest": to_binary_array(digests, np.arange(n_docs + 1) * 2),
        "n_shared": n_shared,
        "prefix": to_list_array(
            hashes[in_prefix].view(np.int64),
            lengths_to_offsets(in_prefix)[lengths_to_offsets(n_shared)],
        ),
        "suffix": to_list_array(suffixes, np.arange(n_docs + 1) << _SUFFIX_BITS),
    }


def _compute_overlaps(width: int, batches: Batches) -> Batches:
    for batch in limit_batch_size(batches, "text_a", 1 << 20):
        texts = pc.ascii_lower(pa.concat_arrays([batch["text_a"], batch["text_b"]]))
        text_indices, shingle_ids = _distinct_text_ids(
            *Words.of(texts).shingle_ids(width)
        )
        pair_indices = text_indices % len(batch)
        union_sizes = np.bincount(_distinct_text_ids(pair_indices, shingle_ids)[0])
        columns = {
            "n_common": np.bincount(pair_indices) - union_sizes,
            "n_either": union_sizes,
        }
        yield pa.record_batch({"a": batch["a"], "b": batch["b"], **columns})
