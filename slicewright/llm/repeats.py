"""Exact substring deduplication using suffix arrays (Lee et al., ACL 2022).

A byte is removed if it lies in a *window* of ``length`` bytes that also occurs elsewhere in the corpus,
including in the same document. All occurrences are removed, and windows never cross document boundaries.

1. A window whose anchor occurs only once in the corpus can't repeat. The remaining windows form
   candidate *regions*. Regions are deduplicated and partitioned into shards of bounded size, with
   similar regions usually in the same shard.
2. Each shard builds its suffix array and longest common prefix (LCP) array to find local repeats.
3. If an anchor also occurs outside the shard, its distinct windows are emitted as sorted *runs* of
   the suffix array. Runs are shuffled into merge buckets by anchor, with hot anchors salted by content,
   and merged using binary search to find cross-shard repeats.

Multiple window lengths share the regions and suffix arrays, since a repeated window consists of repeated
shorter ones. Hashes only select candidates; matches are confirmed by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewright.llm.anchors import MIN_LENGTH, Anchors, fingerprints
from slicewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
    range_minima,
)
from slicewright.llm.frequencies import Features, map_with_counts
from slicewright.llm.rows import DOC_KEY, left_join_results, select_keyed_text
from slicewright.llm.spans import bind_once, outside, replace_text
from slicewright.llm.suffix_arrays import (
    lcp_array,
    uint64_windows,
    find_shared_windows,
    suffix_array,
)
from slicewright.llm.tasks import arrow_schema, get_partition_count
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize, measured

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 1 << 19

_CHUNKS_PER_SHARD = 8
_SHARDS_PER_TASK = 6
_POSITION_MASK = (1 << 32) - 1
# A region owns only the windows that start in its first ``n_own`` bytes. Later ones belong to the next chunk.
_REGION_SCHEMA = "doc_id long, text_key long, start long, n_own long, bytes binary, counts binary, home long, home_count long"
_SPAN_SCHEMA = "digest binary, begin long, end long"
# ``meeting`` is the merge bucket. A run's text concatenates snippets of regions, each described by its
# region's digest (``digests``), its offset in that region (``origins``) and its offset in the text (``starts``).
_RUN_SCHEMA = "meeting long, bytes binary, order binary, digests array<binary>, origins array<long>, starts array<long>"


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``DOC_KEY`` and ``spans`` (sorted, maximal ``begin, end`` byte ranges) for documents with repeats.

    Texts that are null, empty or shorter than ``length`` have no spans. A duplicate row's entire text
    counts as repeated. The result doesn't depend on ``shard_bytes``.
    """
    return find_spans_by_length(docs, {"spans": length}, shard_bytes)


def find_spans_by_length(
    docs: DataFrame, length_by_column: dict[str, int], shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Compute ``find_repeated_spans`` for several lengths in one search, one column per ``length_by_column`` entry.

    A document is included if it has a repeat of the shortest length. Its other columns may be empty.
    """
    lengths = sorted(set(length_by_column.values()))
    min_length = lengths[0]
    stride = max(shard_bytes // _CHUNKS_PER_SHARD, lengths[-1])
    if min_length < MIN_LENGTH:
        raise ValueError(f"a passage has at least {MIN_LENGTH} bytes")
    extract_features = partial(_extract_anchor_features, min_length)
    build_regions = partial(_regions, min_length, stride)
    regions = map_with_counts(
        _chunk_texts(docs, lengths, stride),
        extract_features,
        build_regions,
        _REGION_SCHEMA,
        4 / min_length,
    )
    content = F.concat(F.format_string("%d:", "n_own").cast("binary"), "bytes")
    regions, metrics = measured(
        regions.withColumn("digest", F.unhex(F.sha2(content, 256))),
        materialize,
        n_bytes=F.sum(F.octet_length("bytes")),
    )
    n_shards = math.ceil((metrics["n_bytes"] or 1) / shard_bytes)
    spans = _find_region_spans(regions, lengths, shard_bytes, n_shards)
    spans_by_region = spans.groupBy("digest").agg(
        F.collect_list(F.struct("length", "begin", "end")).alias("spans")
    )
    doc_spans = lookup(
        regions.select(*DOC_KEY, "start", "digest"),
        spans_by_region,
        ["digest"],
        "inner",
    )
    doc_spans = doc_spans.select(*DOC_KEY, "start", F.inline("spans"))
    return _merge_spans(
        doc_spans.withColumns(
            {bound: F.col("start") + F.col(bound) for bound in ("begin", "end")}
        ),
        length_by_column,
    )


def build_repeat_report(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    n_words: int | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, its repeated ``spans`` and the ``kept`` bytes.

    If ``n_words`` is set, also return ``text`` as cleaned by ``remove_repeats``, which may be empty.
    """
    spans = find_spans_by_length(
        docs,
        {"spans": length, "shortest": _window_length(length, n_words)},
        shard_bytes,
    )
    joined = lookup(
        select_keyed_text(docs).withColumn("bytes", F.col("text").cast("binary")),
        spans,
        DOC_KEY,
    )
    columns = [
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(outside(F.col("bytes"), F.col("spans")), "bytes").alias("kept"),
    ]
    if n_words is None:
        return joined.select(columns)
    joined = joined.withColumn(
        "passages",
        bind_once(
            F.col("bytes"), partial(_select_passage_spans, length, n_words, "shortest")
        ),
    )
    cleaned_text = outside(F.col("bytes"), F.col("passages")).cast("string")
    return joined.select(*columns, F.coalesce(cleaned_text, "text").alias("text"))


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    n_words: int | None = None,
) -> DataFrame:
    """Remove repeated passages from the ``text`` of ``docs``, updating ``n_chars`` if present.

    Spans are expanded to character boundaries, so texts stay valid UTF-8. Documents left empty or with
    only whitespace are dropped. Documents without repeats, including those with null text, are unchanged.

    If ``n_words`` is set, passages of that many words are also removed, regardless of byte length. The window
    is then capped at their minimum size, and a maximal span is removed if it has at least ``length`` bytes or
    ``n_words`` tokens separated by ASCII whitespace. Adjacent or overlapping repeats form one span.
    """
    joined = left_join_results(
        docs, find_repeated_spans(docs, _window_length(length, n_words), shard_bytes)
    )
    joined = joined.withColumn("bytes", F.col("row.text").cast("binary"))
    joined = joined.withColumn(
        "spans",
        bind_once(
            F.col("bytes"), partial(_select_passage_spans, length, n_words, "spans")
        ),
    )
    joined = joined.withColumn("spans", F.when(F.size("spans") > 0, F.col("spans")))
    return replace_text(joined, outside(F.col("bytes"), F.col("spans")).cast("string"))


def _window_length(length: int, n_words: int | None) -> int:
    return length if n_words is None else min(length, 2 * n_words - 1)


def _select_passage_spans(
    length: int, n_words: int | None, spans: str, data: Column
) -> Column:
    """Select ``spans`` with at least ``length`` bytes or ``n_words`` words, expanded to character boundaries."""

    def is_long_enough(span: Column) -> Column:
        n_bytes = (span["end"] - span["begin"]).cast("int")
        passage = F.substring(data, (span["begin"] + 1).cast("int"), n_bytes).cast(
            "string"
        )
        return (n_bytes >= length) | (F.regexp_count(passage, F.lit(r"\S+")) >= n_words)

    def find_char_boundary(offset: Column, step: int) -> Column:
        def is_continuation(n: int) -> Column:
            return F.substring(data, (offset + n * step + 1).cast("int"), 1).between(
                b"\x80", b"\xbf"
            )

        return offset + step * F.when(~is_continuation(0), 0).when(
            ~is_continuation(1), 1
        ).when(~is_continuation(2), 2).otherwise(3)

    def align_span(span: Column) -> Column:
        return F.struct(
            find_char_boundary(span["begin"], -1).alias("begin"),
            find_char_boundary(span["end"], 1).alias("end"),
        )

    return F.transform(
        spans if n_words is None else F.filter(spans, is_long_enough), align_span
    )


def _chunk_texts(docs: DataFrame, lengths: list[int], stride: int) -> DataFrame:
    """Split texts into overlapping chunks, each containing all windows that start in its first ``stride`` bytes."""
    texts = select_keyed_text(docs).withColumn("text", F.col("text").cast("binary"))
    last_start = F.octet_length("text") - lengths[0]
    starts = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    chunk = F.substring("text", F.col("start") + 1, F.lit(stride + lengths[-1] - 1))
    return texts.withColumn("start", starts).select(
        *DOC_KEY, chunk.alias("text"), "start"
    )


def _merge_spans(spans: DataFrame, length_by_column: dict[str, int]) -> DataFrame:
    """Merge overlapping or adjacent spans for each document and window length."""
    window_spec = Window.partitionBy(*DOC_KEY, "length").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_columns = {
        name: F.when(F.col("length") == length, F.struct("begin", "end"))
        for name, length in length_by_column.items()
    }
    return (
        spans.select(*DOC_KEY, "length", "begin", "end")
        .distinct()
        .withColumn("after_gap", F.col("begin") > prev_max_end)
        .withColumn("number", F.count_if("after_gap").over(window_spec))
        .groupBy(*DOC_KEY, "length", "number")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(
            *(
                F.sort_array(F.collect_list(span)).alias(name)
                for name, span in span_columns.items()
            )
        )
    )


def _find_region_spans(
    regions: DataFrame, lengths: list[int], shard_bytes: int, n_shards: int
) -> DataFrame:
    """Find each distinct region's repeats within and across shards, as ``_SPAN_SCHEMA`` rows with ``length``."""
    n_partitions = get_partition_count(regions.sparkSession, n_shards, _SHARDS_PER_TASK)
    span_ddl, run_ddl, combined_ddl = (
        f"length long, {ddl}"
        for ddl in (_SPAN_SCHEMA, _RUN_SCHEMA, f"{_SPAN_SCHEMA}, {_RUN_SCHEMA}")
    )
    span_schema, run_schema, combined_schema = map(
        arrow_schema, [span_ddl, run_ddl, combined_ddl]
    )
    # Co-locate regions with the same minimum anchor, salting groups estimated to exceed half a shard.
    n_salts = F.ceil(F.col("home_count") * F.octet_length("bytes") / (shard_bytes / 2))
    shard_id = F.pmod(
        F.xxhash64("home", F.pmod(F.xxhash64("digest"), n_salts)), F.lit(n_shards)
    )

    def search_shard(table: pa.Table) -> pa.Table:
        results = _Shard(table, lengths).findings(n_shards, shard_bytes)
        return pa.concat_tables(results, promote_options="default").cast(
            combined_schema
        )

    def merge_runs(runs: pa.Table) -> pa.Table:
        length = runs["length"][0].as_py()
        return _with_length(_find_shared_spans(runs, length), length).cast(span_schema)

    first_values = [
        F.first(name).alias(name)
        for name in ("n_own", "bytes", "counts", "home", "home_count")
    ]
    distinct_regions = regions.groupBy("digest").agg(
        F.count("*").alias("copies"), *first_values
    )
    shards = (
        distinct_regions.withColumn("shard", shard_id)
        .repartition(n_partitions, "shard")
        .groupBy("shard")
    )
    shard_results = materialize(shards.applyInArrow(search_shard, combined_ddl))
    local_spans = shard_results.where(F.col("meeting").isNull()).select(
        span_schema.names
    )
    runs = shard_results.where(F.col("meeting").isNotNull()).select(run_schema.names)
    buckets = runs.repartition(n_partitions, "meeting", "length").groupBy(
        "meeting", "length"
    )
    return local_spans.union(buckets.applyInArrow(merge_runs, span_ddl))


def _with_length(table: pa.Table, length: int) -> pa.Table:
    return table.add_column(0, "length", pa.repeat(length, len(table)))


def _extract_anchor_features(length: int, chunks: pa.ChunkedArray) -> Features:
    anchors = Anchors.of(*flatten_bytes(chunks), length)
    return Features.of(anchors.fingerprints, anchors)


def _regions(
    length: int, stride: int, block: pa.Table, features: Features, counts: np.ndarray
) -> dict:
    """Group consecutive windows with repeated anchors into regions, each with its anchors' corpus-wide counts."""
    counts = counts[features.occurrences]
    anchors = Anchors(*(column[counts > 1] for column in features.places))
    counts, ends = counts[counts > 1], anchors.firsts + anchors.n_windows
    region_bounds = np.append(
        np.flatnonzero(anchors.firsts != np.append(-1, ends)[:-1]), len(ends)
    )
    first = region_bounds[:-1]
    last = region_bounds[1:] - 1
    min_anchors = np.lexsort([anchors.fingerprints, parent_indices(region_bounds)])[
        first
    ]

    (data, offsets), chunk_ids = flatten_bytes(block["text"]), anchors.texts[first]
    begins, ends = anchors.firsts[first], ends[last] + length - 1
    return {
        **{name: block[name].take(chunk_ids) for name in DOC_KEY},
        "start": block["start"].to_numpy()[chunk_ids] + begins - offsets[chunk_ids],
        "n_own": np.clip(offsets[chunk_ids] + stride, begins, ends) - begins,
        "bytes": [
            data[begin:end].tobytes()
            for begin, end in zip(begins.tolist(), ends.tolist())
        ],
        "counts": to_binary_array(counts, region_bounds),
        "home": anchors.fingerprints[min_anchors].view(np.int64),
        "home_count": counts[min_anchors],
    }


class _Shard:
    """Suffix array search over concatenated regions, with anchors computed for the shortest window length."""

    def __init__(self, regions: pa.Table, lengths: list[int]):
        self._regions, self._lengths = regions, lengths
        self._text, self._offsets = flatten_bytes(regions["bytes"])
        self._region_at = parent_indices(self._offsets)
        self._copies = regions["copies"].to_numpy()

        anchors = Anchors.of(self._text, self._offsets, lengths[0])
        counts = flatten_bytes(regions["counts"])[0].view(np.uint32)
        self._fingerprints, first_indices, self._ids = np.unique(
            anchors.fingerprints, return_index=True, return_inverse=True
        )
        self._counts = counts[first_indices].astype(np.uint64)
        self._anchor_at = parent_indices(np.append(anchors.firsts, len(self._text)))
        is_shard_local = (
            counts == np.bincount(self._ids, self._copies[anchors.texts])[self._ids]
        )
        self._n_only_here = lengths_to_offsets(is_shard_local)

    def findings(self, n_buckets: int, windows_per_bucket: int) -> Iterator[pa.Table]:
        """Yield local repeats (``_SPAN_SCHEMA``) and cross-shard candidates (``_RUN_SCHEMA``) for each length."""
        order = suffix_array(self._text, self._lengths[-1])
        lcp = lcp_array(self._text, order, self._lengths[-1])
        region_ids = self._region_at[order]
        owned_ends = self._offsets[:-1] + self._regions["n_own"].to_numpy()
        for length in self._lengths:
            valid_indices = np.flatnonzero(
                order
                < np.minimum(owned_ends, self._offsets[1:] - length + 1)[region_ids]
            )
            windows = order[valid_indices]
            group_ids = np.cumsum(lcp < length)[valid_indices]
            group_counts = np.bincount(
                group_ids, self._copies[region_ids[valid_indices]]
            )
            yield _with_length(
                self._spans(windows.compress(group_counts[group_ids] > 1), length),
                length,
            )
            candidates = self._leaving(
                windows.compress(run_start_mask(group_ids)),
                length,
                n_buckets,
                windows_per_bucket,
            )
            yield _with_length(self._runs(*candidates, length), length)

    def _spans(self, repeated_windows: np.ndarray, length: int) -> pa.Table:
        """Build ``_SPAN_SCHEMA`` rows for windows repeated within this shard, counting every copy of a region."""
        region_ids, begins, ends = _merge_windows(
            np.sort(repeated_windows), self._offsets, length
        )
        shift = self._offsets[region_ids]
        return pa.table(
            {
                "digest": self._regions["digest"].take(region_ids),
                "begin": begins - shift,
                "end": ends - shift,
            }
        )

    def _runs(self, windows: np.ndarray, buckets: np.ndarray, length: int) -> pa.Table:
        """Build one ``_RUN_SCHEMA`` row per merge bucket from distinct windows in suffix array order."""
        # Pack the bucket (high bits) and position (low bits) together so one pass finds the snippets of all runs.
        run_keys = (buckets.astype(np.int64) << 32 | windows)[
            np.argsort(buckets, kind="stable")
        ]
        sorted_keys = np.sort(run_keys)
        positions = sorted_keys & _POSITION_MASK
        is_start = run_start_mask(self._region_at[positions]) | (
            np.diff(sorted_keys, prepend=0) > length
        )
        snippet_keys = sorted_keys[is_start]
        begins = positions[is_start]
        ends = positions[np.roll(is_start, -1)] + length
        snippet_bounds, window_bounds = (
            np.flatnonzero(np.append(run_start_mask(keys >> 32), True))
            for keys in (snippet_keys, run_keys)
        )

        offsets = lengths_to_offsets(ends - begins)
        region_ids = self._region_at[begins]
        text = memoryview(self._text)
        starts = offsets[:-1] - offsets[snippet_bounds][parent_indices(snippet_bounds)]
        order = (run_keys & _POSITION_MASK) + (starts - begins)[
            np.searchsorted(snippet_keys, run_keys, side="right") - 1
        ]
        snippet_bytes = b"".join(
            text[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())
        )
        columns = {
            "meeting": snippet_keys[snippet_bounds[:-1]] >> 32,
            "bytes": to_binary_array(
                np.frombuffer(snippet_bytes, np.uint8), offsets[snippet_bounds]
            ),
            "order": to_binary_array(order.astype(np.int32), window_bounds),
            "digests": to_list_array(
                self._regions["digest"].combine_chunks().take(region_ids),
                snippet_bounds,
            ),
            "origins": to_list_array(
                begins - self._offsets[region_ids], snippet_bounds
            ),
            "starts": to_list_array(starts, snippet_bounds),
        }
        return pa.table(columns)

    def _leaving(
        self, windows: np.ndarray, length: int, n_buckets: int, windows_per_bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows that may occur in another shard, each with a merge bucket determined by its bytes.

        Another shard can contain a window only if it has the anchors of all of its shortest subwindows.
        The minimum anchor is the bucket key.
        """
        first = self._anchor_at[windows]
        last = self._anchor_at[length - self._lengths[0] :][windows]
        candidates = np.flatnonzero(
            self._n_only_here[first] == self._n_only_here[last + 1]
        )
        windows = windows[candidates]
        min_anchors = range_minima(self._ids, first[candidates], last[candidates])
        keys = self._fingerprints[min_anchors]
        n_salts = (self._counts * length // windows_per_bucket + 1)[min_anchors]
        is_hot = n_salts > 1
        keys[is_hot] += (
            fingerprints(uint64_windows(self._text), windows[is_hot], length)
            % n_salts[is_hot]
        )
        return windows, (mix_hashes(keys) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )


def _find_shared_spans(runs: pa.Table, length: int) -> pa.Table:
    """Return ``_SPAN_SCHEMA`` rows for the windows that occur in at least two ``runs``."""
    (text, offsets), (orders, order_offsets) = flatten_bytes(
        runs["bytes"]
    ), flatten_bytes(runs["order"])
    orders = np.split(orders.view(np.int32), order_offsets[1:-1] // 4)
    shared_windows = find_shared_windows(
        text, [order + offset for order, offset in zip(orders, offsets)], length
    )

    starts, snippet_bounds = flatten_lists(runs["starts"].combine_chunks())
    starts = starts + offsets[parent_indices(snippet_bounds)]
    snippet_ids, begins, ends = _merge_windows(np.sort(shared_windows), starts, length)
    shift = (flatten_lists(runs["origins"].combine_chunks())[0] - starts)[snippet_ids]
    digests = runs["digests"].combine_chunks().flatten().take(snippet_ids)
    return pa.table({"digest": digests, "begin": begins + shift, "end": ends + shift})


def _merge_windows(
    windows: np.ndarray, segment_starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted ``windows`` into maximal byte ranges per segment, returning segment ids, begins and ends."""
    segment_ids = np.searchsorted(segment_starts, windows, side="right") - 1
    is_start = run_start_mask(segment_ids) | (np.diff(windows, prepend=0) > length)
    return (
        segment_ids[is_start],
        windows[is_start],
        windows[np.roll(is_start, -1)] + length,
    )
