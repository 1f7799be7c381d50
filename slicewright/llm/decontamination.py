"""Detect and remove benchmark contamination in a training corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is
an n-gram of ``width`` words from a benchmark item, or the whole item if it is shorter. A word in a
document is a *hit* if it falls within a window match.

Each task splits its input documents into shards and builds an FM-index over each shard's words.
Windows are matched by backward search, located through the sampled suffix array, and merged into
spans. Word matching is exact, and no text is shuffled. The benchmark is measured and broadcast in
blocks of bounded size, with one corpus scan per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import to_list_array, flatten_bytes, concat_ranges
from slicewright.llm.fm_index import END, MAX_SYMBOLS, FMIndex
from slicewright.llm.rows import (
    DOC_KEY,
    left_join_results,
    select_keyed_text,
    text_or_empty,
)
from slicewright.llm.spans import outside, replace_text
from slicewright.llm.tasks import map_column, cache_per_worker, total_bytes
from slicewright.llm.words import split_normalized_words
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize

_SPAN_BOUNDS = ("first_word", "end_word", "begin", "end")
_SPANS_SCHEMA = (
    f"spans array<struct<{', '.join(f'{bound}: long' for bound in _SPAN_BOUNDS)}>>"
)
_READ_BYTES = 2 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Window width in words, plus shard and block sizes that bound memory without affecting the result."""

    width: int = 10
    shard_words: int = 1 << 19
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            min(self.width, self.shard_words, self.block_bytes) < 1
            or self.shard_words + self.width > MAX_SYMBOLS
        ):
            raise ValueError(
                f"all sizes must be positive, and a shard and a window within {MAX_SYMBOLS} words"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_words``, ``n_hit``, contaminated ``spans`` and matched ``items`` per document.

    ``benchmark`` has ``item_id`` and ``text``. A span is a maximal run of hits, covering words
    ``[first_word, end_word)`` and bytes ``[begin, end)``. ``items`` holds distinct ids as sorted strings.
    Rows that share an id form one item, and a null id becomes the empty string. Null and empty texts have no
    words in either input, so an empty benchmark matches nothing. Duplicate documents each get a row. A text
    longer than a shard is searched in overlapping shards, and matches never cross document boundaries.
    """
    block_results = (
        _search_block(select_keyed_text(docs), block, config)
        for block in _partition_benchmark(benchmark, config.block_bytes)
    )
    matches = next(block_results)
    other_matches = [
        materialize(df.where(F.size("spans") > 0).dropDuplicates(DOC_KEY))
        for df in block_results
    ]
    if other_matches:
        matches = _merge_block_results(matches, reduce(DataFrame.union, other_matches))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.select(*DOC_KEY, "n_words", n_hit.alias("n_hit"), "spans", "items")


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove contaminated spans from ``text`` and update ``n_chars`` if that column exists.

    Documents left with only whitespace are dropped. Clean documents, including null texts, are unchanged.
    """
    contaminated = find_contamination(docs, benchmark, config).where(F.col("n_hit") > 0)
    annotated = left_join_results(
        docs, contaminated.select(*DOC_KEY, "spans").dropDuplicates(DOC_KEY)
    )
    annotated = annotated.withColumn("bytes", F.col("row.text").cast("binary"))
    return replace_text(
        annotated, outside(F.col("bytes"), F.col("spans")).cast("string")
    )


def compute_item_exposure(matches: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the count (``n_docs``) and minimum ``doc_id`` of matching documents per benchmark ``item``.

    ``matches`` is the output of ``find_contamination``, so duplicate documents count separately. Counts are
    partially aggregated before the shuffle, so an item can safely match any fraction of the corpus.
    """
    occurrences = matches.select(
        F.explode("items").alias("item"), "doc_id", F.lit(1).alias("n_docs")
    )
    combined = occurrences.unionByName(
        benchmark.select(_item_column()), allowMissingColumns=True
    )
    return combined.groupBy("item").agg(
        F.count("n_docs").alias("n_docs"), F.min("doc_id").alias("doc_id")
    )


def get_uncontaminated_items(matches: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the ``benchmark`` rows whose item matches no document, to fairly evaluate an already trained model."""
    keyed_items = benchmark.select(_item_column(), F.struct("*").alias("row"))
    return (
        lookup(keyed_items, compute_item_exposure(matches, benchmark), ["item"])
        .where(F.col("n_docs") == 0)
        .select("row.*")
    )


def _item_column() -> Column:
    return F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of roughly ``block_bytes`` or less."""
    items = benchmark.select(_item_column(), text_or_empty()).distinct()
    n_blocks = max(math.ceil(total_bytes(items, "text") / block_bytes), 1)
    for block_id in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block_id
        ).toArrow().sort_by("item")


def _search_block(texts: DataFrame, block: pa.Table, config: SearchConfig) -> DataFrame:
    get_index = cache_per_worker(
        texts.sparkSession, block, partial(_WindowIndex, config)
    )
    fields = f"n_words long, {_SPANS_SCHEMA}, items array<string>"
    return map_column(
        texts, "text", lambda batch: get_index().find_in(batch), fields, _READ_BYTES
    )


def _merge_block_results(matches: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Merge the first block's ``matches`` with ``other_matches`` from the remaining blocks."""

    def merge(spans: pa.Array) -> dict:
        bounds = (spans.flatten().field(bound).to_numpy() for bound in _SPAN_BOUNDS)
        return {
            "spans": _merge_spans(
                len(spans), pc.list_parent_indices(spans).to_numpy(), *bounds
            )
        }

    array_columns = ("spans", "items")
    collected = other_matches.groupBy(DOC_KEY).agg(
        *(
            F.flatten(F.collect_list(name)).alias(f"more_{name}")
            for name in array_columns
        )
    )
    merged_columns = {
        name: F.coalesce(F.sort_array(F.array_union(name, f"more_{name}")), name)
        for name in array_columns
    }
    return map_column(
        lookup(matches, collected, DOC_KEY)
        .withColumns(merged_columns)
        .select(matches.columns),
        "spans",
        merge,
        _SPANS_SCHEMA,
    )


class _WindowIndex:
    """A block's distinct windows, stored as one word id matrix per width, with a window-to-items mapping."""

    def __init__(self, config: SearchConfig, items: pa.Table):
        words = split_normalized_words(items["text"])
        item_ids = items["item"].combine_chunks().dictionary_encode()
        self._search = config
        self._vocabulary = words.vocabulary
        self._names = item_ids.dictionary
        n_words = np.diff(words.offsets)
        widths = np.minimum(n_words, config.width)
        self._matrices = []
        pairs = [np.zeros(0, np.int64)]
        n_windows = 0
        for width in np.unique(widths[widths > 0]):
            item_rows = np.flatnonzero(widths == width)
            counts = n_words[item_rows] - width + 1
            all_windows = np.lib.stride_tricks.sliding_window_view(words.ids, width)[
                concat_ranges(words.offsets[item_rows], counts)
            ]
            matrix, window_ids = np.unique(all_windows, axis=0, return_inverse=True)
            pairs.append(
                window_ids + n_windows << 32
                | np.repeat(item_ids.indices.to_numpy()[item_rows], counts)
            )
            self._matrices.append((n_windows, matrix))
            n_windows += len(matrix)
        windows, self._items = _distinct_pairs(np.concatenate(pairs))
        self._item_offsets = np.searchsorted(windows, np.arange(n_windows + 1))

    def find_in(self, texts: pa.Array) -> dict:
        words = split_normalized_words(texts)
        word_to_symbol = (
            pc.index_in(self._vocabulary, words.vocabulary)
            .fill_null(END - 1)
            .to_numpy()
            + 1
        )
        symbols = np.insert(words.ids + 1, words.offsets[1:], END)
        matches = self._occurrences(symbols, len(words.vocabulary) + 1, word_to_symbol)
        positions, windows, widths = np.hstack([np.zeros((3, 0), np.int64), *matches])

        text_ids = (
            np.searchsorted(
                words.offsets + np.arange(len(texts) + 1), positions, side="right"
            )
            - 1
        )
        first = positions - text_ids
        last = positions - text_ids + widths - 1
        first_word = first - words.offsets[text_ids]
        text_offsets = flatten_bytes(texts)[1][text_ids]
        begin = words.first_bytes[first] - text_offsets
        end = (
            words.first_bytes[last]
            + pc.binary_length(words.vocabulary).to_numpy()[words.ids[last]]
            - text_offsets
        )
        return {
            "n_words": np.diff(words.offsets),
            "spans": _merge_spans(
                len(texts), text_ids, first_word, first_word + widths, begin, end
            ),
            "items": self._items_of(len(texts), text_ids, windows),
        }

    def _occurrences(
        self, symbols: np.ndarray, n_symbols: int, word_to_symbol: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matches as (position, window, width) columns. ``word_to_symbol`` is indexed by the block's word ids."""
        stride = self._search.shard_words
        for start in range(0, len(symbols), stride):
            index = FMIndex(
                np.append(
                    symbols[start : start + stride + self._search.width - 1], END
                ),
                n_symbols,
            )
            for first_window, matrix in self._matrices:
                matched, rows, counts = index.search(word_to_symbol[matrix])
                positions = index.locate(concat_ranges(rows, counts))
                windows = np.repeat(matched + first_window, counts)
                yield np.stack(
                    [
                        start + positions,
                        windows,
                        np.full_like(positions, matrix.shape[1]),
                    ]
                )[:, positions < stride]

    def _items_of(
        self, n_texts: int, text_ids: np.ndarray, windows: np.ndarray
    ) -> pa.Array:
        text_ids, windows = _distinct_pairs(text_ids << 32 | windows)
        counts = self._item_offsets[windows + 1] - self._item_offsets[windows]
        items = self._items[concat_ranges(self._item_offsets[windows], counts)]
        text_ids, items = _distinct_pairs(np.repeat(text_ids, counts) << 32 | items)
        return to_list_array(
            self._names.take(items), np.searchsorted(text_ids, np.arange(n_texts + 1))
        )


def _distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(packed), 1 << 32)


def _merge_spans(n_texts: int, text_ids: np.ndarray, *bounds: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent spans within each text. ``bounds`` are in ``_SPAN_BOUNDS`` order."""
    order = np.lexsort([bounds[0], text_ids])
    text_ids, first_word, end_word, begin, end = (
        column[order] for column in (text_ids, *bounds)
    )
    running_end = np.maximum.accumulate(text_ids << 32 | end_word)
    starts = np.flatnonzero(
        (text_ids << 32 | first_word) > np.append(-1, running_end)[:-1]
    )
    max_per_span = partial(np.maximum.reduceat, indices=starts)
    spans = pa.StructArray.from_arrays(
        [first_word[starts], max_per_span(end_word), begin[starts], max_per_span(end)],
        _SPAN_BOUNDS,
    )
    return to_list_array(
        spans, np.searchsorted(text_ids[starts], np.arange(n_texts + 1))
    )
