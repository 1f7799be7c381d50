"""Exact token counts, with very large documents tokenized in parallel as overlapping chunks.

Adjacent chunks are merged at a token boundary that both encodings share, away from the ends of their
overlap. That boundary is stable: the left chunk matches the full-text encoding up to it, because
pre-tokenization looks ahead by less than the tokenizer's margin, and the right chunk matches from it
onward, because pre-tokenization has no lookbehind. If an overlap has no such boundary, for example
inside a very long word, the document is retried with wider overlaps.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewright.llm.rows import DOC_KEY, select_keyed_text
from slicewright.llm.tasks import map_column, get_partition_count
from slicewright.llm.tokenizing import broadcast_tokenizer
from slicewright.operators.batches import flat_map_rows
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize, measured

_OVERLAP_GROWTH_FACTOR = 8
_TASK_BYTES = 4 << 20
_CHUNK_SCHEMA = "doc_id long, text_key long, start long, last boolean"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each document.

    The count matches the tokenizer library's count for the full text, without adding special tokens,
    regardless of chunk size or overlap. A null or empty text has 0 tokens, and duplicate rows are
    counted separately.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = select_keyed_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_long = F.col("n_bytes") > chunk_chars + overlap_chars

    def count_unchunked(column: pa.Array) -> dict:
        return {"n_tokens": get_tokenizer().encode(column).value_lengths()}

    short_df = map_column(
        texts.where(~is_long).drop("text_key"), "text", count_unchunked, "n_tokens long"
    )
    short_df = short_df.withColumn("n_chunks", F.lit(1).cast("long"))
    pending = long_df = texts.where(is_long)
    long_sizes, remaining = measured(
        long_df.drop("text"), materialize, n_bytes=F.sum("n_bytes")
    )

    counts = []
    while remaining["n_bytes"]:
        n_partitions = get_partition_count(
            docs.sparkSession, remaining["n_bytes"], _TASK_BYTES
        )
        chunks = _chunk_texts(pending, chunk_chars, overlap_chars).repartition(
            n_partitions, *DOC_KEY, "start"
        )
        encoded = _tokenize_chunks(
            chunks.dropDuplicates([*DOC_KEY, "start"]),
            get_tokenizer,
            chunk_chars,
            overlap_chars,
        )
        unaligned_size = F.sum(
            F.when(~F.col("aligned"), F.col("n_chunks") * chunk_chars)
        )
        merged, remaining = measured(
            _merge_chunk_counts(encoded), materialize, n_bytes=unaligned_size
        )
        counts.append(merged.where("aligned"))
        if remaining["n_bytes"]:
            pending = lookup(
                long_df,
                merged.where(~F.col("aligned")).select(DOC_KEY),
                DOC_KEY,
                "inner",
            )
            overlap_chars *= _OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)
    if not counts:
        return short_df
    return short_df.unionByName(
        lookup(long_sizes, reduce(DataFrame.union, counts), DOC_KEY).select(
            short_df.columns
        )
    )


def _chunk_texts(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every ``stride`` characters and overlap by ``overlap``."""

    def split_into_chunks(row: dict):
        starts = range(0, max(len(row["text"]) - overlap, 1), stride)
        for start in starts:
            text = row["text"][start : start + stride + overlap]
            yield {**row, "start": start, "last": start == starts[-1], "text": text}

    sanitized = texts.select(*DOC_KEY, F.make_valid_utf8("text").alias("text"))
    return flat_map_rows(sanitized, split_into_chunks, f"{_CHUNK_SCHEMA}, text string")


def _tokenize_chunks(
    chunks: DataFrame, get_tokenizer: Callable, stride: int, overlap: int
) -> DataFrame:
    """Tokenize each chunk and map the stable boundaries in both overlaps to their preceding token counts."""

    def tokenize_chunk(row: dict):
        boundaries = get_tokenizer().boundaries(row.pop("text"))
        margin = get_tokenizer().margin

        def find_stable_boundaries(start: int) -> dict:
            is_stable = (boundaries.places >= start + margin) & (
                boundaries.places <= start + overlap - margin
            )
            positions = boundaries.places[is_stable] + row["start"]
            return dict(
                zip(positions.tolist(), boundaries.tokens_before[is_stable].tolist())
            )

        yield {
            **row,
            "head": find_stable_boundaries(0),
            "tail": find_stable_boundaries(stride),
            "n_tokens": boundaries.n_tokens,
        }

    return flat_map_rows(
        chunks,
        tokenize_chunk,
        f"{_CHUNK_SCHEMA}, head map<long,long>, tail map<long,long>, n_tokens long",
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts per document. ``n_tokens`` is valid only if all overlaps are ``aligned``."""
    with_next = chunks.withColumn(
        "next", F.lead("head").over(Window.partitionBy(*DOC_KEY).orderBy("start"))
    )
    boundary = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    tokens_before_next = F.try_element_at("tail", boundary) - F.try_element_at(
        "next", boundary
    )
    chunk_tokens = F.when(F.col("last"), F.col("n_tokens")).otherwise(
        tokens_before_next
    )
    return with_next.groupBy(DOC_KEY).agg(
        F.bool_and(chunk_tokens.isNotNull()).alias("aligned"),
        F.sum(chunk_tokens).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
    )
