"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    licenses,
    packing,
    prefix_trie,
    quality,
    repeats,
    resampling,
    token_counts,
    token_files,
    toxicity,
)
from slicewright.llm.arrays import flatten_lists
from slicewright.llm.tasks import map_batches, map_column
from slicewright.llm.tokenizing import tokenizer_path
from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    extend_schema,
    group_batches,
)
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize, scratch_folder
from slicewright.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
END_ID = 2
PASSAGE_WORDS = 51


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality metrics, and flag the documents that pass both the base rules and the host filter."""
    assessed = quality.assess_quality(read_table(spark, tables, "documents"))
    return assessed.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", "host", "host_rate"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for model evaluation."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~_is_holdout())))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "evidence"
    )


def license_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    join = jaccard.ShingleJoin(
        read_table(spark, tables, "documents"),
        jaccard.SimilarityConfig(width=3, percent=90),
    )
    return join.groups().select("doc_id", "n_shingles", "component_id", "kept")


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and count each embedding's neighbours."""
    return embeddings.near_duplicates(
        read_table(spark, tables, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 400-byte passage that occurs more than once, and report what remains of each document.

    ``text`` is the final training text, which also excludes repeats of more than 50 words but under 400 bytes.
    """
    return repeats.build_repeat_report(
        read_table(spark, tables, "documents"), n_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_table(spark, tables, "documents"), tokenizer_path(TOKENIZER)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_table(spark, tables, "documents"), tokenizer_path(RANKS)
    ).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write all token ids to ORC, then read them back to return each document's location and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = read_table(spark, tables, "documents")
    token_files.write_tokens(docs, output_dir, tokenizer_path(TOKENIZER), END_ID)
    return map_column(
        token_files.read_tokens(spark, output_dir),
        "ids",
        _compute_checksums,
        "ids_crc32 long",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into context-length sequences, and return each chunk's sequence and offset."""
    return build_packing_plan(read_table(spark, tables, "documents"))


def importance_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Weight documents by their lexical similarity to the benchmark, and rank the 10% that are sampled."""
    ranked = resampling.rank_documents(
        *(read_table(spark, tables, name) for name in ("documents", "benchmark"))
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def build_trie_report(paths: DataFrame) -> DataFrame:
    """Return the trie nodes for ``paths``, each with a digest of the ids of the conversations that end there."""
    trie = prefix_trie.build_trie(paths)
    digest = F.coalesce(
        "of_runs", F.sha2(F.concat_ws(",", F.col("ends").cast("array<string>")), 256)
    )
    nodes = lookup(
        trie.nodes, _compute_node_digests(trie.end_runs), prefix_trie.NODE_KEY
    )
    return nodes.select(
        *prefix_trie.NODE_KEY,
        "parent_conv_id",
        *prefix_trie.TOTAL_COLUMNS,
        digest.alias("ends_sha256")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with a checksum in place of their token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER), CONTEXT_TOKENS, END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def build_packed_chunks(docs: DataFrame) -> DataFrame:
    """Return the ``build_packing_plan`` columns plus each chunk's ``ids``, for ``packing.assemble_sequences``."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER), CONTEXT_TOKENS, END_ID
    )
    # Packing materializes and shuffles its rows twice, so leave out the token ids and join them back on the row id.
    chunks = materialize(
        chunks.withColumns(
            {"ids_crc32": F.crc32("ids"), "row_no": F.monotonically_increasing_id()}
        )
    )
    ids = chunks.select("row_no", "ids").hint("merge")
    return (
        packing.pack_chunks(chunks.drop("ids"), CONTEXT_TOKENS)
        .join(ids, "row_no")
        .drop("row_no")
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _compute_node_digests(end_runs: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's comma-joined ids. Hashing is sequential, so runs are streamed in order."""
    key_cols = prefix_trie.NODE_KEY
    schema = extend_schema(end_runs.select(key_cols), "of_runs string")

    def hash_groups(batches: Batches) -> Iterator[dict]:
        for key, node_batches in group_batches(batches, key_cols):
            digest = hashlib.sha256()
            for i, ids in enumerate(
                value for batch in node_batches for value in batch["ids"]
            ):
                digest.update(b"," * (i > 0) + ids.as_buffer())
            yield {**dict(zip(key_cols, key)), "of_runs": digest.hexdigest()}

    ids = F.array_join(F.col("ends").cast("array<string>"), ",").alias("ids")
    ordered = (
        end_runs.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, F.col("ends")[0])
        .select(*key_cols, ids)
    )
    return map_batches(
        ordered, lambda batches: rows_to_batches(hash_groups(batches), schema), schema
    )


def _compute_checksums(ids: pa.Array) -> dict:
    values, offsets = flatten_lists(ids)
    return {
        "ids_crc32": [
            zlib.crc32(row) for row in np.split(values.astype("<u4"), offsets[1:-1])
        ]
    }
