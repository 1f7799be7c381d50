"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the third drops duplicate rows. Empty input produces
empty output at every stage. Every stage processes the full text without truncation. Near-duplicate
removal keeps the document with the lowest id.
"""

from pyspark.sql import DataFrame, SparkSession

from slicewright.llm import jaccard, quality, queries, repeats, toxicity
from slicewright.scratch import materialize
from slicewright.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts that are mostly low quality."""
    return quality.drop_low_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with any passage classified as toxic, using the labelled examples in ``sf_dir``."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit(examples, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% Jaccard similarity on five-word shingles, keeping the first."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, percent=80)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and drop documents left empty."""
    return repeats.remove_repeats(docs, n_words=queries.PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids, into context-length sequences."""
    return queries.build_packed_chunks(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
