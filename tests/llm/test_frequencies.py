"""Test corpus-wide feature counts with direct and multi-level shuffle routing."""

from collections import Counter

import numpy as np
import pytest

from slicewright.llm import frequencies
from slicewright.llm.arrays import to_list_array, mix_hashes
from slicewright.llm.frequencies import Features, map_with_counts
from slicewright.llm.words import Words
from tests.compare import assert_rows
from tests.llm.corpus import generate_prose


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_counts_are_exact_for_any_number_of_shuffle_levels(spark, monkeypatch, fan_out):
    for name, value in {
        "_FAN_OUT": fan_out,
        "_BLOCK_BYTES": 2000,
        "_BUCKET_HASHES": 300,
    }.items():
        monkeypatch.setattr(frequencies, name, value)
    rows = [
        (n, f"everywhere {generate_prose(n % 150, n % 70)}") for n in range(200)
    ] + [(-1, "")]

    def extract_features(texts) -> Features:
        words = Words.of(texts)
        return Features.of(words.shingle_hashes(1)[1], words.offsets)

    def attach_counts(block, features: Features, counts: np.ndarray) -> dict:
        return {
            "doc_id": block["doc_id"],
            "counts": to_list_array(counts[features.occurrences], features.places),
        }

    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    word_counts = Counter(word for _, text in rows for word in text.split())
    expected = [
        (doc_id, [word_counts[word] for word in text.split()]) for doc_id, text in rows
    ]
    assert_rows(
        map_with_counts(
            docs_df,
            extract_features,
            attach_counts,
            "doc_id long, counts array<long>",
            1 / 6,
        ),
        expected,
    )


@pytest.mark.parametrize("n_buckets", [10**3, 10**5, 10**7])
def test_shuffle_rows_per_block_stay_bounded_as_corpus_grows(n_buckets):
    hashes = np.sort(mix_hashes(np.arange(300_000, dtype=np.uint64)))
    assert (
        len(
            frequencies._ShuffleRouting.to(n_buckets).requests(
                0, 0, hashes, np.ones(len(hashes))
            )
        )
        <= 1024
    )
