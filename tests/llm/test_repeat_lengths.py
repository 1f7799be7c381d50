"""Test repeat detection with multiple window lengths in one search against brute-force window counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slicewright.llm.arrays import range_minima
from slicewright.llm.repeats import find_spans_by_length
from slicewright.llm.suffix_arrays import suffix_array

COLUMNS = {"short": 20, "near": 23, "long": 90}


def brute_force_spans(texts: list[str], length: int) -> list[list[tuple]]:
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans_by_doc = []
    for doc_windows in windows:
        spans = []
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        spans_by_doc.append(spans)
    return spans_by_doc


@pytest.mark.parametrize("shard_bytes", [1000, 1 << 19])
def test_multi_length_search_matches_independent_searches(spark, shard_bytes):
    rng = np.random.default_rng(shard_bytes)

    def generate_letters(n: int) -> str:
        return "".join(rng.choice(list("abcdefgh"), n))

    source = generate_letters(1500)
    boilerplate = generate_letters(95)
    excerpts = [
        source[start : start + rng.integers(10, 200)]
        for start in rng.integers(1400, size=60)
    ]
    texts = [
        generate_letters(3 * n) + excerpt + generate_letters(9) + boilerplate * (n % 2)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        "",
        generate_letters(3000),
        "ab" * 400,
        "x" * 90,
        "y" * 91,
        texts[0],
        texts[1][:145],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results_by_id = {
        row.doc_id: row
        for row in find_spans_by_length(docs, COLUMNS, shard_bytes).collect()
    }
    for name, length in COLUMNS.items():
        spans = [
            list(map(tuple, results_by_id[n][name])) if n in results_by_id else []
            for n in range(len(texts))
        ]
        assert spans == brute_force_spans(texts, length)


def test_suffix_array_sorts_full_size_shard():
    rng = np.random.default_rng(0)
    text = np.tile(rng.choice(np.array([0, 1, 255], np.uint8), 3000), 200)
    text[rng.integers(len(text), size=2000)] = 7
    order = suffix_array(text, 400).tolist()
    data = text.tobytes()
    assert sorted(order) == list(range(len(text)))
    assert all(data[a : a + 400] <= data[b : b + 400] for a, b in zip(order, order[1:]))


@settings(deadline=None)
@given(st.lists(st.integers(0, 99), min_size=1, max_size=20))
def test_range_minima(values):
    starts, ends = np.triu_indices(len(values))
    expected = [min(values[start : end + 1]) for start, end in zip(starts, ends)]
    assert range_minima(np.array(values), starts, ends).tolist() == expected
