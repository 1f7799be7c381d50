"""Test the FM-index against a linear scan, and contamination detection against brute-force n-gram matching."""

import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slicewright.llm import queries
from slicewright.llm.decontamination import (
    SearchConfig,
    find_contamination,
    compute_item_exposure,
    remove_contamination,
    get_uncontaminated_items,
)
from slicewright.llm.fm_index import END, FMIndex, WaveletTree
from slicewright.standard import get_query_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose

WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS item", "2 AS doc_id"
    )


def brute_force(rows: list[tuple], items: list[tuple], ngram_size: int):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall((text or "").encode().lower())
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        matches, hit_positions, matched_ids = (
            list(WORD_PATTERN.finditer((text or "").encode().lower())),
            set(),
            set(),
        )
        words = [match[0] for match in matches]
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        bounds = [
            (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
            for run in runs
        ]
        spans = [
            dict(zip(["first_word", "end_word", "begin", "end"], span))
            for span in bounds
        ]
        yield doc_id, len(words), len(hit_positions), spans, sorted(matched_ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_rank_matches_cumulative_counts(symbols):
    tree = WaveletTree(np.array(symbols))
    sequence = np.array(symbols)
    for symbol in set(symbols):
        expected = (sequence < symbol).sum() + np.append(
            0, np.cumsum(sequence == symbol)
        )
        assert (
            tree.rank(np.arange(len(symbols) + 1), np.full(len(symbols) + 1, symbol))
            == expected
        ).all()
    assert (
        tree.rank(np.argsort(sequence, kind="stable")) == np.arange(len(symbols))
    ).all()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([1, 2, 4]), max_size=70), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(texts, sample_interval):
    symbols = [symbol for text in texts * 2 for symbol in [*text, END]]
    index = FMIndex(np.array(symbols), 5, sample_interval)
    patterns = np.indices((5, 5, 5)).reshape(3, -1).T
    actual = {
        tuple(patterns[pattern_idx]): sorted(index.locate(np.arange(row, row + count)))
        for pattern_idx, row, count in zip(*index.search(patterns))
    }
    expected = defaultdict(list)
    for start, pattern in enumerate(zip(symbols, symbols[1:], symbols[2:])):
        if END not in pattern:
            expected[pattern].append(start)
    assert actual == expected


@pytest.mark.parametrize(
    "search, scale",
    [(SearchConfig(), "spark"), (SearchConfig(4, 257, 1500), "as_if_large")],
)
def test_find_contamination_matches_brute_force(spark, request, search, scale):
    request.getfixturevalue(scale)
    rng = random.Random(0)
    sources = [generate_prose(n, 30) for n in range(12)]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, " ?! "),
        (53, "Two, WORDS"),
        (None, "привет МИР мир"),
        (54, "again and " * 9),
    ]
    items = [
        *enumerate(sources),
        (2, generate_prose(20, 9)),
        (100, sources[3]),
        (3, sources[3]),
        (None, "é"),
        *edge_cases,
    ]

    def sample_excerpt() -> str:
        words = rng.choice(sources).split()
        start = rng.randrange(25)
        return rng.choice([" ", "\n", " - "]).join(
            words[start : start + rng.randrange(1, 16)]
        )

    excerpt_docs = [
        f"{generate_prose(n, 15)} {sample_excerpt()} {sample_excerpt().upper()}{rng.choice(' x')}{generate_prose(-n, 5)}"
        for n in range(100, 220)
    ]
    fragments = [
        " ".join(sources[5].split()[part]) for part in (slice(3), slice(3, 12))
    ]
    rows = edge_case_rows(
        *excerpt_docs,
        *fragments,
        generate_prose(20, 9),
        f"{generate_prose(30, 9000)} {' '.join(sources * 3)}",
    )
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), search
    )
    assert_rows(
        contamination_df.drop("text_key"), brute_force(rows, items, search.width)
    )


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    item = generate_prose(1, 14).rstrip(".,")
    rows = [
        (1, f"Voilà: «  {item}  »."),
        (2, f" {item}\n"),
        (3, None),
        (4, ""),
        (None, "own"),
        (5, f"a {item}"),
    ]
    docs_df = documents(spark, [*rows, rows[-1]])
    cleaned = remove_contamination(docs_df, benchmark(spark, [(1, item)])).toArrow()
    assert cleaned.column_names == docs_df.columns
    expected = [
        (1, "Voilà: «    ».", 14),
        (3, None, None),
        (4, "", 0),
        (None, "own", 3),
        *[(5, "a ", 2)] * 2,
    ]
    assert_rows(cleaned.select(["doc_id", "text", "n_chars"]), expected)


def test_reports_exposure_for_all_items_and_preserves_uncontaminated_items(spark):
    items = [
        (1, generate_prose(1, 14)),
        (1, "red fox"),
        (2, generate_prose(2, 14)),
        (3, None),
        (3, None),
        (None, "Blue whale"),
    ]
    rows = [
        (7, f"{items[0][1]} red fox"),
        (5, "a RED-fox"),
        (5, "a RED-fox"),
        (None, "blue whale"),
        (9, None),
    ]
    benchmark_df = benchmark(spark, items)
    contamination_df = find_contamination(documents(spark, rows), benchmark_df)
    assert_rows(
        compute_item_exposure(contamination_df, benchmark_df),
        [("1", 3, 5), ("2", 0, None), ("3", 0, None), ("", 1, None)],
    )
    assert_rows(
        get_uncontaminated_items(contamination_df, benchmark_df),
        [(*item, 1, 2) for item in items[2:5]],
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    contamination_df = find_contamination(
        documents(spark, edge_case_rows()), benchmark(spark, [])
    )
    assert_rows(
        contamination_df.drop("text_key"), brute_force(edge_case_rows(), [], 10)
    )


def test_benchmark_overlap_query_matches_sql_without_shuffle(spark, sample_tables):
    result = queries.benchmark_overlap(spark, sample_tables)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result, get_query_sql(queries.benchmark_overlap), sample_tables)
    assert not result.where("contaminated").isEmpty()
