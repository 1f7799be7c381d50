"""Test suffix arrays against naive sorting, and passage deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slicewright.llm import queries, suffix_arrays
from slicewright.llm.anchors import Anchors
from slicewright.llm.repeats import build_repeat_report, remove_repeats
from tests.compare import assert_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose, read_stored_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 11]), min_size=1
).map(b"".join)


def brute_force(rows: list[tuple], length: int):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = False
        runs = [
            list(run)
            for is_retained, run in groupby(
                range(len(text)), keep_mask.tolist().__getitem__
            )
            if not is_retained
        ]
        spans = [{"begin": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


@settings(deadline=None)
@given(repetitive_bytes, st.integers(4, 70))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_arrays.suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert suffix_arrays.lcp_array(data, order, depth).tolist() == expected


def test_merge_finds_windows_shared_across_sorted_runs(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_SEARCH_BYTES", 50)
    text = bytes(random.Random(0).choices(b"\0 \xff", k=2000))
    parts = [{text[i : i + 7]: i for i in range(start, 1994, 5)} for start in range(5)]
    runs = [np.array([i for _, i in sorted(part.items())]) for part in parts]
    shared_offsets = {
        i
        for part in parts
        for window, i in part.items()
        if sum(window in other for other in parts) > 1
    }
    assert (
        set(suffix_arrays.find_shared_windows(np.frombuffer(text, np.uint8), runs, 7))
        == shared_offsets
    )


@settings(deadline=None)
@given(st.lists(repetitive_bytes, min_size=1, max_size=4), st.integers(16, 25))
def test_equal_windows_have_equal_anchors(texts, length):
    joined = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    anchors = Anchors.of(np.frombuffer(joined, np.uint8), offsets, length)
    offset_hashes = [
        (i, anchor_hash)
        for anchor_hash, _, start, n in zip(*anchors)
        for i in range(start, start + n)
    ]
    assert [i for i, _ in offset_hashes] == [
        i for a, b in pairwise(offsets) for i in range(a, b - length + 1)
    ]
    window_hashes = {
        (joined[i : i + length], anchor_hash) for i, anchor_hash in offset_hashes
    }
    assert len(window_hashes) == len(dict(window_hashes))


@pytest.mark.parametrize(
    "length, shard_bytes, scale", [(400, 1 << 19, "spark"), (41, 1500, "as_if_large")]
)
def test_removed_bytes_match_repeated_windows(
    spark, request, length, shard_bytes, scale
):
    request.getfixturevalue(scale)
    rng = random.Random(1)
    source = generate_prose(1, 1500)
    excerpts = [
        source[
            (start := rng.randrange(len(source))) : start + rng.randrange(3 * length)
        ]
        for _ in range(150)
    ]
    digits = "".join(rng.choices("0123456789", k=3 * length))
    at_threshold = digits[:length]
    below_threshold = digits[length : 2 * length - 1]
    split_passage = digits[-length:]
    boundary_cases = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        split_passage,
        split_passage[:9],
        split_passage[9:],
    ]
    boilerplate_texts = [
        f"{generate_prose(n, 10)} {generate_prose(2, 90)} {generate_prose(-n - 500, 10)}"
        for n in range(10, 70)
    ]
    rows = edge_case_rows(
        *excerpts,
        *boundary_cases,
        *boilerplate_texts,
        source,
        f"{generate_prose(3, 12_000)} {generate_prose(4, 5)} {generate_prose(3, 100)}",
    )
    assert_rows(
        build_repeat_report(documents(spark, rows), length, shard_bytes),
        brute_force(rows, length),
    )


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_prose(1, 30)
    rows = [
        (1, f"aé{passage}語b"),
        (2, f"cũ{passage}誘d"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
        (None, "own"),
    ]
    docs = documents(spark, rows)
    result = remove_repeats(docs, 100).toArrow()
    assert result.column_names == docs.columns
    expected = [
        (1, "ab", 2),
        (2, "cd", 2),
        (4, None, None),
        (5, "", 0),
        (None, "own", 3),
    ]
    assert_rows(result.select(["doc_id", "text", "n_chars"]), expected)


def test_word_threshold_applies_to_text_output_but_not_byte_output(spark):
    short_passage = " ".join(f"w{n}" for n in range(51))
    long_passage = generate_prose(1, 100)
    passages = [
        short_passage,
        long_passage,
        f"{short_passage} {long_passage}",
        short_passage.rpartition(" ")[0],
    ]
    rows = list(
        enumerate(
            template.format(passage)
            for passage in passages
            for template in ("<{}>", "({})")
        )
    )
    rows = [(n, text.translate(dict.fromkeys(b"<>()", str(n)))) for n, text in rows] + [
        (8, None),
        (None, ""),
    ]
    expected_texts = [f"{n}{n}" for n in range(6)] + [
        text or "" for _, text in rows[6:]
    ]
    expected = [
        (*row, text) for row, text in zip(brute_force(rows, 400), expected_texts)
    ]
    assert_rows(build_repeat_report(documents(spark, rows), n_words=51), expected)


def test_empty_input_produces_empty_report(spark):
    assert build_repeat_report(documents(spark, []), n_words=51).isEmpty()


def test_repeated_passages_query(spark, sample_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_stored_rows(sample_tables), 400
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_tables).drop("text"), expected)
