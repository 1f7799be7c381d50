"""Test that segmented greedy packing and JSON scanning match a sequential pass for any split points."""

import json
from functools import reduce
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slicewright.operators import greedy, json_boundaries
from slicewright.operators.json_boundaries import (
    ScanCursor,
    parse_boundary_element,
    scan_piece,
    stream_boundary_element,
)
from slicewright.operators.json_tokens import Tokens
from tests import awkward, plain

thorough_settings = settings(max_examples=1000, deadline=None, database=None)


def cut(data, sequence):
    split_points = sorted(
        data.draw(st.lists(st.integers(0, len(sequence)), max_size=8))
    )
    return [
        sequence[start:end]
        for start, end in pairwise([0, *split_points, len(sequence)])
    ]


def combine_in_random_order(data, combine, summaries):
    if len(summaries) == 1:
        return summaries[0]
    split_point = data.draw(st.integers(1, len(summaries) - 1))
    halves = summaries[:split_point], summaries[split_point:]
    return combine(*(combine_in_random_order(data, combine, half) for half in halves))


@thorough_settings
@given(
    st.lists(st.integers(0, 9) | st.just(50), max_size=60),
    st.integers(0, 80),
    st.integers(0, 12),
    st.integers(0, 10),
    st.data(),
)
def test_segmented_packing_matches_sequential_packing(
    sizes, max_bytes, max_items, reserved_bytes, data
):
    limits = max_items or greedy.UNLIMITED, (
        max_bytes - reserved_bytes if max_bytes else greedy.UNLIMITED
    )
    segments = cut(data, np.array(sizes, np.int64))
    summaries = [
        greedy.INITIAL_STATE,
        *(greedy.summarize(segment, *limits) for segment in segments),
    ]
    assignments = []
    for n, segment in enumerate(segments):
        state = greedy.Fill.at(
            combine_in_random_order(data, greedy.combine, summaries[: n + 1])
        )
        ranges = state.add(greedy.sizes_to_offsets(segment), 0, len(segment), *limits)
        assignments += [
            (part_id, pos + i)
            for start, end, part_id, pos, _ in ranges
            for i in range(end - start)
        ]

    expected_parts = plain.partition_records(
        sizes, max_bytes, max_items, reserved_bytes, size=int
    )
    assert assignments == [
        (n, pos) for n, part in enumerate(expected_parts) for pos in range(len(part))
    ]


def test_summary_size_is_bounded_by_limit_not_input_size():
    segments = np.full((50, 10_000), 7)
    summary = reduce(
        greedy.combine, (greedy.summarize(s, greedy.UNLIMITED, 700) for s in segments)
    )
    assert len(summary) <= 102


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\[]{}, \né😀', max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('k"\\]', max_size=2), children),
    max_leaves=8,
)
json_texts = st.builds(
    lambda values, indent: json.dumps(values, indent=indent, ensure_ascii=False),
    st.lists(json_values, max_size=6),
    st.sampled_from([None, 1]),
)


@st.composite
def damaged_json_texts(draw):
    text = draw(json_texts)
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset]
        + draw(st.text('"\\[]{},: 1e', max_size=2))
        + text[offset + draw(st.integers(0, 2)) :]
    )


@thorough_settings
@given(
    json_texts | damaged_json_texts() | st.sampled_from(awkward.JSON_FILES), st.data()
)
def test_chunked_json_scan_matches_full_parse(text, data):
    chunks = [chunk.encode() for chunk in cut(data, text)]
    summaries = [
        json_boundaries.EMPTY_SUMMARY,
        *(json_boundaries.summarize([chunk]) for chunk in chunks),
    ]
    scan_results = []
    for n, chunk in enumerate(chunks):
        state = combine_in_random_order(
            data, json_boundaries.combine, summaries[: n + 1]
        )
        scan_results.append(scan_piece(chunk, ScanCursor(*state[0].tolist()))[0])

    def collect_field(name):
        return [result[name] for result in scan_results if result.get(name)]

    if collect_field("end"):
        for item_no, fragments in plain.groups(
            sum(collect_field("edges"), []), itemgetter("item_no")
        ).items():
            raw = [fragment["raw"] for fragment in fragments]
            parser_results = stream_boundary_element(
                raw, item_no, True
            ), parse_boundary_element(b"".join(raw), item_no)
            scan_results.append(parser_results[data.draw(st.booleans())])

    status, elements, n_bytes = plain.parse_json_array(text)
    assert (status == "INVALID_PARAMETER") == bool(
        collect_field("stray") or not collect_field("opens")
    )
    if status == "IO_OPERATION_FAILED":
        assert collect_field("malformed") or not collect_field("end")
    elif status == "OK":
        runs = sorted(
            (result for result in scan_results if "text" in result),
            key=itemgetter("first_item"),
        )
        start_indices = accumulate((len(run["sizes"]) for run in runs), initial=0)
        assert (collect_field("malformed"), collect_field("end")) == ([], [n_bytes])
        assert all(
            run["first_item"] == start for run, start in zip(runs, start_indices)
        )
        assert b"".join(run["text"] for run in runs).decode() == plain.join_lines(
            elements
        )


@thorough_settings
@given(json_texts.filter(json.loads), st.data())
def test_counts_items_across_chunks(text, data):
    chunks = filter(len, cut(data, text.encode()))
    assert json_boundaries.count_items(chunks) == len(json.loads(text))


def extract_numbers(value, path: tuple[str, ...] = ()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from extract_numbers(child, (*path, str(key)))
    elif path and type(value) in (int, float):
        yield ".".join(path), float(value)


json_token_sequences = st.lists(
    st.sampled_from([*"[]{},:1 ", '"k"', '"k":', "-2e999", "true"]), max_size=9
).map("".join)


@thorough_settings
@given(
    st.lists(
        json_texts
        | damaged_json_texts()
        | json_token_sequences
        | st.sampled_from(awkward.POLL_BODIES),
        min_size=1,
    )
)
def test_tokenizer_validation_and_flattening_match_json_parser(texts):
    tokens = Tokens.of(pa.array(texts, pa.string()))
    parsed = list(map(plain.strict_json, texts))
    containers = [value if isinstance(value, dict | list) else None for value in parsed]
    assert tokens.well_formed.tolist() == [
        container is not None for container in containers
    ]
    actual = [
        row
        for level in tokens.numbers()
        for row in zip(*(column.tolist() for column in level))
    ]
    assert sorted(actual) == sorted(
        (n, *number)
        for n, value in enumerate(parsed)
        for number in extract_numbers(value)
    )
