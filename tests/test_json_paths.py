"""Test flattening JSON numbers by path, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

import pytest

from slicewright.operators import json_paths
from slicewright.plans.metrics.polls import metrics_flatten

# All documents are synthetic test data; the invalid ones are intentional.
VALID_DOCUMENTS = [
    '{"a": 1, "b": "2", "c": [true, null, -1, {"d": 2.5e-3}, [], {}, "x", false]}',
    '{"a": {"x": 1}, "b": 2, "a": {"y": 3}, "b": null, "\\u0063": 4, "c": 5, "C": 6}',
    '{"s": "{\\"no\\": 1}", "t": "[2]", "u": "NaN", "v\\"" : 3, "w": "\\\\", "7": 8, "x": ":"}',
    ' [[1, [2, {"": {"": 3}}]], {"a.b": 4, "a": {"b": 5}}]\n',
    '{"n": {"huge": 1e999, "tiny": 1e-999, "long": 1'
    + "0" * 40
    + ', "exact": 0.1'
    + "2" * 1500
    + "}}",
    '{"負荷": {"😀": {"\\ud83d\\ude00x": 1, "\\n": 2}}}',
    "[" * json_paths.DEFAULT_LEVELS + "1" + "]" * json_paths.DEFAULT_LEVELS,
    '{"padding": "' + "x" * 60_000 + '", "n": 1}',
]
INVALID_DOCUMENTS = [
    None,
    "",
    "7",
    '"[1]"',
    "[1,]",
    "[01]",
    "[1] 2",
    "[1],[2]",
    "{'a': 1}",
    "[NaN]",
    '{"a": [1',
    "[1}",
    "[-]",
]
DOCUMENTS_EXCEEDING_PLAN_LIMITS = [
    "[" * (json_paths.DEFAULT_LEVELS + 1) + "1" + "]" * (json_paths.DEFAULT_LEVELS + 1),
    '{"top": 1, "deep": ' + "[" * 1200 + "2" + "]" * 1200 + "}",
    '{"' + "k" * 60_000 + '": 1}',
]


def generate_random_document(rng: random.Random, max_depth: int) -> str:
    if not max_depth or rng.random() < 0.2:
        return rng.choice(["0", "-1", "2.5", "3E+2", '"4"', '"]"', "true", "null"])
    members = [
        generate_random_document(rng, max_depth - 1) for _ in range(rng.randrange(4))
    ]
    if rng.random() < 0.5:
        return f"[{', '.join(members)}]"
    return (
        "{" + ",".join(f'"{rng.choice("ab1")}" :{member}' for member in members) + "}"
    )


def count_expected_numbers(documents: list[str]) -> Counter:
    counts = Counter()
    stack = [
        (doc_id, (), json.loads(text))
        for doc_id, text in enumerate(documents)
        if text not in INVALID_DOCUMENTS
    ]
    while stack:
        doc_id, path, value = stack.pop()
        if isinstance(value, dict | list):
            members = value.items() if isinstance(value, dict) else enumerate(value)
            stack += [(doc_id, (*path, str(key)), member) for key, member in members]
        elif path and type(value) in (int, float):
            counts[doc_id, ".".join(path), float(value)] += 1
    return counts


def numbers(spark, documents: list[str], **options) -> Counter:
    df = spark.createDataFrame(list(enumerate(documents)), "text long, body string")
    return Counter(
        map(tuple, json_paths.flatten_json_numbers(df, "body", **options).collect())
    )


@pytest.mark.parametrize("levels", [1, json_paths.DEFAULT_LEVELS])
def test_extracts_all_numbers_regardless_of_planned_depth(spark, levels):
    rng = random.Random(0)
    documents = [
        *VALID_DOCUMENTS,
        *INVALID_DOCUMENTS,
        *DOCUMENTS_EXCEEDING_PLAN_LIMITS,
        *(generate_random_document(rng, 8) for _ in range(300)),
    ]
    assert numbers(spark, documents, levels=levels) == count_expected_numbers(documents)


def test_only_documents_exceeding_plan_limits_fall_back_to_python(spark, monkeypatch):
    original_scan = json_paths._scanned
    fallback_documents = []

    def spy_scan(documents_df):
        fallback_documents.extend(row.text for row in documents_df.collect())
        return original_scan(documents_df)

    monkeypatch.setattr(json_paths, "_scanned", spy_scan)
    numbers(
        spark, [*VALID_DOCUMENTS, *INVALID_DOCUMENTS, *DOCUMENTS_EXCEEDING_PLAN_LIMITS]
    )
    assert sorted(fallback_documents) == sorted(DOCUMENTS_EXCEEDING_PLAN_LIMITS)


def test_polls_table_is_scanned_once(spark, sample_tables):
    readings_df = metrics_flatten(spark, sample_tables)
    assert readings_df.collect()
    final_plan = (
        readings_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1
