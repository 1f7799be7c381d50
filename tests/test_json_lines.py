"""Test JSON Lines partitioning and streaming ingestion of metrics documents from folders."""

import gzip
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from slicewright.functions.json_text import is_value
from slicewright.plans.metrics.polls import (
    TYPED_COLUMNS,
    blocked_warnings,
    classify_bodies,
    ingest_polls,
)
from slicewright.plans.partitioning.json_files import partition_json
from slicewright.plans.partitioning.json_lines import partition_json_lines
from slicewright.sources.json_lines import read_validated_lines, read_documents
from slicewright.sources.tables import read_table
from slicewright.streaming.metric_folders import MetricsStore
from tests import awkward, expected, plain
from tests.compare import assert_rows, read_file_tree, local, put, collect_rows

DEEPLY_NESTED_JSON = "[" * 1200 + '{"k": [1, "]"]}' + "]" * 1200
VALID_JSON_LINES = [
    *(element.replace("\n", " ") for element in awkward.JSON_ELEMENTS),
    DEEPLY_NESTED_JSON,
    f'{{"{"k" * 60_000}":1}}',
]
# Synthetic, deliberately malformed lines.
MALFORMED_JSON_LINES = [
    "1,2",
    "1] [2",
    "{}{}",
    "01",
    "1.",
    "NaN",
    "'a'",
    '"a\tb"',
    '"\\x"',
    "[1,]",
    "tru",
    "\f",
]


def test_is_value_distinguishes_valid_from_malformed_json_at_any_depth(spark):
    rng = Random(0)
    tokens = [
        *"[[]]{}},,::",
        '"k"',
        '"k":',
        "1",
        "-0.5e3",
        "null",
        " ",
        '"',
        "e",
        "[]",
        '{"a":1}',
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)]
    texts += ["[" * 1001 + text + "]" * 1001 for text in texts[:400]]
    actual_df = spark.createDataFrame(zip([*texts, None]), "text string").select(
        "text", is_value(F.col("text"))
    )

    def is_valid_json(text: str) -> bool:
        return plain.strict_json(text) is not None or text.strip() == "null"

    assert_rows(
        actual_df, [*((text, is_valid_json(text)) for text in texts), (None, False)]
    )


def test_json_lines_output_matches_equivalent_array_output(spark, tmp_path):
    sources = {
        partition_json: f"[{','.join(VALID_JSON_LINES)}]",
        partition_json_lines: "\n".join(VALID_JSON_LINES),
    }
    array_result, lines_result = (
        job(
            spark,
            put(tmp_path / job.__name__ / "a", text),
            str(tmp_path / "out"),
            size=1,
            unit="KB",
            max_items=9,
        )
        for job, text in sources.items()
    )
    assert (
        read_file_tree(f"{lines_result.partitions.folder}/files")
        == read_file_tree(f"{array_result.folder}/files")
        != {}
    )


def test_preserves_line_numbers_across_splits_and_quarantines_malformed_lines(
    spark, tmp_path, either_scale
):
    rng = Random(1)
    short_lines = [
        line
        for line in [*VALID_JSON_LINES, *MALFORMED_JSON_LINES, "", " \t"]
        if len(line) < 500
    ]
    lines = [
        *rng.choices(short_lines, k=400),
        DEEPLY_NESTED_JSON,
        DEEPLY_NESTED_JSON[1:],
        f"{DEEPLY_NESTED_JSON},",
    ]
    mixed_content = (
        "\ufeff" + "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines)
    ).encode() + b'"\xff"'
    files = {"a [1] 100%": mixed_content, "in/b": b"x\n\nnull\n", "empty": b""}
    for name, content in {
        **files,
        "c.gz": gzip.compress(b"1\n2"),
        "_SUCCESS": b"x",
    }.items():
        put(tmp_path / "source" / name, content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    try:
        result = partition_json_lines(
            spark, str(tmp_path / "source"), str(tmp_path / "out"), size=1, unit="KB"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    files["c.gz"] = b"1\n2"
    expected_rows = [
        (name, *line)
        for name, content in files.items()
        for line in plain.parse_json_lines(content, 1024)
    ]
    assert_rows(result.lines, expected_rows)
    lines_by_file = {
        name: plain.decode_lines(content.removeprefix("\ufeff".encode()))
        for name, content in files.items()
    }
    assert_rows(
        result.partitions.rejected,
        [
            (name, n, lines_by_file[name][n])
            for name, n, _, element, _ in expected_rows
            if not element
        ],
    )
    expected_totals = [
        (name, sum(row[0] == name and row[2] == "ok" for row in expected_rows))
        for name in files
    ]
    assert_rows(
        result.partitions.totals().select("file", "total_items"), expected_totals
    )


def test_invalid_arguments_raise_before_writing_output(spark, tmp_path):
    for error_type, size_limit in (ValueError, 0), (FileNotFoundError, 1):
        with pytest.raises(error_type):
            partition_json_lines(
                spark, str(tmp_path / "missing"), str(tmp_path / "out"), size=size_limit
            )
    assert not list(tmp_path.iterdir())


def test_scan_plans_have_no_python_udfs_or_shuffles(spark, tmp_path):
    put(tmp_path / "a", "1")
    for df in read_validated_lines(spark, str(tmp_path)), classify_bodies(
        read_documents(spark, str(tmp_path))
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_folder_ingestion_matches_poll_table_ingestion(spark, sample_tables, tmp_path):
    polls_df = (
        read_table(spark, sample_tables, "metric_polls")
        .where("endpoint = 'all' AND trim(body) != ''")
        .distinct()
    )
    polls_df = polls_df.withColumn("body", F.translate("body", "\r\n", "  "))
    for poll in polls_df.collect():
        put(tmp_path / "in" / str(poll.node_id) / f"{poll.poll_id}.json", poll.body)
    store = MetricsStore(spark, str(tmp_path / "store"), max_blocked=0)
    store.follow(
        str(tmp_path / "in"), files_per_batch=polls_df.count() // 2 + 1
    ).awaitTermination()

    batch_result = ingest_polls(polls_df, str(tmp_path / "load"))
    node_col = F.col("node_id").cast("string")
    assert_rows(
        store.documents().drop("file"),
        collect_rows(batch_result.accepted.select(node_col, *TYPED_COLUMNS)),
    )
    assert_rows(
        store.quarantine().drop("file"),
        collect_rows(batch_result.quarantine.select(node_col, "status", "body")),
    )
    expected_warnings = collect_rows(
        blocked_warnings(
            polls_df.join(batch_result.accepted, "poll_id", "semi"), 0
        ).select(node_col, "blocked")
    )
    assert expected_warnings
    assert_rows(store.warnings().select("node", "blocked"), expected_warnings)


def test_status_updates_per_batch_and_is_idempotent_on_replay(spark, tmp_path):
    def build_document(timestamp, n_blocked, heap) -> str:
        return json.dumps(
            {
                "timestamp": timestamp,
                "threads": {"states": {"BLOCKED": n_blocked}},
                "memory": {"heap": heap},
            }
        )

    first_batch = [
        build_document(9, 6, {"used": 1}),
        build_document(9, 6, {"used": 1}),
        build_document(0, 9, {}),
        "[]",
        "{",
        build_document(3, 7, 5),
    ]
    second_batch = [
        build_document(9, 6, {"used": "2"}),
        build_document(2, 6.0, {}),
        build_document(1 << 63, 9, {}),
        f"{first_batch[0]} x",
    ]
    store = MetricsStore(spark, str(tmp_path / "store"))
    folder = tmp_path / "in [a] é"
    ingested_bodies = []
    for batch_id, bodies in enumerate([first_batch, second_batch]):
        put(folder / "node a" / f"{batch_id}.json", "\n \t\n".join(bodies))
        store.follow(str(folder)).awaitTermination()
        ingested_bodies += bodies
        assert_rows(
            store.status(),
            [("node a", *expected.expected_node_status(ingested_bodies))],
        )
        for commit in (local(store.target) / "_progress" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit.unlink()
    assert_rows(store.warnings().select("epoch_ms"), zip([9, 9, 3, 9]))
    assert ("node a/0.json", "malformed", "{") in collect_rows(
        store.quarantine().drop("node")
    )
