"""Test log jobs against files on disk and with non-default settings."""

import pytest

from slicewright.plans.logs.entries import get_recent_entries
from slicewright.plans.logs.files import (
    render_requested_files,
    list_log_files,
    select_log_file,
    render_listings,
    search,
    tail,
)
from slicewright.plans.logs.parsing import ingest_logs
from slicewright.sinks.tables import read_published
from slicewright.sources.schemas import TABLE_SCHEMAS
from tests import plain
from tests.compare import assert_rows, put, collect_rows

# Synthetic log file contents.
LOG = [
    "*** starting ***",
    "INFO  2025-03-09 02:30:00,001 [main] [processor: ; event: ] app: 開始",
    "ERROR 2025-03-09 02:30:01,000 [[io]: 1] [processor: p/1; event: e1] app.Job: failed: twice",
    "\tat app.Job.run",
    "",
    "WARN  2025-03-09 02:30:60,000 [main] [processor: ; event: ] app: no such second, no error",
    "WARN  2025-03-09 24:00:00,000 [main] [processor: ; event: ] app: no such hour",
]


@pytest.fixture
def log_folder(tmp_path) -> str:
    put(tmp_path / "logs" / "app.log", plain.join_lines(LOG))
    put(tmp_path / "logs" / "Empty.log", "")
    (tmp_path / "logs" / "archive").mkdir()
    return str(tmp_path / "logs")


def test_lists_only_regular_files(spark, log_folder):
    files_df = list_log_files(spark, log_folder)
    size = plain.n_bytes(plain.join_lines(LOG))
    assert_rows(
        files_df.select("file_name", "pos", "n_bytes"),
        [("Empty.log", 0, 0), ("app.log", 1, size)],
    )
    assert files_df.first().last_modified_ms > 10**12
    assert list_log_files(spark, f"{log_folder}/gone").isEmpty()


def test_responses_for_empty_and_missing_files(spark, log_folder):
    requests_df = spark.createDataFrame(
        [(None, "Empty.log"), (None, "gone")], "node_id long, file_name string"
    )
    expected = [
        '{"file":"Empty.log","lines":0,"content":[]}',
        '{"error":"Log file not found: gone"}',
    ]
    assert_rows(
        render_requested_files(requests_df, log_folder, 5).select("response"),
        zip(expected),
    )
    missing_dir = f"{log_folder}/gone"
    assert_rows(
        render_listings(spark, missing_dir),
        [(None, 0, plain.to_json({"logDir": missing_dir, "files": []}))],
    )


def test_unreadable_directory_returns_error_response(spark, tmp_path, locked_paths):
    put(tmp_path / "locked" / "app.log", "x")
    assert_rows(
        render_listings(spark, str(tmp_path / "locked")),
        [(None, None, '{"error":"no access"}')],
    )
    with pytest.raises(OSError, match="no access"):
        tail(spark, str(tmp_path))


def test_tail_and_search_files_on_disk(spark, log_folder, either_scale):
    assert_rows(tail(spark, log_folder, 6).select("pos", "line"), enumerate(LOG[1:]))
    matches_df = search(spark, f"{log_folder}/app.log", "Error")
    assert_rows(matches_df.select("pos", "line"), [(0, LOG[2]), (1, LOG[5])])
    assert tail(spark, log_folder, 0).isEmpty()
    with pytest.raises(FileNotFoundError):
        search(spark, [f"{log_folder}/app.log", f"{log_folder}/gone.log"], "x")


@pytest.mark.parametrize("n", [1, 3000, 10**6])
def test_tail_returns_last_n_lines_of_large_file(spark, tmp_path, n):
    lines = ["", *(f"行 {i}" for i in range(9000)), "x" * 50_000]
    tail_df = tail(spark, put(tmp_path / "app.log", "\r\n".join(lines)), n)
    assert_rows(tail_df.select("pos", "line"), enumerate(lines[-n:]))


def test_selects_log_file_from_table_by_node_and_name(spark):
    rows = [
        (node, "app.log", n, line, None)
        for node in (1, 2)
        for n, line in enumerate(LOG)
    ]
    lines_df = spark.createDataFrame(rows, TABLE_SCHEMAS["log_lines"])
    tail_df = tail(spark, select_log_file(lines_df, 2, "app.log"), 1)
    assert_rows(tail_df.select("node_id", "line"), [(2, LOG[-1])])
    with pytest.raises(FileNotFoundError):
        select_log_file(lines_df, 2, "APP.log")


def test_ingest_merges_multiline_entries_quarantines_orphans_and_is_idempotent(
    spark, log_folder, tmp_path
):
    target = str(tmp_path / "entries")
    for _ in range(2):
        ingest_logs(spark, log_folder, target)
    assert_rows(
        read_published(spark, target).select(
            "epoch_ms", "thread", "message", "exception"
        ),
        [
            (1741487400001, "main", "開始", None),
            (1741487401000, "[io]: 1", "failed: twice", "\n".join(LOG[3:])),
        ],
    )
    assert collect_rows(read_published(spark, target, "quarantine").select("line")) == [
        (LOG[0],)
    ]


@pytest.mark.parametrize(
    "options, ids",
    [
        ({"lines": 0}, range(20, 30)),
        ({"lines": -1, "level": "", "pattern": ""}, range(20, 30)),
        ({"lines": 3, "level": "verbose"}, [27, 28, 29]),
        ({"level": "error"}, [20, 25]),
        ({"pattern": "Y 1"}, []),
        ({"lines": 2, "level": "Info", "pattern": "TRY 2"}, [28, 29]),
    ],
)
def test_filters_apply_only_to_buffered_entries(spark, either_scale, options, ids):
    rows = [
        (n, 1, n // 2, "INFO" if n % 5 else "FATAL", None, f"try {n}", None, None)
        for n in range(30)
    ]
    entries_df = spark.createDataFrame(rows * 2, TABLE_SCHEMAS["log_entries"])
    assert_rows(
        get_recent_entries(entries_df, capacity=10, **options).select(
            "pos", "entry_id"
        ),
        enumerate(ids),
    )


def test_reads_only_tail_of_requested_files(spark, tmp_path, reads):
    for file_name in "wanted.log", "other.log":
        put(tmp_path / file_name, "".join(f"line {n}\n" for n in range(100_000)))
    requests_df = spark.createDataFrame(
        [(None, "wanted.log"), (None, "gone.log")], "node_id long, file_name string"
    )
    responses_df = render_requested_files(requests_df, str(tmp_path), 1).select(
        "response"
    )
    expected = (
        '{"file":"wanted.log","lines":1,"content":["line 99999"]}',
        '{"error":"Log file not found: gone.log"}',
    )
    assert_rows(responses_df, zip(expected))
    locations, sizes, _ = zip(*reads())
    assert set(locations) == {f"file:{tmp_path}/wanted.log"} and sum(sizes) < 100_000
