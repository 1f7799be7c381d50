"""Test that incremental log ingestion matches batch ingestion regardless of poll timing. All logs are synthetic."""

from itertools import accumulate, pairwise

import pytest

from slicewright.plans.logs.parsing import ingest_logs
from slicewright.session import SEGMENT_BYTES_KEY
from slicewright.storage import TaskFiles
from slicewright.streaming.log_files import LogFollower
from tests.compare import assert_rows, put, collect_rows

TRACE = (
    "java.io.IOException: 失敗\r\n\tat a.B.c(B.java:1)\r\n\r\n\tat a.D.e(D.java:2)\n"
)


def entry(message: str) -> str:
    return f"ERROR 2026-01-31 10:00:00,000 [main] [processor: p; event: e] a.B: {message}\n"


class LogFollowerHarness:
    def __init__(self, spark, tmp_path):
        self.folder = tmp_path / "logs"
        self.follower = LogFollower(spark, str(tmp_path / "entries"))
        self.folder.mkdir()

    def append(self, file_name: str, content: str | bytes) -> None:
        with (self.folder / file_name).open("ab") as file:
            file.write(content.encode() if isinstance(content, str) else content)

    def rename(self, old_name: str, new_name: str) -> None:
        (self.folder / old_name).rename(self.folder / new_name)

    def look(self, *columns: str) -> list[tuple]:
        self.follower.look(str(self.folder))
        entries_df = self.follower.entries().orderBy("log", "generation", "byte_offset")
        return collect_rows(entries_df.select(*columns)) if columns else []


@pytest.fixture
def logs(spark, tmp_path) -> LogFollowerHarness:
    return LogFollowerHarness(spark, tmp_path)


def test_matches_batch_ingest_after_partial_writes_and_rotation(spark, tmp_path):
    logs = LogFollowerHarness(spark.newSession(), tmp_path)
    logs.follower.spark.conf.set(SEGMENT_BYTES_KEY, 50)
    content = f"banner\n{entry('one')}{TRACE}{entry('x' * 300)}\n{entry('one')}{entry('one')}{TRACE}unfinished".encode()
    split_points = [
        content.index("敗".encode()) + 1,
        content.index(b"1)\r") + 3,
        content.index(b"x\n\n") + 3,
    ]
    for start, end in pairwise([0, *split_points]):
        logs.append("app.log", content[start:end])
        logs.look()
    logs.append("app.log", content[split_points[-1] :])
    logs.rename("app.log", "app-9.log")
    logs.append("app-10.log", content)
    logs.append("app.log", content + b"\n")
    logs.look()

    batch_df = ingest_logs(
        spark, str(logs.folder / "app.log"), str(tmp_path / "batch")
    ).accepted
    offsets = list(accumulate(map(len, content.splitlines(keepends=True)), initial=0))
    entries = [
        (offsets[line_no], *fields) for _, _, line_no, *fields in collect_rows(batch_df)
    ]
    assert len(entries) == 4
    assert_rows(
        logs.follower.entries(),
        [("app.log", n, *fields) for n in range(3) for fields in entries],
    )
    assert_rows(
        logs.follower.quarantine(), [("app.log", n, 0, "banner") for n in range(3)]
    )


def test_reads_only_appended_bytes_and_stores_only_new_entries(spark, logs, reads):
    for file_name in "app.log", "quiet.log":
        logs.append(file_name, entry("old") * 5000)
    logs.look()
    reads()
    logs.append("app.log", entry("new") * 2)
    logs.look()
    locations, sizes, _ = zip(*reads())
    assert set(locations) == {f"file:{logs.folder}/app.log"} and sum(sizes) < 2000
    assert_rows(
        spark.read.parquet(f"{logs.follower.target}/batch=1/entries").select("message"),
        zip(["old", "new"]),
    )
    assert len(logs.look("message")) == 10_002 and not reads()


def test_handles_rotation_late_writes_truncation_and_deletion(logs):
    logs.append("app.log", entry("a"))
    logs.look()
    logs.rename("app.log", "app.log.1")
    logs.append("app.log", entry("a"))
    logs.look()

    logs.append("app.log.1", "late\n")
    logs.rename("app.log.1", "app.log.2")
    put(logs.folder / "app.log.1", entry("a") + entry("copied"))
    put(logs.folder / "app.log", entry("after truncation"))
    put(logs.folder / "app.log.3.gz", entry("compressed"))
    logs.look()

    (logs.folder / "app.log.2").unlink()
    put(logs.folder / "app.log", entry("replaced"))
    assert logs.look("generation", "message", "exception") == [
        (0, "a", "late"),
        (1, "a", None),
        (1, "copied", None),
        (2, "after truncation", None),
        (3, "replaced", None),
    ]


def test_no_data_loss_on_crash_unreadable_log_or_mid_poll_rotation(
    logs, locked_paths, task_files, monkeypatch
):
    active_path = logs.folder / "app.log"
    rotated_path = logs.folder / "app-1.log"
    for file_name in "app.log", "locked.log":
        logs.append(file_name, entry("first"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="rename"):
        patch.delattr("slicewright.storage.OwnFolder.rename")
        logs.look()
    assert logs.look("log") == [("app.log",)]
    post_rotation_content = entry("third") * 2

    class RotatingTaskFiles(TaskFiles):
        def entry(self, location):
            file_entry = super().entry(location)
            if location.endswith("app.log"):
                active_path.rename(rotated_path)
                active_path.write_text(post_rotation_content)
            return file_entry

    logs.append("app.log", entry("second"))
    task_files(RotatingTaskFiles)
    assert logs.look("log") == [("app.log",), ("locked.log",)]
    task_files(TaskFiles)
    assert logs.look("generation", "message") == [
        (0, "first"),
        (0, "second"),
        (1, "third"),
        (1, "third"),
        (0, "first"),
    ]
    expected_failures = [
        ("locked.log", "no access", 0),
        ("app.log", "app.log was rolled during the look", 1),
    ]
    assert_rows(logs.follower.failures(), expected_failures)
