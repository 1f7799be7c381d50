"""Tests that streaming matches batch results regardless of micro-batch boundaries, duplicates, restarts and replays."""

import pyarrow.parquet as pq
import pytest

from slicewright.sources.tables import stream_table
from slicewright.sources.uploads import read_folder
from slicewright.streaming import folders, logs, metrics, staff, transfers, uploads
from tests import awkward
from tests.compare import assert_rows, local, put, collect_rows

STREAMS = {
    "staff_json_upsert": (staff, "uploads"),
    "stream_blocked_alerts": (metrics, "metric_polls"),
    "stream_chunk_reassembly": (transfers, "transfer_calls"),
    "stream_cpu_health_log": (metrics, "metric_polls"),
    "stream_folder_upsert": (uploads, "uploads"),
    "stream_log_level_counts": (logs, "log_entries"),
    "stream_partition_uploads": (uploads, "uploads"),
    "stream_retain_last": (logs, "log_entries"),
    "stream_upload_listener": (uploads, "uploads"),
}


class IncrementalFileSource:
    """Streaming source table that appends one Parquet file per ``deliver`` call."""

    def __init__(self, spark, tmp_path, name: str):
        self.tables = tmp_path / "tables"
        self.target = str(tmp_path / "target")
        self.name = name
        self.folder = self.tables / f"{name}.parquet"
        self.folder.mkdir(parents=True)
        self.stream = stream_table(spark, str(self.tables), name, files_per_batch=1)

    def deliver(self, rows: list[tuple]) -> None:
        awkward.write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing output and committing."""
        commits_dir = local(self.target) / "_progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()


def test_buffers_stay_bounded_and_readable(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "log_entries")

    def append_entries(*timestamps: int) -> None:
        source.deliver(
            [(ts, 1, ts, "INFO", None, None, None, None) for ts in timestamps]
        )

    def process_available() -> list[tuple]:
        logs.maintain_buffers(
            source.stream, source.target, capacity=3
        ).awaitTermination()
        return [
            row.entry_id
            for row in logs.read_buffers(spark, source.target).orderBy("pos").collect()
        ]

    append_entries(5, 1, 9, 7)
    assert process_available() == [5, 7, 9]
    append_entries(1, 9), append_entries(8), append_entries(5, 2)
    assert process_available() == [7, 8, 9]
    assert sorted(path.name[0] for path in local(source.target).glob("shares/*")) == [
        "0",
        "2",
        "3",
    ]


def test_batch_rewrites_only_affected_buffer_buckets(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "log_entries")

    def run_batch(nodes: range, ts: int, n_buckets: int) -> None:
        source.deliver(
            [
                (1000 * ts + node, node, ts, "INFO", None, None, None, None)
                for node in nodes
            ]
        )
        logs.maintain_buffers(
            source.stream, source.target, capacity=1, n_buckets=n_buckets
        ).awaitTermination()

    run_batch(range(1000), 1, n_buckets=128)
    run_batch(range(7, 8), 2, n_buckets=1)
    (rewritten_bucket,) = local(source.target).glob("shares/1-*/bucket=*")
    assert len(pq.read_table(rewritten_bucket)) < 20
    expected = [(node, 2 if node == 7 else 1) for node in range(1000)]
    assert_rows(
        logs.read_buffers(spark, source.target).select("node_id", "epoch_ms"), expected
    )


def test_file_is_emitted_exactly_once_as_soon_as_complete(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "transfer_calls")
    calls = [
        ("s", n, None, step, "a", "QQ")
        for n, step in enumerate(["start", "chunk", "chunk", "end"])
    ]
    output_snapshots = []
    for batch in (
        [calls[3], calls[0], calls[2]],
        [calls[1]],
        [*calls, ("s", 4, None, "end", None, None)],
    ):
        source.deliver(batch)
        transfers.reassemble_transfer_stream(
            source.stream, source.target
        ).awaitTermination()
        locations = collect_rows(
            transfers.read_completed_sessions(spark, source.target).select("location")
        )
        output_snapshots.append(
            [local(location).read_bytes() for (location,) in locations]
        )
    assert output_snapshots == [[], [b"AA"], [b"AA"]]


def test_upload_is_redelivered_after_consumer_failure(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "uploads")
    received_batches = []
    source.deliver([(1, None, "in/a", "a", 9, None, "upload", b"abc")] * 2)

    def consume_batch(events_df) -> None:
        received_batches.append(collect_rows(events_df.select("path", "content")))
        if len(received_batches) == 1:
            raise OSError("the next step is down")

    uploads.record_upload_events(source.stream, source.target).awaitTermination()
    with pytest.raises(Exception, match="the next step is down"):
        uploads.consume_events(spark, source.target, consume_batch).awaitTermination()
    for _ in range(2):
        uploads.consume_events(spark, source.target, consume_batch).awaitTermination()
    assert received_batches == [[("in/a", b"abc")]] * 2
    assert_rows(
        uploads.upload_events(spark, source.target).select("size", "n_bytes"), [(9, 3)]
    )


def test_reads_and_watches_local_folder(spark, tmp_path):
    folder = tmp_path / "drop [1] é"
    target = str(tmp_path / "events")
    initial_files = {
        "a.csv": b"h\n1\n",
        "empty": b"",
        "_x": b"1",
        "a/b/c/d/.受注 100%": b"\xff",
    }
    for files in initial_files, {"a.csv": b"h\n2\n"}, {}:
        for name, content in files.items():
            put(folder / name, content)
        folders.watch_folder(spark, str(folder), target).awaitTermination()

    def assert_uploads(actual_df, files) -> None:
        expected = [
            (name, name.split("/")[-1], len(data), "upload", data)
            for name, data in files
        ]
        assert_rows(
            actual_df.select("path", "filename", "size", "event", "content"), expected
        )

    events_df = folders.with_content(folders.read_file_events(spark, target))
    assert_uploads(events_df, [*initial_files.items(), ("a.csv", b"h\n2\n")])
    assert_uploads(
        read_folder(spark, str(folder)), {**initial_files, "a.csv": b"h\n2\n"}.items()
    )


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    source = IncrementalFileSource(spark, tmp_path, "uploads")
    for n in range(30):
        paths = enumerate(["same", f"{n}"], 2 * n)
        source.deliver(
            [
                (upload_id, None, path, path, 1, None, "upload", b"x")
                for upload_id, path in paths
            ]
        )
    with monkeypatch.context() as patch:
        patch.delattr("slicewright.sinks.batches.read_batches")
        uploads.maintain_catalog(source.stream, source.target).awaitTermination()
    assert [
        len(pq.read_table(f"{source.target}/batch={n}/rows")) for n in range(30)
    ] == [2] * 30
    catalog_df = uploads.catalog_table(spark, source.target).read()
    assert_rows(catalog_df.groupBy("n_versions").count(), [(1, 30), (30, 1)])
    scanned_dirs = {local(file).parts[-3] for file in catalog_df.inputFiles()}
    assert scanned_dirs == {
        "merged=0-7",
        "merged=8-15",
        "merged=16-23",
        *(f"batch={n}" for n in range(24, 30)),
    }


def test_reassembly_reads_only_call_files_for_completed_session(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, "transfer_calls")
    source.target = str(tmp_path / "a b+é")

    def run_batch(*calls: tuple) -> set:
        source.deliver(
            [(session, n, None, step, "a", "QQ") for session, n, step in calls]
        )
        transfers.reassemble_transfer_stream(
            source.stream, source.target
        ).awaitTermination()
        return set(local(source.target).glob("calls/rows/*.parquet"))

    session_files = run_batch(("slow", 0, "start"), ("slow", 1, "chunk"))
    for unrelated_file in run_batch(("abandoned", 0, "start")) - session_files:
        unrelated_file.write_bytes(b"")
    run_batch(("slow", 2, "end"))
    assert_rows(
        transfers.read_completed_sessions(spark, source.target).select(
            "session_id", "n_bytes"
        ),
        [("slow", 1)],
    )
