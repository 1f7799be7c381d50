"""Test that the folder watcher emits one event per file write despite restarts, failures and unreadable paths."""

import json
import os
import time
from hashlib import sha256

import pytest

from slicewright.operators.limits import Limits
from slicewright.sources.arrivals import FileLedger, WatchOptions
from slicewright.sources.files import Listing
from slicewright.storage import TaskFiles
from slicewright.streaming import folders
from tests import plain
from tests.compare import (
    assert_rows,
    read_file_tree,
    get_file_identities,
    local,
    put,
    collect_rows,
)


class FolderWatchHarness:
    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.folder = tmp_path / "drop"
        self.target = str(tmp_path / "events")

    def look(self, files: dict[str, bytes], **options) -> None:
        for name, content in files.items():
            put(self.folder / name, content)
        folders.watch_folder(
            self.spark, str(self.folder), self.target, None, WatchOptions(**options)
        ).awaitTermination()

    def partition(self, limits: Limits):
        folders.partition_folder(
            self.spark, str(self.folder), self.target, limits
        ).awaitTermination()
        return folders.read_partition_manifest(self.spark, self.target)

    def events(self, *columns: str):
        return folders.with_content(
            folders.read_file_events(self.spark, self.target)
        ).select("path", *columns)


@pytest.fixture
def watch(spark, tmp_path) -> FolderWatchHarness:
    return FolderWatchHarness(spark, tmp_path)


def overwrite_preserving_metadata(path, content: bytes) -> None:
    original_stat = os.stat(path)
    os.utime(
        put(path, content), ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert (os.stat(path).st_size, os.stat(path).st_ino) == (
        original_stat.st_size,
        original_stat.st_ino,
    )


def test_each_write_emits_an_event_in_scan_order(watch):
    initial_files = {
        "a": b"1",
        "empty": b"",
        "_x": b"2",
        ".x": b"3",
        "_d/.e/f/g/h/i/j/k/受注 100%": b"\xff",
    }
    watch.look(initial_files)
    watch.look({"a": b"1"})
    watch.look({})
    os.utime(put(watch.folder / "a", b"older"), (1, 1))
    watch.look({})
    expected = [(path, 0, content) for path, content in initial_files.items()] + [
        ("a", 1, b"1"),
        ("a", 2, b"older"),
    ]
    assert_rows(watch.events("version_no", "content"), expected)


def test_detects_content_change_with_same_size_and_mtime_but_ignores_chmod(
    watch, reads
):
    watch.look({"a": b"first", "b": b"stays", "c": b"returns"})
    overwrite_preserving_metadata(watch.folder / "a", b"other")
    (watch.folder / "b").chmod(0o400)
    moved_path = (watch.folder / "c").rename(watch.folder.parent / "c")
    watch.look({})
    moved_path.rename(watch.folder / "c")
    reads()
    watch.look({})
    assert [location[-2:] for location, _, _ in reads()] == ["/c"]
    expected = [
        ("a", 0, b"first"),
        ("a", 1, b"other"),
        ("b", 0, b"stays"),
        ("c", 0, b"returns"),
        ("c", 1, b"returns"),
    ]
    assert_rows(watch.events("version_no", "content"), expected)


def test_incremental_scan_lists_only_recent_files(watch, monkeypatch, either_scale):
    def record_listing(*args, original_of=Listing.of, **kwargs):
        listing = original_of(*args, **kwargs)
        listed_names.append(sorted(row.name for row in listing.entries.collect()))
        return listing

    initial_paths = [f"{n % 20}/受注/{n}" for n in range(100)]
    listed_names = []
    watch.look(dict.fromkeys(initial_paths, b"1"))
    (watch.folder / initial_paths[1]).unlink()
    watch.look({initial_paths[2]: b"2"})
    monkeypatch.setattr(Listing, "of", record_listing)
    watch.look({"new": b"3", initial_paths[0]: b"4"})
    assert listed_names == [[initial_paths[0], initial_paths[2], "new"]]
    incremental_events = [
        (initial_paths[2], 1, b"2"),
        ("new", 0, b"3"),
        (initial_paths[0], 1, b"4"),
    ]
    assert_rows(
        watch.events("version_no", "content"),
        [(path, 0, b"1") for path in initial_paths] + incremental_events,
    )


def test_detects_old_files_when_parent_folder_is_moved(watch, tmp_path):
    put(tmp_path / "outside" / "old", b"1")
    time.sleep(0.05)
    watch.look({"a": b"2"})
    moved_folder = tmp_path / "outside"
    for destination in (
        watch.folder / "in",
        watch.folder / "renamed",
        tmp_path / "outside",
        watch.folder / "renamed",
    ):
        moved_folder = moved_folder.rename(destination)
        watch.look({"a": b"2"})
    expected = [
        ("in/old", 0),
        ("renamed/old", 0),
        ("renamed/old", 1),
        *(("a", n) for n in range(5)),
    ]
    assert_rows(watch.events("version_no"), expected)


def test_emits_events_exactly_once_despite_crash_during_or_after_scan(
    watch, monkeypatch
):
    watch.look({"a": b"1"})
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="rename"):
        patcher.delattr("slicewright.storage.OwnFolder.rename")
        watch.look({"a": b"22", "b": b"3"})
    watch.look({"c": b"4"})
    last_commit = max((local(watch.target) / "_progress" / "commits").glob("[0-9]"))
    for commit in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit.unlink()
    watch.look({})
    assert_rows(
        watch.events("version_no", "size"),
        [("a", 0, 1), ("a", 1, 2), ("b", 0, 1), ("c", 0, 1)],
    )


def test_unreadable_paths_are_reported_once_and_retried(
    spark, watch, locked_paths, task_files
):
    nested_dir, consumed_rows = "a/b/c", []

    def run_consumer() -> list[tuple]:
        query = folders.consume_events(
            spark,
            watch.target,
            lambda batch_df: consumed_rows.extend(
                collect_rows(batch_df.select("path", "content"))
            ),
        )
        query.awaitTermination()
        return sorted(consumed_rows)

    paths = [
        "good",
        "locked",
        "in/locked/hidden",
        f"{nested_dir}/locked/hidden",
        f"{nested_dir}/good",
    ]
    watch.look(dict.fromkeys(paths, b"x"))
    watch.look({})
    assert run_consumer() == [(f"{nested_dir}/good", b"x"), ("good", b"x")]

    task_files(TaskFiles)
    watch.look({})
    assert run_consumer() == [(path, b"x") for path in sorted(paths)]
    expected_errors = [
        (path, 0, "no access")
        for path in ("locked", "in/locked", f"{nested_dir}/locked")
    ]
    assert_rows(folders.read_path_errors(spark, watch.target), expected_errors)
    assert_rows(watch.events("content"), consumed_rows)


def test_file_modified_during_copy_is_deferred_to_next_scan(watch, task_files):
    path = watch.folder / "busy"

    class OverwritingTaskFiles(TaskFiles):
        def open(self, location):
            path.write_bytes(b"second")
            return super().open(location)

    task_files(OverwritingTaskFiles)
    watch.look({"busy": b"first"}, block_bytes=2)
    task_files(TaskFiles)
    watch.look({}, block_bytes=2)
    assert_rows(watch.events("version_no", "content"), [("busy", 0, b"second")])


def test_file_too_large_to_inline_is_hashed_and_snapshotted(spark, watch):
    content = b"".join(b"%09d\n" % n for n in range(500_000))
    watch.look({"large": content}, block_bytes=1 << 20)
    put(watch.folder / "large", b"overwritten")
    events_df = folders.read_file_events(spark, watch.target)
    content_df = folders.with_content(events_df, max_content_bytes=1000).select(
        "path", "size", "sha256", "content"
    )
    assert_rows(
        content_df, [("large", len(content), sha256(content).hexdigest(), None)]
    )
    lines = folders.get_stored_copies(events_df).lines().toArrow().sort_by("line_pos")
    assert plain.join_lines(lines["line"].to_pylist()).encode() == content


def test_each_version_is_partitioned_once_without_rewrites_on_restart(
    spark, watch, task_files
):
    limits = Limits(max_items=2)
    versions = [["h", "1", "2", "3", "4", "5"], ["h", "5", "4", "3", "2", "1"]]
    other_files = {
        "in/b.JSON": b" [1, null,\n{ }] ",
        "cut.json": b"[1,",
        "c.txt": b"h\n1\n",
        "empty.csv": b"",
    }
    for name, content in {
        "a.csv": plain.join_lines(versions[0]),
        **other_files,
    }.items():
        put(watch.folder / name, content)

    class FailingTaskFiles(TaskFiles):
        def open(self, location):
            if location.endswith("p_00001.json"):
                raise OSError("the store is down")
            return super().open(location)

    task_files(FailingTaskFiles)
    with pytest.raises(Exception, match="the store is down"):
        watch.partition(limits)
    completed_files = get_file_identities(f"{watch.target}/files")
    assert (
        len(completed_files) >= 4
        and folders.read_partition_manifest(spark, watch.target).isEmpty()
    )

    task_files(TaskFiles)
    overwrite_preserving_metadata(
        watch.folder / "a.csv", plain.join_lines(versions[1]).encode()
    )
    watch.partition(limits)
    manifest_rows = watch.partition(limits).collect()
    expected = {
        ("in/b.JSON", 0, 0): (2, b"[1,null]"),
        ("in/b.JSON", 0, 1): (1, b"[{}]"),
    }
    for version_no, lines in enumerate(versions):
        for part_id, text in enumerate(plain.csv_partitions(lines, max_items=2)):
            expected["a.csv", version_no, part_id] = text.count("\n") - 1, text.encode()
    assert {
        row[:3]: (row.n_items, local(row.location).read_bytes())
        for row in manifest_rows
    } == expected
    assert (
        len(manifest_rows)
        == len(read_file_tree(f"{watch.target}/files"))
        == len(expected)
    )
    assert (
        completed_files.items() <= get_file_identities(f"{watch.target}/files").items()
    )
    rejected_df = folders.read_rejected_files(spark, watch.target).drop("status")
    assert_rows(rejected_df, [("cut.json", 0, "the array is never closed")])


def test_empty_json_file_is_rejected_even_when_all_files_are_empty(spark, watch):
    put(watch.folder / "a.csv", "")
    put(watch.folder / "b.json", "")
    assert watch.partition(Limits(max_items=2)).isEmpty()
    rejected_df = folders.read_rejected_files(spark, watch.target).drop("status")
    assert_rows(rejected_df, [("b.json", 0, "the file doesn't begin with an array")])


def test_large_files_are_partitioned_in_parallel_from_snapshots(spark, watch, reads):
    n_lines, max_bytes = 300 << 10, 50 << 20
    lines = [f"{n:01023}" for n in range(n_lines)]
    elements = [f'{{"id":"{n:01000}"}}' for n in range(60_000)]
    put(watch.folder / "a.csv", plain.join_lines(lines))
    put(watch.folder / "b.json", json.dumps(list(map(json.loads, elements)), indent=1))
    FileLedger(spark, watch.target).look(
        str(watch.folder), WatchOptions(whole_digests=False)
    )
    assert (
        len({task for location, _, task in reads() if location.endswith("a.csv")}) >= 4
    )
    put(watch.folder / "a.csv", "")
    put(watch.folder / "b.json", "[]")

    json_arrays = [text for _, text in plain.json_partitions(elements, max_bytes)]
    partitions = {
        "a.csv": plain.csv_partitions(lines, max_bytes),
        "b.json": json_arrays,
    }
    expected = [
        (path, 0, n, plain.digest(text))
        for path in partitions
        for n, text in enumerate(partitions[path])
    ]
    assert_rows(
        watch.partition(Limits(max_bytes)).select(
            "path", "version_no", "part_id", "sha256"
        ),
        expected,
    )
    assert max(n_bytes for _, n_bytes, _ in reads()) < 20 << 20
