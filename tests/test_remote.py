"""Tests for jobs on a ``viewfs`` mount and on a scheme registered only in the session's Hadoop configuration."""

import gzip
import os
from random import Random

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME

from slicewright import storage
from slicewright.plans.drop_folder.catalog import count_lines, tree_usage
from slicewright.plans.drop_folder.parts import concat_parts
from slicewright.plans.drop_folder.transfers import download_from_filesystem
from slicewright.plans.partitioning.csv_files import partition_csv
from slicewright.plans.partitioning.json_lines import partition_json_lines
from slicewright.session import SEGMENT_BYTES_KEY
from slicewright.sinks.versions import current_version
from slicewright.sources import remote
from slicewright.sources.arrivals import FileLedger, WatchOptions
from slicewright.sources.files import Listing
from slicewright.storage import HadoopFolderLister, TaskFiles, is_task_accessible
from slicewright.streaming.folders import read_file_events, with_content
from slicewright.streaming.log_files import LogFollower
from tests import plain
from tests.compare import assert_rows, read_file_tree, put
from tests.test_log_follow import entry


@pytest.mark.parametrize("scheme", ["viewfs", "elsewhere"])
def test_partitioning_counting_and_downloading(mounts, tmp_path, scheme):
    spark = mounts.spark
    source = f"{getattr(mounts, scheme)}/in"
    target = f"{mounts.viewfs}/out/new"
    put(tmp_path / "in" / "deep" / "a b+é.csv", "7\r\n1\n2\n3")
    partition_csv(spark, source, target, max_items=2)
    assert list(read_file_tree(f"{current_version(spark, target)}/files").values()) == [
        b"7\n1\n2\n",
        b"7\n3\n",
    ]
    assert_rows(count_lines(spark, source), [("deep/a b+é.csv", "OK", 8, 3)])

    run = partition_json_lines(
        spark, source, f"{mounts.viewfs}/arrays", max_items=9
    ).partitions
    assert read_file_tree(f"{run.folder}/files") == {
        "deep/a b+é.csv/p_00000.json": b"[7,1,2,3]"
    }
    expected = [
        ("deep/a b+é.csv", "OK", 8),
        ("deep", "IS_DIRECTORY", None),
        ("../in", "NOT_FOUND", None),
    ]
    requests_df = spark.createDataFrame([row[:1] for row in expected], "path string")
    assert_rows(
        download_from_filesystem(requests_df, source).select(
            "path", "status", "n_bytes"
        ),
        expected,
    )


def test_spark_readers_preserve_exact_file_bytes(mounts, tmp_path):
    mounts.spark.conf.set(SEGMENT_BYTES_KEY, 1000)
    mounts.spark.conf.set("spark.sql.files.maxPartitionBytes", 7000)
    random_bytes = Random(0).randbytes(30_000)
    bom = "\ufeff".encode()
    files = {
        "noise": random_bytes,
        "lines [1] 100%": bom + b"a,\xff\r\n\n" * 4000,
        "array.json": bom + b"[" + b'{"a":1},' * 3000 + b"2]",
        "no ascii": "語".encode() * 700,
        "packed.gz": gzip.compress(random_bytes),
        "_hidden": random_bytes[:5000],
        "_folder/small": b"\n\r\xfe",
        "empty": b"",
    }
    for name, content in files.items():
        put(tmp_path / name, content)
    parts = concat_parts(
        mounts.spark,
        [f"{mounts.elsewhere}/{name}" for name in files],
        str(tmp_path / "out"),
    )
    assert b"".join(read_file_tree(parts.folder).values()) == b"".join(files.values())


def test_deleted_or_modified_file_does_not_fail_other_files(mounts, tmp_path):
    for name in "gone", "changed", "good":
        put(tmp_path / name, "123")
    listing = Listing.of(mounts.spark, mounts.elsewhere)
    (tmp_path / "gone").unlink()
    os.utime(put(tmp_path / "changed", "456"), (1, 1))
    fetched_df = listing.openable(listing.entries).selectExpr("name", "error IS NULL")
    assert_rows(fetched_df, [("gone", False), ("changed", False), ("good", True)])


def test_driver_makes_no_per_file_calls_for_ordinary_files(
    mounts, tmp_path, monkeypatch
):
    files = {f"in/{n} é+%.csv": b"%d\n" % n for n in range(50)}
    for name, content in files.items():
        put(tmp_path / name, content)
    listing = Listing.of(mounts.spark, mounts.elsewhere)
    for name in "entry_at", "read_blocks":
        monkeypatch.delattr(remote, name)
    fetched_rows = listing.openable(listing.entries).where("kind = 'file'").collect()
    assert {row.name: TaskFiles({}).read(row.location) for row in fetched_rows} == files


def test_py4j_calls_and_tasks_grow_slowly_with_file_and_folder_count(
    mounts, tmp_path, monkeypatch
):
    context, calls = mounts.spark.sparkContext, []
    client = context._gateway._gateway_client
    tracker = context.statusTracker()

    def record_and_send(command, *args, send=client.send_command, **kwargs):
        calls.append(not command.startswith(MEMORY_COMMAND_NAME))
        return send(command, *args, **kwargs)

    def measure_cost(n_files: int) -> tuple[int, int]:
        for n in range(n_files):
            put(tmp_path / f"{n_files}/{n}/file", "1\n2")
        context.setJobGroup(group := f"{tmp_path.name}{n_files}", "")
        calls.clear()
        usage_df = tree_usage(mounts.spark, f"{mounts.elsewhere}/{n_files}").where(
            "depth = 0"
        )
        assert_rows(usage_df, [("", 0, 0, n_files, 3 * n_files, n_files, 0)])
        stages = (
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        return sum(calls), sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stages)
            if stage
        )

    monkeypatch.setattr(client, "send_command", record_and_send)
    (baseline_calls, baseline_tasks), (scaled_calls, scaled_tasks) = measure_cost(
        200
    ), measure_cost(2200)
    assert scaled_calls - baseline_calls < 1000 and scaled_tasks - baseline_tasks < 20


@pytest.mark.parametrize("paging_schemes", [(), ("elsewhere",)])
def test_batch_listing_handles_large_and_missing_folders(
    mounts, tmp_path, monkeypatch, paging_schemes
):
    monkeypatch.setattr(storage, "_STATUS_PAGE", 10)
    monkeypatch.setattr(storage, "_PAGING_SCHEMES", paging_schemes)
    folders = {
        f'{n} é+%2F"[': {f"_{size}\n": size for size in range(25 if n == 9 else 1)}
        for n in range(20)
    }
    missing_folder = list(folders)[4]
    for folder in folders.keys() - {missing_folder}:
        for name, size in folders[folder].items():
            put(tmp_path / folder / name, "x" * size)
    listings = HadoopFolderLister(mounts.spark).below_each(
        f"{mounts.elsewhere}/{folder}" for folder in folders
    )
    for (folder, sizes), children in zip(folders.items(), listings, strict=True):
        if folder == missing_folder:
            pytest.raises(OSError, list, children)
        else:
            assert sorted(
                (name, status.n_bytes) for name, status in children
            ) == sorted(sizes.items())


def test_detects_same_size_overwrite_during_fetch(mounts, tmp_path, monkeypatch):
    def plan_scan_then_overwrite(*args, scan=remote._scan):
        df = scan(*args)
        os.utime(put(tmp_path / "a", "456"), (1, 1))
        return df

    put(tmp_path / "a", "123")
    monkeypatch.setattr(remote, "_scan", plan_scan_then_overwrite)
    assert_rows(
        count_lines(mounts.spark, mounts.elsewhere),
        [("a", "IO_OPERATION_FAILED", None, None)],
    )


def test_watcher_compares_content_when_change_token_is_unavailable(mounts, tmp_path):
    ledger = FileLedger(mounts.spark, f"{mounts.viewfs}/events")
    for content, options in (
        (b"1", WatchOptions()),
        (b"2", WatchOptions(trust_times=True)),
        *[(b"3", WatchOptions())] * 2,
    ):
        os.utime(put(tmp_path / "drop" / "a", content), (1, 1))
        ledger.look(f"{mounts.elsewhere}/drop", options)
    events_df = with_content(read_file_events(mounts.spark, ledger.target)).select(
        "version_no", "content", "sha256"
    )
    assert_rows(events_df, [(0, b"1", plain.digest("1")), (1, b"3", plain.digest("3"))])


def test_detects_log_rotation_by_fingerprint_when_inodes_are_unavailable(
    mounts, tmp_path
):
    follower = LogFollower(mounts.spark, str(tmp_path / "entries"))
    log_path = tmp_path / "logs" / "app.log"
    put(log_path, entry("a"))
    follower.look(f"{mounts.elsewhere}/logs")
    put(log_path.with_name("app-1.log"), entry("a") + "trace\n")
    put(log_path, entry("a"))
    follower.look(f"{mounts.elsewhere}/logs")
    assert_rows(
        follower.entries().select("generation", "exception"), [(0, "trace"), (1, None)]
    )


def test_hadoop_only_credentials_disable_direct_task_access(spark):
    session = spark.newSession()
    location = "abfss://drop@account.invalid/a.csv"
    assert is_task_accessible(session, location) and not is_task_accessible(
        session, "sftp://files.invalid/a.csv"
    )
    # The account key is a dummy test value.
    session.conf.set("fs.azure.account.key.account.invalid", "made-up")
    assert not is_task_accessible(session, location)
