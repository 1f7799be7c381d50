"""Tests for query plan scans, shuffles and intermediate data storage."""

import math
import os
import re
import tracemalloc
from contextvars import Context
from types import SimpleNamespace

import pytest

from slicewright.operators.limits import Limits
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.plans.partitioning import splitting
from slicewright.plans.partitioning.csv_lines import (
    extract_headers,
    partition_as_half_width,
)
from slicewright.scratch import materialize, scratch_folder, scratch_scope
from slicewright.session import SEGMENT_ROWS_KEY
from slicewright.sources.files import FileSet, Listing
from slicewright.sources.schemas import TABLE_SCHEMAS
from slicewright.sources.tables import read_table, stream_table
from slicewright.sources.uploads import current_contents, distinct_contents
from slicewright.standard import discover_standard_queries
from slicewright.storage import OwnFolder, TaskFiles, require_task_accessible
from tests.compare import local, put


@pytest.mark.parametrize(
    "name, wanted, unwanted",
    [
        ("log_filter_min_level", "PushedFilters: [In(level", "exception"),
        (
            "blocked_thread_alerts",
            "threads:struct<thread_count:int,states:map<string,int>>",
            "memory",
        ),
        ("process_runs", "runtime:struct<start_time:bigint>", "SinglePartition"),
        (
            "partition_lines_by_items",
            "ReadSchema: struct<file_id:bigint,line_pos:bigint>",
            "MapInArrow",
        ),
        ("log_file_tail", "WindowGroupLimit", "SinglePartition"),
        ("log_retain_last", "TakeOrderedAndProject", "SinglePartition"),
        ("to_halfwidth", "codegen", "Exchange"),
        ("to_fullwidth", "codegen", "Exchange"),
    ],
)
def test_physical_plan_has_expected_optimizations(
    spark, sample_tables, capsys, name, wanted, unwanted
):
    discover_standard_queries()[name](spark, sample_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan
    assert not any(
        text in plan for text in (unwanted, "EvalPython", "Cartesian", "NestedLoop")
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = local(materialize(spark.range(3)).inputFiles()[0]).resolve()
        assert scratch_file.is_relative_to(
            local(spark.sparkContext.getCheckpointDir()).resolve()
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Context().run(
            scratch_folder, SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_cannot_take_ownership_of_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))


@pytest.mark.parametrize("choose", [distinct_contents, current_contents])
def test_content_is_shuffled_only_for_duplicate_uploads(spark, choose):
    rows = [
        (n, None, f"{n}", f"{n}", 1, None, "upload", b"x") for n in [0, *range(500), 0]
    ]
    deduplicated_df = choose(spark.createDataFrame(rows, TABLE_SCHEMAS["uploads"]))
    assert len(deduplicated_df.collect()) == 500
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    assert re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", plan) in (["1"], ["2"])


@pytest.mark.parametrize("choose", [distinct_contents, current_contents])
def test_stored_table_content_is_scanned_once_without_shuffle(
    spark, awkward_tables, choose
):
    plan = (
        choose(read_table(spark, awkward_tables, "uploads"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("uploads.parquet") <= 1
        and "Union" not in plan
        and "hashpartitioning" not in plan
    )


def test_extract_headers_filters_before_sorting(spark, sample_tables):
    plan = (
        extract_headers(read_table(spark, sample_tables, "csv_lines"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.rindex("Sort") < plan.index("BroadcastHashJoin")


def create_three_files(spark, segment_rows: int):
    """Create a DataFrame for three files of 100, 10 and 10 lines in an isolated session."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_KEY, segment_rows)
    rows = [
        (file_id, n, f"ガ{n}")
        for file_id, length in enumerate([100, 10, 10])
        for n in range(length)
    ]
    return session.createDataFrame(rows, TABLE_SCHEMAS["csv_lines"])


@pytest.mark.parametrize("segment_rows, n_stored", [(1000, 0), (30, 102)])
def test_half_width_scans_three_times_and_stores_only_long_files_and_headers(
    spark, counted, segment_rows, n_stored
):
    lines_df, rows_read = counted(create_three_files(spark, segment_rows))
    partitions_df = partition_as_half_width(lines_df, Limits(max_items=10))
    assert len(partitions_df.collect()) == 12 and rows_read.value == 3 * 120
    assert (
        spark.read.schema("file_id long").parquet(*partitions_df.inputFiles()).count()
        == n_stored
    )


@pytest.mark.parametrize("segment_rows, n_passes", [(1000, 3), (30, 4)])
def test_comparison_reuses_split_segments(
    spark, counted, monkeypatch, segment_rows, n_passes
):
    lines_df, rows_read = counted(create_three_files(spark, segment_rows))
    monkeypatch.setattr(splitting, "read_table", lambda *_: lines_df)
    targets_df = splitting.split_concat_roundtrip(lines_df.sparkSession, "")
    assert [row.identical for row in targets_df.collect()] == [
        True
    ] * 3 and rows_read.value == n_passes * 120


def test_lookup_does_not_rematerialize_sized_table(spark, monkeypatch):
    table = materialize_with_size(spark.range(3))
    monkeypatch.delattr("slicewright.operators.lookup.measured")
    assert lookup(spark.range(5), table, ["id"], how="inner").count() == 3


def count_decoded_batches(execution) -> int:
    """Return the number of columnar batches decoded by a completed query with a single scan."""
    plan = execution.executedPlan()
    while plan.nodeName() != "ColumnarToRow":
        plan = plan.children().head()
    return plan.metrics().apply("numInputBatches").value()


def test_uploads_use_small_reader_batches_unless_overridden_by_session(spark, tmp_path):
    session = spark.newSession()
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.range(1000, numPartitions=1).toDF("upload_id").write.parquet(
        f"{tmp_path}/uploads.parquet"
    )

    def count_batches(df) -> int:
        assert len(df.collect()) == 1000 and df.sparkSession is session
        return count_decoded_batches(df._jdf.queryExecution())

    conf_before = session.conf.getAll
    assert count_batches(read_table(session, str(tmp_path), "uploads")) == math.ceil(
        1000 / 32
    )
    writer = stream_table(session, str(tmp_path), "uploads").writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    assert count_decoded_batches(
        query._jsq.streamingQuery().lastExecution()
    ) == math.ceil(1000 / 32)
    assert (
        count_batches(session.read.parquet(f"{tmp_path}/uploads.parquet")) == 1
        and session.conf.getAll == conf_before
    )

    session.conf.set(batch_size_key, 100)
    assert count_batches(read_table(session, str(tmp_path), "uploads")) == 10


def test_task_count_scales_with_file_size(spark, tmp_path):
    with (tmp_path / "sparse").open("wb") as file:
        file.truncate(1 << 40)
    assert FileSet.at(spark, str(tmp_path)).n_tasks >= 8192


def test_nested_folder_listing_is_distributed_across_partitions(spark, tmp_path):
    names = [f"only/{n}/file" for n in range(40)]
    for name in names:
        put(tmp_path / name, "x")
    files_df = Listing.of(spark, str(tmp_path)).entries.where("kind = 'file'")
    partition_by_name = dict(
        files_df.selectExpr("name", "spark_partition_id()").collect()
    )
    assert (
        sorted(partition_by_name) == sorted(names)
        and len(set(partition_by_name.values())) > 1
    )


def test_flat_folder_listing_uses_bounded_memory_without_shuffle(spark, tmp_path):
    for n in range(200_000):
        # Hard links are much faster to create than files.
        os.link(
            (
                put(tmp_path / f"{n}", "")
                if n % 50_000 == 0
                else tmp_path / f"{n - n % 50_000}"
            ),
            f"{tmp_path}/x{n}",
        )
    tracemalloc.start()
    n_entries = sum(1 for _ in TaskFiles({}).below(f"file:{tmp_path}"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_entries == 200_004 and peak_bytes < 1 << 20

    spark.sparkContext.setJobGroup(tmp_path.name, "")
    assert Listing.of(spark, str(tmp_path)).n_entries == n_entries
    tracker = spark.sparkContext.statusTracker()
    assert {
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(tmp_path.name)
    } == {1}


def test_tasks_inherit_session_storage_config(spark, monkeypatch):
    session = spark.newSession()
    # The endpoints and access key are dummy test values.
    settings = {
        "endpoint": "a.invalid",
        "bucket.drop.endpoint": "b.invalid",
        "access.key": "made-up",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict, raising=False)
    expected = {
        "scheme": "https",
        "endpoint_override": "b.invalid",
        "access_key": "made-up",
    }
    assert TaskFiles.of(session).resolve("s3a://drop/in/a.csv") == (
        expected,
        "drop/in/a.csv",
    )
    with pytest.raises(ValueError, match="schemes"):
        require_task_accessible(session, "ftp://files.invalid/a.csv")
