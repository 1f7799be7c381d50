"""Tests for resuming interrupted partitioning and delivery runs."""

import json

import pytest
from pyspark import TaskContext

from slicewright.operators.limits import Limits
from slicewright.plans.drop_folder.parts import concat_parts
from slicewright.plans.partitioning.csv_files import partition_csv
from slicewright.plans.partitioning.delivery import deliver_csv
from slicewright.plans.partitioning.exports import export_csv
from slicewright.plans.partitioning.json_files import partition_json
from slicewright.plans.partitioning.json_lines import partition_json_lines
from slicewright.plans.partitioning.uploads import compact_csv_files
from slicewright.sinks.tables import read_published
from slicewright.sinks.versions import current_version, versions
from slicewright.sources.uploads import read_folder
from slicewright.storage import TaskFiles
from tests import plain
from tests.compare import assert_rows, read_file_tree, get_file_identities, local, put

SINGLE_ITEM_LIMITS = Limits(max_items=1)
LINES = "1\n2\n3\n4\n"

# Job name -> (source file content, job that writes it as four output files).
JOBS = {
    "csv": (f"h\n{LINES}", lambda *args: partition_csv(*args, max_items=1)),
    "json": ("[1,2,3,4]", lambda *args: partition_json(*args, max_items=1)),
    "json lines": (LINES, lambda *args: partition_json_lines(*args, max_items=1)),
    "parts": (
        LINES,
        lambda spark, source, target: concat_parts(spark, [source], target, 2),
    ),
    "export": (
        LINES,
        lambda spark, source, target: export_csv(
            spark.read.text(source), "value", target, SINGLE_ITEM_LIMITS
        ),
    ),
    "compact": (
        f"h\n{LINES}",
        lambda spark, source, target: compact_csv_files(
            read_folder(spark, source)["path", "content"], target, SINGLE_ITEM_LIMITS
        ),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_rerun_after_crash_publishes_one_complete_version(
    spark, tmp_path, task_files, monkeypatch, name
):
    text, job = JOBS[name]
    source = put(tmp_path / "source", text)
    target = tmp_path / "target"

    class FailingTaskFiles(TaskFiles):
        def open(self, location):
            if "/files/" in location:
                raise OSError("killed")
            return super().open(location)

    task_files(FailingTaskFiles)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        # Disable cleanup to simulate a killed process.
        patch.setattr("slicewright.storage.OwnFolder.remove", lambda _: None)
        job(spark, source, str(target))
    (version_dir,) = target.iterdir()
    completed_files = get_file_identities(version_dir)
    assert completed_files and not versions(spark, str(target))

    task_files(TaskFiles)
    job(spark, source, str(target))
    assert (
        list(target.iterdir())
        == [version_dir]
        == [local(current_version(spark, str(target)))]
    )
    assert completed_files.items() <= get_file_identities(version_dir).items()
    written = read_file_tree(version_dir / "files").values()
    assert len(written) == 4
    assert_rows(
        read_published(spark, str(target), "manifest").select("sha256"),
        zip(map(plain.digest, written)),
    )


def test_new_version_is_created_only_when_input_or_limits_change(spark, tmp_path):
    source = put(tmp_path / "a.csv", f"h\n{LINES}")
    target = str(tmp_path / "target")
    first_dir = partition_csv(spark, source, target, max_items=2).folder
    before = get_file_identities(first_dir)
    assert (
        partition_csv(spark, source, target, max_items=2).folder == first_dir
        and get_file_identities(first_dir) == before
    )

    local(f"{first_dir}/files/a.csv/p_00001.csv").unlink()
    assert partition_csv(spark, source, target, max_items=2).folder == first_dir
    assert read_file_tree(first_dir)["files/a.csv/p_00001.csv"] == b"h\n3\n4\n"
    partition_csv(spark, source, target, max_items=3)
    partition_csv(spark, put(tmp_path / "a.csv", f"H\n{LINES}"), target, max_items=3)
    assert list(versions(spark, target)) == [0, 1, 2]


class RecordingReceivers:
    """Factory for receivers that log each delivery attempt to a file, then delegate to a test callback."""

    def __init__(self, tmp_path):
        self.journal = tmp_path / "journal"

    def receiver(self, should_accept):
        journal = self.journal

        def receive(offer) -> bool:
            with journal.open("a") as out:
                out.write(
                    json.dumps([offer.file, offer.content.decode(), offer.key]) + "\n"
                )
            return should_accept(offer)

        return receive

    def offered(self, file: str) -> list[str]:
        offers = [
            offer
            for offer in map(json.loads, self.journal.read_text().splitlines())
            if offer[0] == file
        ]
        assert len({key for *_, key in offers}) == len(
            {content for _, content, _ in offers}
        )
        return [content.removeprefix("h\n").strip() for _, content, _ in offers]


def test_rejected_partition_blocks_only_its_file_until_next_run(spark, tmp_path):
    recorder = RecordingReceivers(tmp_path)
    source = tmp_path / "source"
    for name, text in {
        "a": f"h\n{LINES}",
        "b": "h\n5\n6\n",
        "c": "h\n7\n",
        "header": "h\n",
    }.items():
        put(source / name, text)

    def run_delivery(should_accept, max_items: int = 1):
        offers_df = deliver_csv(
            spark,
            str(source),
            str(tmp_path / "work"),
            recorder.receiver(should_accept),
            max_items=max_items,
        )
        return offers_df.select("file", "part_id", "run_no", "accepted", "error")

    run_delivery(lambda offer: {"a": offer.part_id < 2, "b": True}[offer.file])
    run_delivery(lambda _: True)
    accepted = [
        ("a", 0, 1),
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 2),
        ("b", 0, 1),
        ("b", 1, 1),
        ("c", 0, 2),
    ]
    rejected = [("a", 2, 1, False, None), ("c", 0, 1, False, "KeyError: 'c'")]
    assert_rows(
        run_delivery(lambda _: False),
        [*((*offer, True, None) for offer in accepted), *rejected],
    )
    assert list(map(recorder.offered, "abc")) == [
        ["1", "2", "3", "3", "4"],
        ["5", "6"],
        ["7", "7"],
    ]
    assert_rows(
        run_delivery(lambda _: True, max_items=4),
        [(file, 0, 1, True, None) for file in "abc"],
    )


def test_accepted_partitions_are_not_redelivered_on_task_retry_or_rerun(
    spark, tmp_path
):
    recorder = RecordingReceivers(tmp_path)
    source = put(tmp_path / "a", f"h\n{LINES}")
    work_dir = str(tmp_path / "work")

    def crash_mid_delivery(offer) -> bool:
        if offer.part_id == 1 + TaskContext.get().attemptNumber():
            raise SystemExit("lost")
        return True

    with pytest.raises(Exception, match="lost"):
        deliver_csv(
            spark, source, work_dir, recorder.receiver(crash_mid_delivery), max_items=1
        )
    offers_df = deliver_csv(
        spark, source, work_dir, recorder.receiver(lambda _: True), max_items=1
    )
    assert_rows(
        offers_df.select("part_id", "run_no", "accepted"),
        [(n, 1 + n // 2, True) for n in range(4)],
    )
    assert recorder.offered("a") == ["1", "2", "2", "3", "3", "4"]
