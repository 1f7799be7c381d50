"""Test recursive listing and usage aggregation of directory trees on the filesystem."""

import pytest

from slicewright.plans.drop_folder.catalog import browse_tree, tree_usage
from slicewright.sources.files import _HANDED_ON, Listing, _FolderWalker
from slicewright.storage import TaskFiles
from tests.compare import assert_rows, put


def test_large_tree_is_listed_in_browser_order_without_opening_files(
    spark, tmp_path, as_if_large, reads
):
    for name in [
        *(f"in/{'aA'[n % 2]}{n // 2}" for n in range(60)),
        "in/zz/_語 [1]",
        ".hidden",
    ]:
        put(tmp_path / name, name)
    (tmp_path / "Nothing").mkdir()

    def iter_expected_rows(folder, subfolders, files):
        relative_path = "/".join(folder.relative_to(tmp_path).parts)
        for pos, name in enumerate(
            sorted(
                subfolders + files, key=lambda name: (name in files, name.lower(), name)
            )
        ):
            yield relative_path, name, name in subfolders, (
                0 if name in subfolders else (folder / name).stat().st_size
            ), pos

    assert_rows(
        browse_tree(spark, str(tmp_path)),
        [row for entry in tmp_path.walk() for row in iter_expected_rows(*entry)],
    )
    assert not reads()


def test_job_count_is_independent_of_tree_depth(spark, tmp_path):
    def count_jobs(depth: int) -> int:
        for n in range(40):
            put(tmp_path / f"{depth}/{n}/{'below/' * depth}file", "")
        spark.sparkContext.setJobGroup(job_group := f"{tmp_path.name}{depth}", "")
        assert Listing.of(spark, f"{tmp_path}/{depth}").n_entries == 40 * (depth + 2)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(10) == count_jobs(1)


def test_task_defers_folders_beyond_its_entry_limit(tmp_path, monkeypatch):
    monkeypatch.setattr("slicewright.sources.files._WALK_ENTRIES", 20)
    for n in range(125):
        put(tmp_path / f"{n % 5}/{n % 25}/{n}", "")
    pending_folders = [{"name": "", "location": f"file:{tmp_path}"}]
    listed_names = []
    while pending_folders:
        rows = list(
            _FolderWalker(
                TaskFiles({}), recursive=True, since=None, is_alone=False
            ).rows([pending_folders.pop()])
        )
        assert len(rows) < 50
        pending_folders += [row for row in rows if row["kind"] == _HANDED_ON]
        listed_names += [row["name"] for row in rows if row["kind"] != _HANDED_ON]
    assert sorted(listed_names) == sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*")
    )


def test_usage_reports_unreadable_files(spark, tmp_path, locked_paths):
    for name in "a", "in/b", "in/deep/locked.csv":
        put(tmp_path / name, "1\n2\n3")
    expected = [
        ("", 0, 1, 3, 10, 4, 1),
        ("in", 1, 1, 2, 5, 2, 1),
        ("in/deep", 2, 1, 1, 0, 0, 1),
    ]
    assert_rows(tree_usage(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("job", [browse_tree, tree_usage])
def test_root_must_be_a_folder(spark, tmp_path, job):
    assert_rows(job(spark, str(tmp_path)), [])
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "missing"))
    with pytest.raises(NotADirectoryError):
        job(spark, put(tmp_path / "file", ""))
