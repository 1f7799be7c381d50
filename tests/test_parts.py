"""Tests for concatenation into ordered parts, verified against the bytes on disk."""

from random import Random

import pytest

from slicewright.plans.drop_folder.parts import (
    MultipartTarget,
    concat_parts,
    load_parts,
)
from tests import plain
from tests.compare import read_file_tree, get_file_identities, put


def assert_stored(
    parts: MultipartTarget, sources: dict[int, bytes], part_bytes: int
) -> None:
    concatenated = b"".join(sources.values())
    files = read_file_tree(parts.folder)
    assert list(files.values()) == [
        concatenated[n : n + part_bytes]
        for n in range(0, len(concatenated), part_bytes)
    ]
    offset = 0
    for row in parts.index.orderBy("target_offset").collect():
        chunk = files[row.name][row.part_offset :][: row.n_bytes]
        assert chunk == sources[row.file_id][row.source_offset :][: row.n_bytes] != b""
        assert (row.target_offset, row.part_no, row.sha256) == (
            offset,
            offset // part_bytes,
            plain.digest(chunk),
        )
        offset += row.n_bytes
    assert offset == len(concatenated)


def test_concatenates_binary_files_in_list_order_across_tasks(spark, tmp_path, reads):
    files = {
        "z": Random(0).randbytes(30_500),
        "empty": b"",
        "a": b"\r\n\xff" * 500,
        "m": b"x",
    }
    paths = {name: put(tmp_path / name, content) for name, content in files.items()}
    source_names = [*files, "a"]
    parts = concat_parts(
        spark, [paths[name] for name in source_names], str(tmp_path / "out"), 1000
    )
    assert_stored(parts, dict(enumerate(files[name] for name in source_names)), 1000)
    reads_by_task = plain.groups(
        [read for read in reads() if read[0].endswith("/z")], lambda read: read[2]
    )
    assert (
        max(
            sum(n_bytes for _, n_bytes, _ in task_reads)
            for task_reads in reads_by_task.values()
        )
        < 20_000
    )


def test_parts_split_at_arbitrary_byte_offsets_within_lines(
    spark, tmp_path, either_scale
):
    files = {-1: ["\ufeffh", "", "", "語" * 200], 7: [f"é{n}" for n in range(100)]}
    rows = [
        (file_id, 3 * n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines)
    ]
    lines_df = spark.createDataFrame(rows, "file_id long, line_pos long, line string")
    parts = concat_parts(spark, lines_df, str(tmp_path), 64)
    assert_stored(
        parts,
        {file_id: plain.join_lines(lines).encode() for file_id, lines in files.items()},
        64,
    )


def test_invalid_input_preserves_target_and_rerun_replaces_it(spark, tmp_path):
    source = put(tmp_path / "a", b"12345")
    target = str(tmp_path / "out")
    concat_parts(spark, [source] * 2, target, 4)
    before = get_file_identities(target)
    with pytest.raises(FileNotFoundError):
        concat_parts(spark, [source, f"{source}-gone"], target, 4)
    with pytest.raises(ValueError):
        concat_parts(spark, [source], target, 0)
    assert get_file_identities(target) == before
    concat_parts(spark, [source], target, 4)
    assert_stored(load_parts(spark, target), {0: b"12345"}, 4)
