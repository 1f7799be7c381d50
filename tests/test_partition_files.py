"""Tests for the file partitioning and concatenation jobs, verified against the bytes on disk."""

import json
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from slicewright.operators.limits import Limits
from slicewright.operators.pieces import inline_content
from slicewright.plans.partitioning.csv_files import (
    build_sized_line_sequences,
    partition_csv,
)
from slicewright.plans.partitioning.csv_lines import partition_as_half_width
from slicewright.plans.partitioning.json_files import load_elements, partition_json
from slicewright.plans.partitioning.splitting import (
    clear_pieces,
    compare_targets_with_lines,
    concat_pieces,
    list_pieces,
    split_files,
)
from slicewright.sinks.files import write_files, write_unbounded_files
from slicewright.sinks.versions import current_version
from tests import awkward, plain
from tests.compare import assert_rows, read_file_tree, local, put, collect_rows


def generate_staff_lines(n: int) -> list[str]:
    """Return a CSV header followed by ``n`` synthetic staff rows."""
    rows = (
        f"{i},user_{i},user_{i}@example.com,dept_{i % 10},{50000 + i * 100}"
        for i in range(1, n + 1)
    )
    return [awkward.STAFF_HEADER, *rows]


def generate_staff_records(n: int) -> list[dict]:
    """Return ``n`` synthetic staff records as dicts."""
    columns = awkward.STAFF_HEADER.split(",")
    rows = (
        (i, f"user_{i}", f"user_{i}@example.com", f"dept_{i % 10}", 50000 + i * 100)
        for i in range(n)
    )
    return [dict(zip(columns, row)) for row in rows]


def create_lines_df(spark, lines: list[str]):
    rows = [(7, 3 * n, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_pos long, line string")


@pytest.mark.parametrize(
    "n_rows, options, sizes",
    [
        (100, {"size": 1}, [1017, 1000, 1000, 1000, 519]),
        (50, {"size": 1, "header": False}, [1017, 1012, 176]),
        (100, {"size": 10}, [4408]),
        (100, {"size": 10240, "max_items": 25}, [1105, 1132, 1132, 1135]),
        (100, {"size": 1, "max_items": 10}, [445, *[472] * 8, 475]),
        (2, {"max_items": 1}, [73, 73]),
        (0, {"size": 1}, []),
    ],
)
def test_csv_partition_sizes(spark, tmp_path, n_rows, options, sizes):
    lines = generate_staff_lines(n_rows)
    n_headers = options.get("header", True)
    for source in put(tmp_path / "staff.csv", plain.join_lines(lines)), create_lines_df(
        spark, lines
    ):
        run = partition_csv(spark, source, str(tmp_path / "out"), unit="KB", **options)
        written = list(read_file_tree(f"{run.folder}/files").values())
        assert list(map(len, written)) == sizes
        assert (
            sum((plain.decode_lines(part)[n_headers:] for part in written), [])
            == lines[n_headers:]
        )
        totals = run.totals().first()
        assert (totals.n_partitions, totals.total_bytes) == (len(sizes), sum(sizes))
        assert totals.total_lines == sum(part.count(b"\n") for part in written)


@pytest.mark.parametrize("header", [True, False])
def test_partition_csv_handles_mixed_line_endings_and_invalid_utf8(
    spark, tmp_path, either_scale, header
):
    rng = Random(2)
    # Synthetic test data, intentionally malformed.
    fragments = [
        b"a,b",
        b"\n",
        b"\r",
        b"\r\n",
        "あ".encode(),
        b"\xe3\x81",
        b"\xff",
        b"x" * 70,
    ]
    sources = {
        "_mixed [1] %20.csv": "\ufeffid\r\n".encode()
        + b"".join(rng.choices(fragments, k=1500)),
        "in/crlf.csv": b"\r\n" * 700 + b"x" + b"\r\n" * 700,
        "in/long.csv": b"h" * 450 + b"\r" + b"y" * 40_000 + b"\r\nlast",
        "empty.csv": b"",
    }
    for name, content in sources.items():
        put(tmp_path / "source" / name, content)
    target = str(tmp_path / "out [a] {b}")
    run = partition_csv(
        spark, str(tmp_path / "source"), target, size=1, unit="KB", header=header
    )

    expected = {
        (name, f"p_{n:05}.csv"): text.encode()
        for name, content in sources.items()
        for n, text in enumerate(
            plain.csv_partitions(plain.decode_lines(content), 1024, 0, header)
        )
    }
    assert read_file_tree(f"{run.folder}/files") == {
        "/".join(k): v for k, v in expected.items()
    }
    assert_rows(
        run.manifest.select("file", "name", "n_bytes", "n_lines", "sha256"),
        [
            (*key, len(text), text.count(b"\n"), plain.digest(text))
            for key, text in expected.items()
        ],
    )


@pytest.mark.parametrize("job", [partition_csv, partition_json])
def test_invalid_arguments_raise_before_writing_output(spark, tmp_path, job):
    with pytest.raises(ValueError):
        job(spark, str(tmp_path / "missing"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "missing"), str(tmp_path / "out"), size=1)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "n_items, options, counts",
    [
        (50, {"size": 1}, [11, 10, 10, 10, 9]),
        (5, {"size": 10}, [5]),
        (100, {"size": 1}, [11, *[10] * 8, 9]),
        (50, {"size": 10240, "max_items": 10}, [10] * 5),
        (0, {"size": 1}, []),
    ],
)
def test_json_partition_counts(spark, tmp_path, n_items, options, counts):
    source = put(
        tmp_path / "staff.json", json.dumps(generate_staff_records(n_items), indent=2)
    )
    run = partition_json(spark, source, str(tmp_path / "out"), unit="KB", **options)
    arrays = [
        json.loads(text) for text in read_file_tree(f"{run.folder}/files").values()
    ]
    assert list(map(len, arrays)) == counts
    assert sum(arrays, []) == generate_staff_records(n_items)
    assert collect_rows(run.totals().select("n_partitions", "total_items")) == [
        (len(counts), n_items)
    ]


def test_invalid_json_files_are_quarantined_without_failing_job(
    spark, tmp_path, either_scale
):
    valid_json = "\ufeff" + f"[{', '.join(awkward.JSON_ELEMENTS)}, \"{'😀' * 300}\"]"
    for name, text in {
        "good": valid_json,
        "object": "{}",
        "empty": "",
        "cut": valid_json[:-1],
        "bad": "[x]",
    }.items():
        put(tmp_path / "source" / name, text)
    run = partition_json(
        spark, str(tmp_path / "source"), str(tmp_path / "out"), size=1, unit="KB"
    )

    expected = [
        text.encode()
        for _, text in plain.json_partitions(
            plain.parse_json_array(valid_json)[1], 1024
        )
    ]
    assert list(read_file_tree(f"{run.folder}/files").values()) == expected
    assert {row.file: row.reason.split()[-1] for row in run.rejected.collect()} == {
        "object": "array",
        "empty": "array",
        "cut": "closed",
        "bad": "malformed",
    }
    load_result = load_elements(
        spark, str(tmp_path / "source"), str(tmp_path / "elements")
    )
    assert_rows(load_result.quarantine, collect_rows(run.rejected))


def test_rerun_exposes_no_stale_or_partial_files(spark, tmp_path):
    lines_df = create_lines_df(spark, generate_staff_lines(30))
    target = str(tmp_path)
    first_run = partition_csv(spark, lines_df, target, max_items=5)

    failing_df = lines_df.withColumn(
        "line", F.expr("if(line_pos < 60, line, raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        partition_csv(spark, failing_df, target, max_items=5, header=False)
    assert [path.name for path in tmp_path.iterdir()] == [local(first_run.folder).name]

    put(tmp_path / "v0000000001-killed" / "files" / "7" / "p_00000.csv", "partial")
    assert current_version(spark, target) == first_run.folder
    partition_csv(spark, lines_df, target, max_items=20)
    assert list(read_file_tree(f"{current_version(spark, target)}/files")) == [
        "7/p_00000.csv",
        "7/p_00001.csv",
    ]


def test_write_task_retry_is_idempotent(spark, tmp_path):
    def fail_first_attempt(pieces, files):
        yield from inline_content(pieces, files)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    pieces_df = spark.range(40).selectExpr(
        "id % 4 AS file", "id", "concat(id, ',') AS content"
    )
    write_files(
        pieces_df, str(tmp_path), ["file"], "id", str, content=fail_first_attempt
    )
    expected = {
        str(n): "".join(f"{i}," for i in range(n, 40, 4)).encode() for n in range(4)
    }
    assert read_file_tree(tmp_path) == expected


def test_large_file_write_merges_and_removes_temporary_parts(
    spark, tmp_path, as_if_large
):
    pieces_df = spark.range(203).selectExpr(
        "id div 100 AS file", "id", "concat(id, ',') AS content"
    )
    manifest_df = write_unbounded_files(
        pieces_df, str(tmp_path), ["file"], "id", {0: "large", 2: "small"}.get
    )
    contents = [
        "".join(f"{i}," for i in range(n, min(n + 100, 203))).encode()
        for n in (0, 100, 200)
    ]
    assert read_file_tree(tmp_path) == {"large": contents[0], "small": contents[2]}
    assert_rows(
        manifest_df.select("file", "sha256"), enumerate(map(plain.digest, contents))
    )


@pytest.mark.parametrize("gap", [1, 1000])
def test_half_width_partitioning_handles_null_keys_duplicates_and_nonzero_start(
    spark, either_scale, gap
):
    file_specs = {None: (0, 30), 1: (-7, 30), 2: (3, 5), 3: (-2, 9), 4: (1, 1)}
    files = {
        key: [f"ＩＤ{key}", *("ガ" * (n % 3) for n in range(1, length))]
        for key, (_, length) in file_specs.items()
    }
    rows = [
        (key, file_specs[key][0] + n * gap, line)
        for key, lines in files.items()
        for n, line in enumerate(lines)
    ]
    # Duplicate data lines are kept, duplicate headers count once, and lines with a null position are dropped.
    rows += [
        (2, 3 + 4 * gap, files[2][4]),
        (2, 3, files[2][0]),
        (1, None, "x"),
        (3, None, "x"),
        (5, 0, None),
    ]
    files[2].append(files[2][4])
    lines_df = spark.createDataFrame(rows, "file_id long, line_pos long, line string")
    partitions = {
        key: plain.csv_partitions(list(map(plain.narrow, lines)), 40)
        for key, lines in files.items()
    }
    expected = [
        (key, part_id, text)
        for key in partitions
        for part_id, text in enumerate(partitions[key])
    ]
    assert_rows(
        partition_as_half_width(lines_df, Limits(40)).select(
            "file_id", "part_id", "text"
        ),
        expected,
    )


@pytest.mark.parametrize("per_piece, n_pieces", [(500, 20), (22, 455), (50_000, 1)])
def test_split_concat_roundtrip(spark, tmp_path, per_piece, n_pieces):
    text = "\ufeff" + plain.join_lines([*generate_staff_lines(9998), ""])
    put(tmp_path / "out" / "staff.csv", "an older target")
    source = put(tmp_path / "staff.csv", text)
    work_dir = str(tmp_path / "work")
    split = split_files(spark, source, work_dir, lines_per_piece=per_piece)
    targets_df = concat_pieces(split, str(tmp_path / "out"))
    assert collect_rows(targets_df.select("n_pieces", "n_lines")) == [
        (n_pieces, 10_000)
    ]
    assert read_file_tree(tmp_path / "out") == {"staff.csv": text.encode()}
    assert len(read_file_tree(f"{split.folder.location}/files")) == n_pieces


def test_comparison_detects_modified_target(spark, tmp_path):
    lines_df = create_lines_df(spark, generate_staff_lines(5))
    targets_df = concat_pieces(
        split_files(spark, lines_df, str(tmp_path / "work")), str(tmp_path)
    )
    original = (tmp_path / "7").read_bytes()
    for content in (
        original,
        original + b"\n",
        original.replace(b"user_3", b"user_4"),
        original[:-1],
    ):
        put(tmp_path / "7", content)
        sized_targets_df = targets_df.withColumn("n_bytes", F.lit(len(content)))
        assert compare_targets_with_lines(
            sized_targets_df, lines_df
        ).first().identical == (content == original)


def test_shared_ordering_handles_null_keys_null_lines_and_duplicates(
    spark, either_scale, tmp_path
):
    files = {
        None: ["a"] * 30,
        1: [f"é{n}" for n in range(30)] + [None] * 30,
        2: ["", "b", ""],
    }
    rows = [
        (key, 2 * n, line)
        for key, lines in files.items()
        for n, line in enumerate(lines)
    ] + [(2, 2, "b")]
    lines_df = spark.createDataFrame(rows, "file_id long, line_pos long, line string")
    ordered = build_sized_line_sequences(lines_df).totalled(offset=F.col("size"))
    split = split_files(
        spark, lines_df, str(tmp_path / "work"), lines_per_piece=7, ordered=ordered
    )
    targets_df = concat_pieces(split, str(tmp_path / "out"))
    expected = plain.join_lines(files[1][:30]).encode()
    assert read_file_tree(tmp_path / "out") == {
        "None": b"a\n" * 30,
        "1": expected,
        "2": b"\nb\nb\n\n",
    }
    for content in expected, expected.replace(b"29", b"92"):
        put(tmp_path / "out" / "1", content)
        result_df = compare_targets_with_lines(targets_df, lines_df, ordered).select(
            "file_id", "n_pieces", "identical"
        )
        assert_rows(result_df, [(1, 9, content == expected), (2, 1, True)])


def test_work_folders_are_isolated_by_correlation_id(spark, tmp_path):
    lines_df = create_lines_df(spark, generate_staff_lines(9))
    work_dir = str(tmp_path)

    def run_split(correlation_id: str, lines_per_piece):
        return split_files(
            spark,
            lines_df,
            work_dir,
            lines_per_piece=lines_per_piece,
            correlation_id=correlation_id,
        )

    run_split("a", 1), run_split("b", 4)
    rerun = run_split("a", 5)
    assert list_pieces(spark, work_dir, "a").count() == 2

    concat_pieces(rerun, str(tmp_path / "out"), remove_pieces=True)
    assert not local(rerun.folder.location).exists()
    assert [list_pieces(spark, work_dir, name).count() for name in "ab"] == [0, 3]
    clear_pieces(spark, work_dir, "b")
    assert list_pieces(spark, work_dir, "b").isEmpty()

    for invalid_args in ("a", 0), ("a", "5"), ("a", 1.5), ("../a", 5):
        with pytest.raises(ValueError):
            run_split(*invalid_args)
