"""Test the drop folder jobs' file output, validation and reporting beyond their standard query results."""

import base64
from datetime import UTC, datetime

import pytest

from slicewright.functions.binary import sha256
from slicewright.operators.limits import Limits
from slicewright.plans.drop_folder.catalog import (
    browse,
    count_lines,
    list_folder,
    list_folders,
)
from slicewright.plans.drop_folder.concat import concat_files, run_concat_requests
from slicewright.plans.drop_folder.transfers import (
    chunk_files,
    chunk_from_filesystem,
    download_from_filesystem,
    reassemble_uploads,
    reassemble_files,
    serve_downloads,
)
from slicewright.plans.partitioning.requests import (
    RUN_KEY,
    run_csv_requests,
    run_json_requests,
)
from slicewright.plans.partitioning.uploads import partition_csv_content
from slicewright.sources.files import Listing
from slicewright.sources.schemas import TABLE_SCHEMAS
from slicewright.sources.tables import read_table
from tests import plain
from tests.compare import assert_rows, read_file_tree, local, put, collect_rows


def day(n: int) -> datetime:
    return datetime(2025, 1, n, tzinfo=UTC)


def create_uploads_df(spark, files: dict[str, bytes]):
    rows = [
        (n, day(1), path, path, 0, None, "upload", files[path])
        for n, path in enumerate(files)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["uploads"])


def test_counts_lines_and_bytes_on_filesystem(spark, tmp_path, either_scale):
    # Synthetic edge cases, including deliberately invalid UTF-8.
    files = {
        "ends": b"x\ny\n",
        "_open": b"x\ny",
        ".empty": b"",
        "deep/er/bom": b"\xef\xbb\xbfx\r\ny\r",
        "wide": "あ\n".encode() * 150,
        "invalid": b"bad\xff\xe3\n\nz",
    }
    for name, content in files.items():
        put(tmp_path / "in" / name, content)
    counts_df = count_lines(spark, [str(tmp_path / "in"), str(tmp_path / "gone")])
    expected = [
        (f"in/{name}", "OK", len(data), data.count(b"\n"))
        for name, data in files.items()
    ]
    assert_rows(counts_df, [*expected, ("gone", "NOT_FOUND", None, None)])


def test_unreadable_file_does_not_fail_other_files(spark, tmp_path, monkeypatch):
    put(tmp_path / "a", "x\n"), put(tmp_path / "b", "y\n")
    listing = Listing.of(spark, str(tmp_path))
    monkeypatch.setattr(Listing, "of", lambda *_: listing)
    (tmp_path / "b").unlink()
    counts_df = count_lines(spark, str(tmp_path))
    assert_rows(
        counts_df, [("a", "OK", 2, 1), ("b", "IO_OPERATION_FAILED", None, None)]
    )


def test_lists_single_folder(spark, awkward_tables):
    uploads_df = read_table(spark, awkward_tables, "uploads")
    all_entries = collect_rows(list_folders(uploads_df))
    for folder in "", "bad":
        assert_rows(
            list_folder(uploads_df, folder),
            [row for row in all_entries if row[0] == folder],
        )
    with pytest.raises(FileNotFoundError):
        list_folder(uploads_df, "BAD")
    with pytest.raises(NotADirectoryError):
        list_folder(uploads_df, "same.txt")


def test_browses_folder_on_filesystem(spark, tmp_path):
    for name in "b", "A", "a", "z/inner":
        put(tmp_path / name, "123")
    assert_rows(
        browse(spark, str(tmp_path)).drop("folder"),
        [("z", True, 0, 0), ("A", False, 3, 1), ("a", False, 3, 2), ("b", False, 3, 3)],
    )
    with pytest.raises(FileNotFoundError):
        browse(spark, str(tmp_path / "gone"))
    with pytest.raises(NotADirectoryError):
        browse(spark, str(tmp_path / "a"))


def test_concatenates_files_on_filesystem(spark, tmp_path):
    path_a = put(tmp_path / "a", b"1\r")
    path_b = put(tmp_path / "in/b", b"\xff2")
    target = tmp_path / "out/all"
    for sources, expected in (
        ([path_b, path_a, path_b], b"\xff21\r\xff2"),
        ([], b""),
        ([path_a], b"1\r"),
    ):
        assert concat_files(spark, sources, str(target)).first().n_bytes == len(
            expected
        )
        assert read_file_tree(target.parent) == {"all": expected}
    with pytest.raises(FileNotFoundError):
        concat_files(spark, [path_b, str(tmp_path / "gone")], str(target))
    with pytest.raises(IsADirectoryError):
        concat_files(spark, [str(tmp_path / "in")], str(target))
    with pytest.raises(ValueError):
        concat_files(spark, [path_a, str(target)], str(target))
    assert target.read_bytes() == b"1\r"


def test_concat_requests_write_latest_result_and_prevent_path_traversal(
    spark, tmp_path
):
    requests = [
        (1, day(2), ["a", "b"], "shared"),
        (2, day(1), ["b"], "shared"),
        (3, day(3), ["gone"], "shared"),
        (4, day(1), ["a"], "../escape"),
        (5, day(1), None, None),
        (6, day(1), ["b", "b"], "tmp"),
    ]
    put(tmp_path / "out" / "shared", "an older result")
    requests = spark.createDataFrame(requests, TABLE_SCHEMAS["concat_requests"])
    run_concat_requests(
        requests,
        create_uploads_df(spark, {"a": b"A", "b": b"B"}),
        str(tmp_path / "out"),
    )
    assert read_file_tree(tmp_path) == {
        "out/shared": b"AB",
        "out/%../escape": b"A",
        "out/tmp/result.csv": b"",
        "out/tmp%file": b"BB",
    }


def test_valid_target_names_are_preserved(spark, tmp_path):
    valid_names = ["x" * 230, "あ" * 85, "100%.csv", "/".join(["folder" * 30] * 15)]
    requests = [
        (n, day(1), ["a"], target)
        for n, target in enumerate([*valid_names, "y" * 256, "z/" * 3000 + "z"])
    ]
    requests = spark.createDataFrame(requests, TABLE_SCHEMAS["concat_requests"])
    run_concat_requests(requests, create_uploads_df(spark, {"a": b"A"}), str(tmp_path))
    output_files = read_file_tree(tmp_path)
    assert (
        set(valid_names) <= output_files.keys()
        and list(output_files.values()) == [b"A"] * 6
    )


def test_downloads_from_filesystem(spark, tmp_path):
    put(tmp_path / "root/in/_a", b"\xff"), put(tmp_path / "root/empty", b""), put(
        tmp_path / "outside", b"x"
    )
    paths = [
        ("in/_a",),
        ("in/_a",),
        ("empty",),
        ("in",),
        ("gone",),
        ("empty/x",),
        ("../outside",),
        (None,),
    ]
    assert_rows(
        download_from_filesystem(
            spark.createDataFrame(paths, "path string"), str(tmp_path / "root")
        ).drop("error"),
        [
            ("in/_a", "OK", "_a", 1, "/w=="),
            ("empty", "OK", "empty", 0, ""),
            ("in", "IS_DIRECTORY", None, None, None),
        ]
        + [
            (path, "NOT_FOUND", None, None, None)
            for path in ("gone", "empty/x", "../outside")
        ],
    )


def test_serve_downloads_treats_paths_literally_and_handles_unreadable_file(
    spark, tmp_path, locked_paths
):
    files = {
        "in/a": b"\xff" * 100,
        "%": b"",
        'in/受注 "1"\t\x1f.csv': b"x",
        "n" * 255: b"long",
    }
    for name, content in {**files, "in/locked": b"x"}.items():
        put(tmp_path / name, content)
    missing_paths = [
        "",
        "/in/a",
        "in/",
        "in//a",
        "./in/a",
        "in/../in/a",
        "IN/A",
        "in/a/b",
        "in/a\0",
        "n" * 256,
        "d/" * 3000,
    ]
    expected = [
        (
            path,
            "OK",
            {
                "name": path.split("/")[-1],
                "size": len(data),
                "content": base64.b64encode(data).decode(),
            },
        )
        for path, data in files.items()
    ]
    expected += [
        (path, "NOT_FOUND", {"error": f"File not found: {path}"})
        for path in missing_paths
    ]
    expected += [("in", "IS_DIRECTORY", {"error": "Path is a directory: in"})]
    expected += [("in/locked", "IO_OPERATION_FAILED", {"error": "no access"})]
    requests = spark.createDataFrame(
        [(None,), *[row[:1] for row in expected] * 2], "path string"
    )
    responses_df = serve_downloads(requests, str(tmp_path))
    assert_rows(
        responses_df,
        [
            (path, status, plain.to_json(response))
            for path, status, response in expected
        ],
    )
    assert serve_downloads(requests.where("path IS NULL"), str(tmp_path)).isEmpty()


def test_json_run_log_records_every_partition(spark, tmp_path):
    requests = spark.createDataFrame(
        [(1, day(1), "json", "a", "0", None, "2", None)],
        TABLE_SCHEMAS["partition_requests"],
    )
    result = run_json_requests(
        requests, create_uploads_df(spark, {"a": b"[1, 22, 333]"}), str(tmp_path)
    )
    assert_rows(
        result.run_log.select("part_id", "n_bytes", "n_items"), [(0, 6, 2), (1, 5, 1)]
    )


def test_target_path_conflict_fails_only_its_request(spark, tmp_path, either_scale):
    existing_files = {"folder/inner": b"kept", "file": b"kept"}
    for name, content in existing_files.items():
        put(tmp_path / name, content)
    targets = ["folder", "file/a", "file/b/c", "new"]
    requests = [(n, day(1), ["a"] * 20, target) for n, target in enumerate(targets)]
    requests = spark.createDataFrame(requests, TABLE_SCHEMAS["concat_requests"])
    responses_df = run_concat_requests(
        requests, create_uploads_df(spark, {"a": b"A"}), str(tmp_path)
    )
    expected_failures = [(n, "IO_OPERATION_FAILED", None) for n in range(3)]
    assert_rows(
        responses_df.select("request_id", "status", "n_files"),
        [*expected_failures, (3, "OK", 20)],
    )
    assert read_file_tree(tmp_path) == {**existing_files, "new": b"A" * 20}


def test_csv_run_log_records_every_partition(spark, tmp_path):
    requests = [(n, day(1), "csv", "a", "0", None, "2", None) for n in (1, 2)]
    requests = spark.createDataFrame(requests, TABLE_SCHEMAS["partition_requests"])
    result = run_csv_requests(
        requests, create_uploads_df(spark, {"a": b"h\n1\n22\n333"}), str(tmp_path)
    )
    joined_df = result.totals.join(result.run_log, RUN_KEY)
    assert_rows(
        joined_df.select("request_id", "part_id", "n_bytes", "n_lines"),
        [
            (request_id, *part)
            for request_id in (1, 2)
            for part in ((0, 7, 3), (1, 6, 2))
        ],
    )


def test_long_header_is_repeated_across_batches(spark):
    lines = ["h" * 100_000, *map(str, range(200))]
    files_df = create_uploads_df(
        spark, {"a.csv": plain.join_lines(lines).encode()}
    ).select("content")
    partitions_df = partition_csv_content(files_df, Limits(1024)).select(
        "part_id", sha256("text")
    )
    assert_rows(
        partitions_df, enumerate(map(plain.digest, plain.csv_partitions(lines, 1024)))
    )


def test_chunking_round_trips_at_chunk_size_boundaries(spark):
    files = [(n, bytes(range(250, 256))[:n]) for n in (0, 1, 3, 4, 6)]
    chunks_df = chunk_files(spark.createDataFrame(files, "id int, content binary"), 3)
    assert_rows(
        chunks_df.select("id", "chunk_no", "n_read", "next_offset", "done"),
        [(0, 0, 0, 0, True), (1, 0, 1, 1, True), (3, 0, 3, 3, True)]
        + [
            (4, 0, 3, 3, False),
            (4, 1, 1, 4, True),
            (6, 0, 3, 3, False),
            (6, 1, 3, 6, True),
        ],
    )
    assert_rows(reassemble_files(chunks_df, "id"), files)


def test_filesystem_chunks_match_upload_chunks(spark, tmp_path):
    files = {"empty": b"", "in/exact": bytes(200), "longer": bytes(range(256))}
    for name, content in files.items():
        put(tmp_path / name, content)
    upload_chunks_df = chunk_files(
        create_uploads_df(spark, files).select("path", "content"), 100
    )
    assert_rows(
        chunk_from_filesystem(spark, str(tmp_path), 100), collect_rows(upload_chunks_df)
    )


def test_reassembly_stores_files_and_quarantines_invalid_calls(spark, tmp_path):
    valid_base64 = base64.b64encode(b"\xffok").decode()
    steps = [
        ("chunk", valid_base64),
        ("start", None),
        ("chunk", valid_base64),
        ("chunk", "?"),
        ("chunk", "IQ"),
    ]
    steps += [("end", None), ("chunk", valid_base64)]
    calls = [
        ("s", n, day(1), step, "/in/a.bin", payload)
        for n, (step, payload) in enumerate(steps)
    ]
    result = reassemble_uploads(
        spark.createDataFrame(calls, TABLE_SCHEMAS["transfer_calls"]), str(tmp_path)
    )
    stored_path = local(result.accepted.first().location)
    assert (
        stored_path.match("files/s/in/a.bin") and stored_path.read_bytes() == b"\xffok!"
    )
    assert_rows(
        result.quarantine,
        [
            ("s", 0, "the session wasn't started", valid_base64),
            ("s", 3, "the content isn't valid base64", "?"),
            ("s", 6, "the session had ended", valid_base64),
        ],
    )
