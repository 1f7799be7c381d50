"""Test the CLI using the shared test SparkSession."""

import re
from pathlib import Path

import pytest

from slicewright import cli
from slicewright.sinks.tables import read_published
from slicewright.sinks.versions import current_version
from slicewright.standard import discover_standard_queries
from tests.compare import read_file_tree, put


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*arguments) -> str:
        cli.main(list(map(str, arguments)))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_partition_csv_reports_totals_and_writes_files(spark, run, tmp_path):
    source = put(tmp_path / "a.csv", "h\n1\n2\n3")
    assert "|a.csv|2|10|5|" in run(
        "partition-csv", source, tmp_path / "out", "--max-items", 2
    )
    output_files = read_file_tree(
        f"{current_version(spark, str(tmp_path / 'out'))}/files"
    )
    assert output_files == {
        "a.csv/p_00000.csv": b"h\n1\n2\n",
        "a.csv/p_00001.csv": b"h\n3\n",
    }


@pytest.mark.parametrize(
    "arguments, shown",
    [
        ("partition-json {source} {target} --size 1 --unit KB", "|a.txt|1|5|2|"),
        ("split {source} {target} --lines-per-piece 1 --correlation-id x", "s_00001"),
        ("concat {source}/a.txt {source}/a.txt {target}", "|14|"),
        (
            "concat-parts {source}/a.txt {source}/a.txt {target} --part-bytes 9",
            "|2|0|9|5|",
        ),
        ("partition-json-lines {source} {target} --max-items 1", "|a.txt|0|0|0|"),
        ("partition-arrivals {source} {target} --max-items 1", "|version_no|"),
        ("follow-logs {source} {target}", "|byte_offset|"),
        ("follow-metrics {source} {target}", "||0|2|0|"),
        ("count-lines {source}", "|a.txt|OK|7|2|"),
        ("count-items {source}", "|a.txt|OK|NULL|2|6|"),
        ("browse {source}", "|a.txt|false|7|0|"),
        (
            "download {source} a.txt gone",
            '|a.txt|OK|{"name":"a.txt","size":7,"content":"WzEsCjJdCg=="}|',
        ),
        ("watch {source} {target}", "|0|a.txt|upload|7|"),
        ("list-logs {source}", "|a.txt|0|7|"),
        ("tail {source} --lines 1", "|2]|"),
        ("search [ {source}", "|[1,|"),
        ("ingest-logs {source} {target}", "|exception|"),
    ],
)
def test_file_commands(run, tmp_path, arguments, shown):
    put(tmp_path / "in" / "a.txt", "[1,\n2]\n")
    assert shown in run(
        *arguments.format(source=tmp_path / "in", target=tmp_path / "out").split()
    )


def test_standard_query_can_be_published(spark, run, sample_tables, tmp_path):
    run("--out", tmp_path, "query", "chunked_download", sample_tables)
    assert read_published(spark, str(tmp_path)).where("done").count() > 0


def test_invalid_arguments_exit_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("partition-csv", tmp_path, tmp_path)
    assert "positive size limit" in capsys.readouterr().err


def test_catalogue_matches_standard_query_docstrings():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    descriptions = dict(
        re.findall(r"^\| \[`(\w+)`\]\S+ \| (.*) \|$", catalogue, re.MULTILINE)
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_standard_queries().items()
    }
