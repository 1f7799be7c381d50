"""Test standard queries whose results may vary within bounds or are learned from the data."""

from bisect import bisect_left, bisect_right
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from slicewright.plans.logs.parsing import count_events_hourly
from slicewright.plans.logs.templates import assign_templates, log_template_mining
from slicewright.plans.metrics.forecast import blocked_alert_forecast, forecast_alerts
from slicewright.plans.partitioning.csv_lines import partition_even_bytes
from slicewright.plans.partitioning.profiling import line_size_quantiles
from slicewright.plans.partitioning.splitting import split_files_job
from slicewright.sources.schemas import TABLE_SCHEMAS
from tests import expected, plain
from tests.compare import assert_rows, local, collect_rows


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_even_byte_partitions_stay_within_bounds(spark, tables, either_scale):
    lines_by_file = expected.csv_files(tables)
    rows_by_file = plain.groups(
        collect_rows(partition_even_bytes(spark, tables)), itemgetter(0), itemgetter(1)
    )
    assert rows_by_file.keys() == lines_by_file.keys()
    for file_id, rows in rows_by_file.items():
        _, _, line_sizes, part_ids = map(list, zip(*rows))
        assert line_sizes == [
            plain.n_bytes(line) + 1 for line in lines_by_file[file_id]
        ]
        assert part_ids == sorted(part_ids) and len(set(part_ids)) <= -(
            -sum(line_sizes) // 10240
        )
        for part in plain.groups(rows, itemgetter(3)).values():
            assert sum(row[2] for row in part) <= 10240 + max(row[2] for row in part)


def test_quantiles_are_within_rank_error_tolerance(spark, tables):
    lines_by_file = expected.csv_files(tables)
    rows = collect_rows(line_size_quantiles(spark, tables))
    assert len(rows) == len(lines_by_file)
    for file_id, n_lines, max_bytes, *quantiles in rows:
        line_sizes = sorted(plain.n_bytes(line) + 1 for line in lines_by_file[file_id])
        assert (n_lines, max_bytes) == (len(line_sizes), line_sizes[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(line_sizes, value) + 1, bisect_right(line_sizes, value) + 1
            )
            assert (
                min(abs(rank - probability * n_lines) for rank in ranks)
                <= 0.005 * n_lines + 1
            )


def test_split_manifest_matches_output_files(spark, tables):
    manifest_df = split_files_job(spark, tables)
    assert_rows(
        manifest_df.drop("location"),
        [
            (
                file_id,
                n,
                f"s_{n:05}",
                text.count("\n"),
                plain.n_bytes(text),
                plain.digest(text),
            )
            for file_id, lines in expected.csv_files(tables).items()
            for n, text in enumerate(plain.csv_partitions(lines, 0, 500, header=False))
        ],
    )
    assert all(
        plain.digest(local(row.location).read_bytes()) == row.sha256
        for row in manifest_df.collect()
    )


def test_approx_distinct_event_counts_are_within_tolerance(spark):
    large_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'FATAL', 'error')", "0", "string(id % 30000)"
    )
    small_df = spark.createDataFrame(
        [("INFO", 1, "a"), ("INFO", 1, "A"), ("ERROR", 1, ""), ("INFO", 99, "b")]
    )
    line_col = F.format_string(
        "%s 2025-01-01 0%d:59:59,999 [t] [processor: p; event: %s] a: b",
        *small_df.columns,
    )
    first_hour, second_hour = sorted(
        collect_rows(
            count_events_hourly(small_df.union(large_df).select(line_col.alias("line")))
        )
    )
    assert first_hour == (
        1735689600000,
        90_000,
        pytest.approx(30_000, rel=0.03),
        pytest.approx(10_000, rel=0.03),
    )
    assert second_hour == (1735693200000, 2, 2, 0)


def test_mines_templates_from_log_messages(spark, either_scale):
    rng = Random(3)
    # Format strings for synthetic log messages, keyed by the template expected to be mined from them.
    message_formats = {
        "user <*> signed in": "user {} signed in",
        "user <*> signed out": "user {} signed  out",
        "evicted key <*>": "evicted key {} {}",
        "disk is <*>% full": "disk is {n}% full",
        "queue is empty": "queue is empty",
        "<*> 件数=<*>": "{}の取込 件数={n}",
        "": "",
    }
    templates = rng.choices(list(message_formats), k=700)

    def generate_message(template: str) -> str | None:
        words = ("".join(rng.choices("aeiouklmn", k=3)) for _ in range(2))
        return message_formats[template].format(*words, n=rng.randrange(500)) or None

    rows = [
        (n, 1, 0, "INFO", None, generate_message(t), None, None)
        for n, t in enumerate(templates)
    ]
    assigned_df = assign_templates(
        spark.createDataFrame(rows + rows[:50], TABLE_SCHEMAS["log_entries"])
    )
    assert_rows(assigned_df.select("entry_id", "template"), enumerate(templates))


def test_assigns_one_template_per_entry(spark, tables):
    assigned_df = log_template_mining(spark, tables).where(F.isnotnull("template"))
    entries = expected.table(tables, "log_entries", "entry_id")
    assert_rows(
        assigned_df.select("entry_id"), [(entry["entry_id"],) for entry in entries]
    )


def generate_fleet_with_block_precursors(spark, n_minutes: int):
    """Generate synthetic snapshots and logs where high CPU load and errors usually precede blocked threads."""
    rng, snapshots, entries = Random(4), [], []
    for node in range(6):
        incident_minutes = rng.sample(range(n_minutes), n_minutes // 40)
        for minute in range(n_minutes):
            is_busy = rng.random() < (
                0.8
                if any(0 < incident - minute <= 5 for incident in incident_minutes)
                else 0.05
            )
            key = {"node_id": node, "epoch_ms": minute * 60_000 + 5}
            threads = {
                "states": {
                    "BLOCKED": 20 if minute in incident_minutes else rng.randrange(3)
                }
            }
            cpu = rng.choice(
                [None, *[{"process_cpu_load": rng.random() / 2 + is_busy / 3}] * 9]
            )
            snapshots.append(
                {**key, "snapshot_id": len(snapshots), "threads": threads, "cpu": cpu}
            )
            entries.append(
                {
                    **key,
                    "entry_id": len(entries),
                    "level": "ERROR" if is_busy else "INFO",
                }
            )
    return (
        spark.createDataFrame(snapshots, TABLE_SCHEMAS["metric_snapshots"]),
        spark.createDataFrame(entries, TABLE_SCHEMAS["log_entries"]),
    )


def test_forecast_auc_exceeds_threshold_on_test_split(spark):
    rows = forecast_alerts(*generate_fleet_with_block_precursors(spark, 400)).collect()
    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert max(row.as_of_ms for row in train_rows) + 300_000 <= min(
        row.as_of_ms for row in test_rows
    )

    negative_scores = sorted(
        row.probability for row in test_rows if row.alert_follows is False
    )
    positive_ranks = [
        bisect_left(negative_scores, row.probability)
        for row in test_rows
        if row.alert_follows
    ]
    assert sum(positive_ranks) / len(positive_ranks) / len(negative_scores) > 0.8


def test_forecast_labels_match_warnings_within_horizon(spark, tables):
    blocked_counts = []
    for row in expected.table(tables, "metric_snapshots"):
        states = dict((row["threads"] or {}).get("states") or [])
        blocked_counts.append(
            (row["node_id"], row["epoch_ms"], states.get("BLOCKED") or 0)
        )
    rows = blocked_alert_forecast(spark, tables).collect()
    assert len(rows) == len(
        {(node, epoch_ms // 60_000) for node, epoch_ms, _ in blocked_counts}
    )
    for row in rows:
        horizon = range(row.as_of_ms, row.as_of_ms + 300_000)
        alert_flags = [
            blocked > 5
            for node, epoch_ms, blocked in blocked_counts
            if node == row.node_id and epoch_ms in horizon
        ]
        assert row.alert_follows == max(alert_flags, default=None)
        assert 0 <= row.probability <= 1
