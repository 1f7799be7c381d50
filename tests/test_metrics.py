"""Test converting metrics to and from the endpoint response format."""

import json
import re
from collections import Counter
from operator import itemgetter

import pyarrow.parquet as pq

from slicewright.plans.metrics.polls import (
    blocked_warnings,
    build_cpu_health_entries,
    flatten_polls,
    ingest_polls,
    metrics_responses,
)
from slicewright.plans.metrics.threads import summarize_dumps
from slicewright.sources.schemas import TABLE_SCHEMAS
from slicewright.sources.tables import read_table
from tests import expected, plain
from tests.compare import assert_rows


def as_sent(value, name: str = ""):
    """Recursively convert keys to camelCase and drop null fields, leaving the thread state map unchanged."""
    if isinstance(value, list):
        return list(map(as_sent, value))
    if not isinstance(value, dict) or name == "states":
        return value
    return {
        re.sub("_(.)", lambda match: match[1].upper(), key): as_sent(field, key)
        for key, field in value.items()
        if field is not None
    }


def test_responses_contain_exactly_their_endpoint_sections(spark, awkward_tables):
    expected_bodies = {}
    snapshots = pq.read_table(
        f"{awkward_tables}/metric_snapshots.parquet"
    ).drop_columns("node_id")
    for document in map(as_sent, snapshots.to_pylist(maps_as_pydicts="strict")):
        snapshot_id, document["timestamp"] = document.pop("snapshotId"), document.pop(
            "epochMs"
        )
        expected_bodies |= {
            (snapshot_id, name): document.get(name) for name in ("cpu", "gc", "threads")
        }
        expected_bodies[snapshot_id, "memory"] = {
            name: document[name] for name in document if name.startswith("memory")
        }
        expected_bodies[snapshot_id, "all"] = document

    rows = metrics_responses(spark, awkward_tables).collect()
    assert len(rows) == len(expected_bodies)
    assert {
        (row.snapshot_id, row.endpoint): row.body and json.loads(row.body)
        for row in rows
    } == expected_bodies


def test_flatten_tolerates_invalid_unicode_keys(spark):
    # Synthetic key that intentionally contains an unpaired surrogate.
    polls_df = spark.createDataFrame(
        [(1, 1, None, "gc", r'{"é\ud800":[2]}')], TABLE_SCHEMAS["metric_polls"]
    )
    assert_rows(flatten_polls(polls_df).select("metric", "value"), [("é?.0", 2.0)])


def test_summarize_dumps_counts_threads_by_state(spark, awkward_tables):
    dumps = plain.groups(
        expected.table(awkward_tables, "thread_samples"),
        itemgetter("node_id", "epoch_ms"),
    )
    states_by_dump = {
        dump: [row["thread_state"] for row in rows] for dump, rows in dumps.items()
    }
    assert_rows(
        summarize_dumps(read_table(spark, awkward_tables, "thread_samples")),
        [
            (*dump, len(states), sorted(Counter(filter(None, states)).items()))
            for dump, states in states_by_dump.items()
        ],
    )


def test_handles_deeply_nested_bodies(spark, tmp_path):
    nested_json = '{"k":' * 1100 + "7" + "}" * 1100
    body = f'{{"unknown":{nested_json},"gc":[{nested_json}],"timestamp":5,"threads":{{"states":{{"BLOCKED":9}}}}}}'
    rows = [
        (1, 1, None, "all", body),
        (2, 1, None, "all", body.replace("7", "7,")),
        (3, 1, None, "cpu", nested_json),
    ]
    polls_df = spark.createDataFrame(rows, TABLE_SCHEMAS["metric_polls"])
    path = ".".join("k" * 1100)
    readings = {
        f"unknown.{path}": 7.0,
        f"gc.0.{path}": 7.0,
        "timestamp": 5.0,
        "threads.states.BLOCKED": 9.0,
    }
    flattened_df = flatten_polls(polls_df).select("poll_id", "metric", "value")
    assert_rows(
        flattened_df, [*((1, *reading) for reading in readings.items()), (3, path, 7.0)]
    )
    load_result = ingest_polls(polls_df, str(tmp_path))
    assert_rows(
        load_result.accepted.select("poll_id", "blocked", "n_collectors"), [(1, 9, 1)]
    )
    assert_rows(load_result.quarantine.select("poll_id", "status"), [(2, "malformed")])
    assert_rows(blocked_warnings(polls_df).select("poll_id"), [(1,)])
    assert_rows(
        build_cpu_health_entries(polls_df).select("message"),
        [(f"CPU metrics: {nested_json}",)],
    )
