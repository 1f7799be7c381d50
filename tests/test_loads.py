"""Test loads into typed tables: accepted rows, quarantined rows and idempotency."""

from pyspark.sql import functions as F

from slicewright.plans.metrics.polls import ingest_polls
from slicewright.plans.records.staff import (
    JSON_TYPES,
    QUARANTINE_SCHEMA,
    import_json,
    load_csv,
    staff_table,
)
from slicewright.sinks.tables import read_published
from slicewright.sources.tables import read_table
from tests import expected, plain
from tests.compare import assert_rows, collect_rows


def test_metrics_documents_are_stored_with_all_sections(spark, sample_tables, tmp_path):
    load_result = ingest_polls(
        read_table(spark, sample_tables, "metric_polls"), str(tmp_path)
    )
    bodies = {
        row["poll_id"]: row["body"]
        for row in expected.table(sample_tables, "metric_polls")
    }
    stored_rows = load_result.accepted.select(
        "poll_id", F.to_json("document")
    ).collect()
    assert stored_rows
    for poll_id, document in stored_rows:
        source_doc = plain.strict_json(bodies[poll_id])
        stored_doc = plain.strict_json(document)
        for section in (
            "os",
            "memory",
            "memoryPools",
            "gc",
            "classLoading",
            "runtime",
            "bufferPools",
        ):
            assert stored_doc.get(section) == source_doc.get(section)
    assert all(
        row.body == bodies[row.poll_id] for row in load_result.quarantine.collect()
    )


def test_staff_csv_load_is_idempotent_and_quarantines_raw_lines(
    spark, awkward_tables, tmp_path
):
    lines_df = read_table(spark, awkward_tables, "csv_lines")
    first_load, second_load = (load_csv(lines_df, str(tmp_path)) for _ in range(2))
    assert_rows(read_published(spark, str(tmp_path)), collect_rows(first_load.accepted))
    quarantined = dict(collect_rows(second_load.quarantine.select("line", "status")))
    expected_subset = {
        "": "empty",
        "5,a,b,c": "shape",
        "７,a,b,c,1": "id",
        "8,a,b,c,-1": "salary",
    }
    assert expected_subset.items() <= quarantined.items()


def test_staff_upsert_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    uploads_df = read_table(spark, awkward_tables, "uploads")
    table = staff_table(spark, str(tmp_path))
    for cutoff_micros in 1000, 0, -5000, -5000:
        import_json(
            uploads_df.where(F.unix_micros("uploaded_at") >= cutoff_micros), table
        )
        if cutoff_micros == 0:
            table.compact()
    merged_df = table.read().select(*JSON_TYPES, "upload_id", "n_records")
    assert_rows(merged_df, expected.staff_json_upsert(awkward_tables))

    quarantined = collect_rows(table.side_table("quarantine", QUARANTINE_SCHEMA))
    assert len(quarantined) == len(set(quarantined))
    assert {None, '{"id":"1"}', "null"} <= {element for *_, element in quarantined}
