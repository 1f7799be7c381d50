"""Load staff lists from CSV files and uploaded JSON batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.json_text import extract_typed_fields
from slicewright.functions.text import parse_csv_fields, strip_bom
from slicewright.operators.lookup import lookup
from slicewright.plans.partitioning.csv_lines import extract_headers
from slicewright.scratch import materialize, scratch_folder
from slicewright.sinks.batches import MergedTable
from slicewright.sinks.tables import LoadResult, publish_load
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import (
    VERSION_ORDER,
    parse_json_arrays,
    filter_by_extension,
)

# Headers that identify a CSV file as a staff list.
STAFF_HEADERS = ("id,name,email,department,salary", "id,name,email,dept,salary")

# Staff record fields and their required JSON types.
JSON_TYPES = {
    "id": "BIGINT",
    "name": "STRING",
    "email": "STRING",
    "department": "STRING",
    "salary": "BIGINT",
}
CSV_TYPES = {**JSON_TYPES, "salary": "INT"}

QUARANTINE_SCHEMA = "upload_id bigint, reason string, item_no bigint, element string"

_STAFF_TABLE_SCHEMA = """id bigint, name string, email string, department string, salary bigint,
    upload_id bigint, uploaded_at timestamp, item_no bigint, n_records bigint"""


def load_csv(lines_df: DataFrame, target: str) -> LoadResult:
    """Publish the data lines of the staff files as a typed table. Empty fields become null.

    Invalid lines are quarantined with a ``status`` of ``empty``, ``shape``, ``id`` or ``salary``.
    The load is idempotent: a rerun replaces both tables.
    """
    staff_files_df = extract_headers(lines_df).where(
        strip_bom(F.col("header")).isin(*STAFF_HEADERS)
    )
    line = F.col("line")
    raw_fields = {name: F.get("fields", i) for i, name in enumerate(CSV_TYPES)}
    status = (
        F.when(line == "", "empty")
        .when(F.isnull("fields"), "shape")
        .when(~raw_fields["id"].rlike(r"\A[0-9]{1,18}\z"), "id")
        .when(~raw_fields["salary"].rlike(r"\A[0-9]{0,9}\z"), "salary")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    typed_fields = {
        name: F.when(
            is_valid & (raw_fields[name] != ""), raw_fields[name].try_cast(dtype)
        )
        for name, dtype in CSV_TYPES.items()
    }
    classified_df = (
        lookup(lines_df, staff_files_df.drop("header"), ["file_id"], how="inner")
        .where(F.col("line_pos") > F.col("header_pos"))
        .withColumn("fields", parse_csv_fields(line, len(CSV_TYPES)))
        .withColumn("status", status)
        .withColumns({**typed_fields, "line": F.when(~is_valid, line)})
        .drop("header_pos", "fields")
    )
    return publish_load(
        classified_df,
        target,
        lambda df: df.where(is_valid).drop("line"),
        lambda df: df.where(~is_valid).drop(*typed_fields),
    )


def _latest_per_id(records: DataFrame) -> DataFrame:
    sort_key = F.struct(*VERSION_ORDER, "item_no")
    record = F.struct(*records.drop("id", "n_records").columns)
    latest_df = records.groupBy("id").agg(
        F.max_by(record, sort_key).alias("record"),
        F.sum("n_records").alias("n_records"),
    )
    return latest_df.select("id", "record.*", "n_records")


def staff_table(spark: SparkSession, target: str) -> MergedTable:
    """Return the table that holds the latest record per ``id``, with a ``quarantine`` side table."""
    return MergedTable(spark, target, _STAFF_TABLE_SCHEMA, _latest_per_id)


def select_json_uploads(uploads_df: DataFrame) -> DataFrame:
    """Filter uploads to JSON files and select the columns that ``merge_json`` needs."""
    return filter_by_extension(uploads_df, "json").select(*VERSION_ORDER, "content")


def import_json(uploads_df: DataFrame, table: MergedTable) -> None:
    """Run ``merge_json`` as a non-streaming load, skipping uploads already imported into ``table``."""
    deduplicated_df = select_json_uploads(uploads_df).dropDuplicates(["upload_id"])
    merge_json(
        deduplicated_df.join(
            table.side_table("imported", "upload_id bigint"), "upload_id", "left_anti"
        ),
        table,
    )


def merge_json(
    new_uploads_df: DataFrame, table: MergedTable, batch_id: int | None = None
) -> None:
    """Upsert a batch of new uploads from ``select_json_uploads`` into ``staff_table``. Batch order doesn't matter.

    A valid record is a JSON object with an integer ``id``, and fully replaces earlier records with that ``id``.
    Invalid files and all other array elements are quarantined.
    """
    arrays = parse_json_arrays(new_uploads_df).stored()
    element = F.col("element")
    elements_df = materialize(
        arrays.elements()
        .withColumn(
            "members",
            F.when(element.startswith("{"), extract_typed_fields(element, JSON_TYPES)),
        )
        .select("*", "members.*")
        .withColumn("element", F.when(F.isnull("id"), element))
        .drop("members")
    )
    invalid_elements_df = elements_df.where(F.isnull("id")).select(
        "upload_id",
        F.lit("the element is no staff record").alias("reason"),
        "item_no",
        "element",
    )
    invalid_files_df = arrays.rejected().select("upload_id", "reason")
    table.add(
        elements_df.where(F.isnotnull("id"))
        .drop("element")
        .withColumn("n_records", F.lit(1)),
        batch_id,
        imported=arrays.outcomes().select("upload_id"),
        quarantine=invalid_elements_df.unionByName(
            invalid_files_df, allowMissingColumns=True
        ),
    )


def staff_csv_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the staff CSV files and return every data line's status and typed fields."""
    load_result = load_csv(
        read_table(spark, tables, "csv_lines"), scratch_folder(spark, "staff")
    )
    return load_result.accepted.unionByName(
        load_result.quarantine.drop("line"), allowMissingColumns=True
    )
