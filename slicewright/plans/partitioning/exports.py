"""Export a table as size-limited CSV files or JSON batches, ordered by a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, FractionalType, IntegralType

from slicewright.functions.binary import byte_count, sha256
from slicewright.functions.json_text import (
    array_literal,
    number_literal,
    object_literal,
    string_literal,
)
from slicewright.functions.text import concat_ordered, format_csv_record, line_bytes
from slicewright.operators.limits import Limits
from slicewright.operators.packing import pack
from slicewright.operators.sequences import Sequences
from slicewright.plans.partitioning.runs import prepend_header_if_first, partition_name
from slicewright.scratch import scratch_folder
from slicewright.sinks.resumable import fingerprint, resumable_output
from slicewright.sinks.tables import publish_table
from slicewright.sources.tables import read_table


def export_csv(df: DataFrame, key_col: str, target: str, limits: Limits) -> DataFrame:
    """Publish a table as ``p_NNNNN.csv`` files, each with a header, and return the manifest.

    An interrupted export resumes when rerun with the same rows.
    """
    header = format_csv_record(*map(F.lit, df.columns))
    record = format_csv_record(*(df[name].cast("string") for name in df.columns))
    records = df.select(F.col(key_col).alias("key"), record.alias("record"))
    packed = pack(
        Sequences.of(records, [], ["key"]),
        line_bytes("record"),
        limits.budget(reserved=line_bytes(header)),
    )
    content = prepend_header_if_first(header, F.concat("record", F.lit("\n"))).alias(
        "content"
    )
    manifest_aliases = {
        "first": "first_key",
        "last": "last_key",
        "n_pieces": "n_items",
        "n_records": "n_lines",
    }
    chunks = packed.select("part_id", "key", content)
    with resumable_output(
        df.sparkSession, target, "export", df.columns, fingerprint(records), limits
    ) as output:
        return output.write_files(
            chunks,
            ["part_id"],
            "key",
            lambda part_id: partition_name(part_id, "csv"),
            manifest_aliases,
        )


def _json_value(df: DataFrame, col_name: str) -> Column:
    value = df[col_name]
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, IntegralType | DecimalType | BooleanType):
        return number_literal(value)
    if isinstance(data_type, FractionalType):
        return number_literal(F.when(F.abs(value) < float("inf"), value))
    return string_literal(value.cast("string"))


def build_json_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    fields: Sequence[str],
    limits: Limits,
) -> DataFrame:
    """Serialize each row's ``fields`` as a JSON object and batch the objects into arrays, grouped by ``group_cols``.

    Return one row per batch with ``group_cols``, ``part_id``, ``first_key``, ``n_items`` and ``text``.
    """
    element = object_literal(**{name: _json_value(df, name) for name in fields})
    rows = df.select(*group_cols, F.col(key_col).alias("key"), element.alias("element"))
    return (
        pack(
            Sequences.of(rows, group_cols, ["key"]),
            line_bytes("element"),
            limits.budget(),
        )
        .groupBy(*group_cols, "part_id")
        .agg(
            F.min("key").alias("first_key"),
            F.count("*").alias("n_items"),
            array_literal(concat_ordered("element", "pos", ",")).alias("text"),
        )
    )


def table_export_csv_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the orders table as 100 KB CSV files and return their metadata."""
    orders = read_table(spark, tables_dir, "orders").select(
        "o_orderkey",
        "o_custkey",
        "o_orderstatus",
        F.col("o_orderdate").cast("date"),
        "o_orderpriority",
    )
    manifest = export_csv(
        orders, "o_orderkey", scratch_folder(spark, "orders"), Limits.of(100, "KB")
    )
    return manifest.select(
        "part_id", "first_key", "last_key", "n_items", "n_bytes", "sha256"
    )


def table_export_json_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each source's documents as JSON arrays limited to 64 KB or 25 items and return their metadata."""
    documents = read_table(spark, tables_dir, "documents")
    limits = Limits.of(64, "KB", max_items=25)
    batches = build_json_batches(
        documents, ["source"], "doc_id", ["doc_id", "lang", "text"], limits
    )
    return publish_table(batches, scratch_folder(spark, "documents")).select(
        F.col("first_key").alias("first_doc_id"),
        "source",
        "part_id",
        "n_items",
        byte_count("text").alias("n_bytes"),
        sha256("text").alias("sha256"),
    )
