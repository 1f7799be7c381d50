"""Normalize and match Japanese contact records entered in half-width, full-width or mixed-width characters."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.width import fullwidth, halfwidth
from slicewright.operators.components import label_connected_components
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize
from slicewright.sources.tables import read_table


def convert_text_width(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fullwidth`` or ``halfwidth`` to every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: convert(df[name]) for name in string_cols})


def group_spellings(df: DataFrame, column: str) -> DataFrame:
    """Group a column's values by their half-width form (``key``) and return each group's most frequent spelling.

    Null and empty values are excluded. Ties resolve to the first spelling in code point order.
    """
    spelling_counts_df = (
        df.where(F.col(column) != "").groupBy(F.col(column).alias("spelling")).count()
    )
    return spelling_counts_df.groupBy(halfwidth(F.col("spelling")).alias("key")).agg(
        F.sum("count").alias("n_records"),
        F.count("*").alias("n_spellings"),
        F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias(
            "usual_spelling"
        ),
    )


def _match_key(column: str) -> Column:
    """Build a match key: half-width, trimmed, A-Z lowercased and prefixed with the column name. Null if blank."""
    halfwidth_value = F.trim(halfwidth(F.col(column)))
    key = F.translate(halfwidth_value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.col(column).rlike("[^ \u3000]"), F.concat(F.lit(f"{column}:"), key))


def cluster_contacts(contacts_df: DataFrame) -> DataFrame:
    """Cluster contacts that are transitively linked by matching phone numbers or emails.

    Match keys are the graph's nodes and each contact is one edge. This avoids pairwise comparison:
    a phone number shared by a million contacts produces only a million rows.
    """
    match_keys_df = materialize(
        contacts_df.select(
            "contact_id", _match_key("phone").alias("a"), _match_key("email").alias("b")
        )
    )
    fallback_node = F.col("contact_id").cast("string")
    contact_nodes_df = match_keys_df.select(
        "contact_id", F.coalesce("a", "b", fallback_node).alias("node")
    )
    members_df = lookup(
        contact_nodes_df, label_connected_components(match_keys_df), ["node"]
    ).select("contact_id", F.coalesce("label", "node").alias("label"))
    clusters_df = members_df.groupBy("label").agg(
        F.min("contact_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(members_df, clusters_df, ["label"]).drop("label")


def to_fullwidth(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contacts with all string columns converted to full-width."""
    return convert_text_width(read_table(spark, tables, "contacts"), fullwidth)


def to_halfwidth(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contacts with all string columns converted to half-width."""
    return convert_text_width(read_table(spark, tables, "contacts"), halfwidth)


def width_key_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group company names that differ only in character width and return each group's most frequent spelling."""
    groups_df = group_spellings(read_table(spark, tables, "contacts"), "company")
    return groups_df.withColumnsRenamed(
        {"key": "company_key", "n_records": "n_contacts"}
    )


def contact_match_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign every contact to a cluster of records linked by shared phone numbers or emails."""
    return cluster_contacts(read_table(spark, tables, "contacts"))
