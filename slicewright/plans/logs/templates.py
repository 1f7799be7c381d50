"""Pattern extraction and template mining for free-text log messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.text import concat_ordered
from slicewright.operators.lookup import lookup
from slicewright.scratch import materialize
from slicewright.sources.tables import read_table

WILDCARD = "<*>"


def find_frequent_patterns(entries: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return exact counts for the patterns that cover at least ``min_percent`` percent of messages.

    A pattern is a message with each sequence of digits replaced by ``#``.
    """
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    messages = (
        entries.where(F.col("message").isNotNull())
        .select("entry_id", pattern)
        .distinct()
    )
    counts = messages.groupBy("pattern").agg(F.count("*").alias("n_entries"))
    counts = counts.withColumn("n_total", counts.select(F.sum("n_entries")).scalar())
    return counts.where(F.col("n_entries") * 100 >= F.col("n_total") * min_percent)


def learn_templates(normalized_messages: DataFrame, max_variants: int = 5) -> DataFrame:
    """Return ``shape_id, template`` for distinct, single-spaced messages given as ``shape_id, shape``.

    Builds the frequent-word tree of Zhang et al. (IWQoS 2017) using aggregations. Each message's
    tokens are ranked by support (the number of messages sharing them), so constant tokens come first.
    When a ranked prefix has more than ``max_variants`` distinct next tokens, that token and all
    rarer ones become wildcards. The top two tokens, or half of them if fewer, always stay constant.
    """
    tokens = normalized_messages.select(
        "shape_id", F.posexplode(F.split("shape", " ")).alias("pos", "word")
    )
    tokens = tokens.withColumn("word_id", F.xxhash64("pos", "word"))
    support = tokens.groupBy("word_id").agg(F.count("*").alias("support"))

    message_window = Window.partitionBy("shape_id")
    support_window = message_window.orderBy(F.desc("support"), "pos")
    ranked_tokens = materialize(
        lookup(tokens, support, ["word_id"]).withColumns(
            {
                "rank": F.row_number().over(support_window) - 1,
                "node": F.bit_xor("word_id")
                .over(support_window)
                .bitwiseXOR(F.col("word_id")),
                "n_fixed": F.least(F.count("*").over(message_window) / 2, F.lit(2)),
            }
        )
    )
    high_fanout_nodes = (
        ranked_tokens.where(F.col("rank") >= F.col("n_fixed"))
        .groupBy("node")
        .agg((F.count_distinct("word_id") > max_variants).alias("is_fork"))
        .where("is_fork")
    )
    should_prune = F.col("is_fork") & (F.col("rank") >= F.col("n_fixed"))
    masked_token = F.when(
        F.bool_or(should_prune).over(support_window), WILDCARD
    ).otherwise(F.col("word"))
    template = F.regexp_replace(
        concat_ordered("word", "pos", " "),
        r"(?<![^ ])<\*>(?: <\*>(?![^ ]))++",
        WILDCARD,
    )
    return (
        lookup(ranked_tokens, high_fanout_nodes, ["node"])
        .withColumn("word", masked_token)
        .groupBy("shape_id")
        .agg(template.alias("template"))
    )


def assign_templates(entries: DataFrame, max_variants: int = 5) -> DataFrame:
    """Assign each entry its learned ``template``, with ``<*>`` replacing numbers and variable tokens.

    ``template_id`` is a hash of the template text, so it is stable across runs.
    """
    cleaned_message = F.trim(
        F.regexp_replace(F.coalesce("message", F.lit("")), r"[\s\u3000]+", " ")
    )
    normalized = entries.withColumn(
        "shape", F.regexp_replace(cleaned_message, "[0-9]+", WILDCARD)
    )
    normalized = normalized.withColumn("shape_id", F.unhex(F.md5("shape")))
    templates = learn_templates(
        materialize(normalized.select("shape_id", "shape").distinct()), max_variants
    )
    deduplicated = normalized.select("entry_id", "node_id", "shape_id").distinct()
    return lookup(deduplicated, templates, ["shape_id"]).select(
        "entry_id", "node_id", F.xxhash64("template").alias("template_id"), "template"
    )


def frequent_log_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the message patterns that make up at least 1% of log entries across all nodes."""
    return find_frequent_patterns(read_table(spark, tables, "log_entries"))


def log_template_mining(spark: SparkSession, tables: str) -> DataFrame:
    """Return each log entry with its mined message template."""
    return assign_templates(read_table(spark, tables, "log_entries"))
