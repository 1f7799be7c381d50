"""Parsing, ingestion and rendering of raw JSON responses from the metrics endpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.json_text import (
    variant_as_double,
    variant_as_exact_type,
    is_object,
    parse_strict,
    limit_nesting_depth,
)
from slicewright.operators.json_paths import flatten_json_numbers
from slicewright.plans.metrics.readings import MAX_BLOCKED_THREADS, null_if_negative
from slicewright.scratch import scratch_folder
from slicewright.sinks.tables import LoadResult, publish_load
from slicewright.sources.schemas import METRICS_DOCUMENT_SCHEMA
from slicewright.sources.tables import read_table

# Key metrics are parsed separately so that an invalid value elsewhere in an array or map can't null
# them out. They are read as variants so that their JSON type can be validated.
_CPU_SCHEMA = (
    "struct<processCpuLoad variant, systemCpuLoad variant, systemLoadAverage variant>"
)
_THREADS_SCHEMA = "struct<threadCount variant, states struct<BLOCKED variant>>"
_KEY_METRICS_SCHEMA = f"""timestamp variant, cpu {_CPU_SCHEMA}, threads {_THREADS_SCHEMA},
    memory struct<heap struct<used variant, max variant>>, runtime struct<uptime variant>,
    memoryPools array<string>, gc array<string>"""

# The key metrics of a full response, plus the complete parsed document.
TYPED_COLUMNS = """epoch_ms process_cpu_load heap_used heap_max thread_count blocked uptime_ms n_pools n_collectors
    document""".split()


def _as_bigint(value: Column) -> Column:
    return variant_as_exact_type(value, "BIGINT")


def _blocked_count(threads: Column) -> Column:
    return F.zeroifnull(_as_bigint(threads["states"]["BLOCKED"]))


def classify_bodies(responses: DataFrame) -> DataFrame:
    """Add ``status`` and the ``TYPED_COLUMNS`` to full metrics responses. Supports streaming.

    The status is ``malformed`` if ``body`` isn't a single JSON object, ``incomplete`` if it has no
    positive timestamp, and ``ok`` otherwise. A metric that is missing or has the wrong type is null,
    or 0 for ``blocked``. Uses only built-in functions.
    """
    body = F.col("json")
    metrics = {
        "epoch_ms": _as_bigint(F.col("found.timestamp")),
        "process_cpu_load": variant_as_double(F.col("found.cpu.processCpuLoad")),
        "heap_used": _as_bigint(F.col("found.memory.heap.used")),
        "heap_max": _as_bigint(F.col("found.memory.heap.max")),
        "thread_count": _as_bigint(F.col("found.threads.threadCount")),
        "blocked": _blocked_count(F.col("found.threads")),
        "uptime_ms": _as_bigint(F.col("found.runtime.uptime")),
        "n_pools": F.array_size("found.memoryPools").cast("long"),
        "n_collectors": F.array_size("found.gc").cast("long"),
    }
    status = (
        F.when(~is_object(body), "malformed")
        .when(metrics["epoch_ms"] > 0, "ok")
        .otherwise("incomplete")
    )
    parsed = responses.withColumn(
        "json", limit_nesting_depth(F.col("body"))
    ).withColumn("found", parse_strict(body, _KEY_METRICS_SCHEMA))
    output_columns = {
        "status": status,
        **metrics,
        "document": parse_strict(body, METRICS_DOCUMENT_SCHEMA),
    }
    return parsed.withColumns(output_columns).drop("json", "found")


def ingest_polls(polls: DataFrame, target: str) -> LoadResult:
    """Publish full metrics responses as a typed table, and quarantine those that aren't ``ok``.

    The load is idempotent: a rerun replaces both tables, so no poll is stored twice.
    """
    poll_columns = ["poll_id", "node_id", "polled_at", "status"]
    return publish_load(
        classify_bodies(polls.where(F.col("endpoint") == "all").distinct()),
        target,
        lambda df: df.where("status = 'ok'").select(*poll_columns, *TYPED_COLUMNS),
        lambda df: df.where("status != 'ok'").select(*poll_columns, "body"),
    )


def build_cpu_health_entries(polls: DataFrame) -> DataFrame:
    """Build a log entry for each well-formed CPU response. Stateless, so it supports streaming."""
    body = F.col("body")
    return (
        polls.where(F.col("endpoint") == "cpu")
        .withColumn("json", limit_nesting_depth(body))
        .where(is_object(F.col("json")))
        .withColumn("cpu", parse_strict(F.col("json"), _CPU_SCHEMA))
        .select(
            "poll_id",
            "node_id",
            F.unix_millis("polled_at").alias("polled_ms"),
            F.lit("INFO").alias("level"),
            F.concat(F.lit("CPU metrics: "), body).alias("message"),
            null_if_negative(variant_as_double(F.col("cpu.processCpuLoad"))).alias(
                "process_cpu_load"
            ),
            null_if_negative(variant_as_double(F.col("cpu.systemCpuLoad"))).alias(
                "system_cpu_load"
            ),
            null_if_negative(variant_as_double(F.col("cpu.systemLoadAverage"))).alias(
                "system_load_average"
            ),
        )
    )


def blocked_warnings(
    polls: DataFrame, max_blocked: int = MAX_BLOCKED_THREADS
) -> DataFrame:
    """Return a warning for each well-formed response with too many blocked threads. Supports streaming."""
    body, endpoint = F.col("json"), F.col("endpoint")
    polls = polls.where(endpoint.isin("threads", "all")).withColumn(
        "json", limit_nesting_depth(F.col("body"))
    )
    threads = F.when(
        endpoint == "threads", parse_strict(body, _THREADS_SCHEMA)
    ).otherwise(parse_strict(body, f"threads {_THREADS_SCHEMA}")["threads"])
    blocked = _blocked_count(threads)
    return polls.where((blocked > max_blocked) & is_object(body)).select(
        "poll_id",
        "node_id",
        F.unix_millis("polled_at").alias("polled_ms"),
        blocked.alias("blocked"),
        F.lit("WARN").alias("level"),
    )


def flatten_polls(polls: DataFrame) -> DataFrame:
    """Return one row per number in a well-formed body, named by its JSON path, e.g. ``gc.0.collectionTime``.

    Polls are deduplicated by ``poll_id``. Known and unknown keys are treated alike, at any depth.
    """
    bodies = polls.select("poll_id", "node_id", "endpoint", "body").dropDuplicates(
        ["poll_id"]
    )
    return flatten_json_numbers(bodies, "body").withColumnRenamed("path", "metric")


def render_endpoint_responses(snapshots: DataFrame) -> DataFrame:
    """Serialize each stored snapshot into one JSON ``body`` per ``endpoint``. Null fields are omitted."""
    deduplicated = snapshots.dropDuplicates(["snapshot_id"])
    payload = F.struct(*deduplicated.drop("snapshot_id", "node_id").columns)
    documents = deduplicated.select(
        "snapshot_id",
        "node_id",
        payload.cast(f"struct<{METRICS_DOCUMENT_SCHEMA}>").alias("all"),
    )
    bodies = {name: F.col("all")[name] for name in ("cpu", "gc", "threads")}
    bodies |= {"memory": F.struct("all.memory", "all.memoryPools"), "all": F.col("all")}
    rendered = documents.withColumns(
        {endpoint: F.to_json(body) for endpoint, body in bodies.items()}
    )
    return rendered.unpivot(
        ["snapshot_id", "node_id"], list(bodies), "endpoint", "body"
    )


def metrics_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Render each snapshot as the JSON responses of the five metrics endpoints."""
    return render_endpoint_responses(read_table(spark, tables, "metric_snapshots"))


def metrics_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the full metrics responses, and return each poll's status and key metrics."""
    load_result = ingest_polls(
        read_table(spark, tables, "metric_polls"), scratch_folder(spark, "metrics")
    )
    all_polls = load_result.accepted.unionByName(
        load_result.quarantine, allowMissingColumns=True
    )
    return all_polls.drop("polled_at", "document", "body")


def metrics_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the responses of all endpoints into one long-format metrics table."""
    return flatten_polls(read_table(spark, tables, "metric_polls"))
