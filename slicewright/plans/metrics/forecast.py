"""Per-minute forecasting of blocked-thread alerts for each node."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.clock import HOUR_MS, MINUTE_MS, floor_to_multiple
from slicewright.functions.log_text import is_error, meets_min_level
from slicewright.plans.metrics.readings import (
    MAX_BLOCKED_THREADS,
    blocked_thread_count,
    cpu_load,
    heap_usage_ratio,
    null_if_negative,
)
from slicewright.scratch import materialize, measured
from slicewright.sources.tables import read_table

FEATURES = (
    "blocked",
    "blocked_rise",
    "is_alert",
    "cpu",
    "cpu_rise",
    "heap",
    "threads_rise",
    "errors",
    "recent_errors",
    "recent_warnings",
)

_LOOKBACK_MS = 5 * MINUTE_MS
_DAY_MS = 24 * HOUR_MS


def build_minute_features(
    snapshots: DataFrame, entries: DataFrame, horizon_ms: int
) -> DataFrame:
    """Build point-in-time ``FEATURES`` at ``as_of_ms``, the end of each minute in which a node reported.

    The label ``alert_follows`` indicates whether the node alerted within the next ``horizon_ms``,
    and is null if it has no snapshots in that period. Windows are partitioned by node and day,
    with boundary rows replicated from adjacent days to cover the lookback and the horizon.
    """
    group_keys = [
        "node_id",
        (floor_to_multiple("epoch_ms", MINUTE_MS) + MINUTE_MS).alias("as_of_ms"),
    ]
    snapshot_stats = snapshots.groupBy(group_keys).agg(
        F.log1p(F.greatest(F.max(blocked_thread_count()), F.lit(0))).alias("blocked"),
        (F.max(blocked_thread_count()) > MAX_BLOCKED_THREADS).alias("is_alert"),
        F.max(cpu_load()).alias("cpu"),
        F.max(heap_usage_ratio()).alias("heap"),
        F.log1p(F.max(null_if_negative(F.col("threads.thread_count")))).alias(
            "threads"
        ),
    )
    log_counts = (
        entries.where(meets_min_level(F.col("level"), "WARN"))
        .select("entry_id", *group_keys, is_error(F.col("level")).alias("is_error"))
        .distinct()
        .groupBy("node_id", "as_of_ms")
        .agg(F.count_if("is_error").alias("n_errors"), F.count("*").alias("n_warnings"))
    )
    as_of = F.col("as_of_ms")
    partition_days = F.sequence(
        *(F.floor((as_of + offset) / _DAY_MS) for offset in (-horizon_ms, _LOOKBACK_MS))
    )
    day_window = Window.partitionBy("node_id", "day").orderBy(as_of)
    lookback = day_window.rangeBetween(-_LOOKBACK_MS, -1)
    lookahead = day_window.rangeBetween(1, horizon_ms)
    derived_columns = {
        **{
            f"{name}_rise": F.col(name) - F.avg(name).over(lookback)
            for name in ("blocked", "cpu", "threads")
        },
        "errors": F.log1p("n_errors"),
        "recent_errors": F.log1p(F.sum("n_errors").over(lookback)),
        "recent_warnings": F.log1p(F.sum("n_warnings").over(lookback)),
        "alert_follows": F.max("is_alert").over(lookahead),
    }
    features = (
        F.zeroifnull(F.col(name).cast("double")).alias(name) for name in FEATURES
    )
    return (
        snapshot_stats.join(log_counts, ["node_id", "as_of_ms"], "full")
        .withColumn("day", F.explode(partition_days))
        .withColumns(derived_columns)
        .where(
            F.col("is_alert").isNotNull() & (F.col("day") == F.floor(as_of / _DAY_MS))
        )
        .select("node_id", "as_of_ms", "alert_follows", *features)
    )


def fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over ``FEATURES``.

    Falls back to the Laplace-smoothed alert rate if the training data has fewer than two classes.
    """
    n_rows, n_alerts = train_df.agg(F.count("*"), F.count_if("alert_follows")).first()
    if n_alerts in (0, n_rows):
        return F.lit((n_alerts + 1) / (n_rows + 2))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        assembled_df.select(
            "features", F.col("alert_follows").cast("double").alias("label")
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def forecast_alerts(
    snapshots: DataFrame,
    entries: DataFrame,
    horizon_ms: int = 5 * MINUTE_MS,
    train_fraction: float = 0.7,
) -> DataFrame:
    """Train on a chronological split and predict an alert ``probability`` for each node and minute.

    Minutes whose horizon ends within the first ``train_fraction`` of the time range form the
    ``train`` split, and minutes from that cutoff onward form ``test``. Those in between are marked
    ``gap`` and excluded from training to prevent label leakage.
    """
    minute_features, stats = measured(
        build_minute_features(snapshots, entries, horizon_ms),
        materialize,
        cutoff=F.min("as_of_ms")
        + (F.max("as_of_ms") - F.min("as_of_ms")) * train_fraction,
    )
    as_of = F.col("as_of_ms")
    cutoff = F.lit(stats["cutoff"])
    split = (
        F.when(as_of + horizon_ms <= cutoff, "train")
        .when(as_of < cutoff, "gap")
        .otherwise("test")
    )
    probability = fit_logistic_regression(
        minute_features.where((split == "train") & F.isnotnull("alert_follows"))
    )
    return minute_features.select(
        "node_id",
        "as_of_ms",
        split.alias("split"),
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
        "alert_follows",
    )


def blocked_alert_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability of a blocked-thread alert within five minutes, per node and minute."""
    snapshots = read_table(spark, tables, "metric_snapshots")
    return forecast_alerts(snapshots, read_table(spark, tables, "log_entries"))
