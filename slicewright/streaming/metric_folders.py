"""Ingest metrics documents from a watched folder of JSON Lines files, with one subfolder per node.

Each batch of new files is parsed once, in the JVM, and committed to four tables atomically. A restart
therefore neither loses nor duplicates a document, and the tables are always consistent with each other.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewright.plans.metrics.polls import TYPED_COLUMNS, classify_bodies
from slicewright.plans.metrics.readings import MAX_BLOCKED_THREADS
from slicewright.scratch import materialize
from slicewright.sinks.batches import MergedTable
from slicewright.sources.json_lines import read_documents
from slicewright.streaming.runner import publish_batches

_COUNT_COLUMNS = ["n_valid", "n_quarantined", "n_warnings"]
_STATUS_SCHEMA = """node string, n_valid bigint, n_quarantined bigint, n_warnings bigint, last_warning_ms bigint,
    latest struct<epoch_ms bigint, blocked bigint, heap_used bigint>"""


@dataclass(frozen=True)
class MetricsStore:
    """The metrics tables under ``target``. A document's ``node`` is its top-level folder, or empty at the root."""

    spark: SparkSession
    target: str
    max_blocked: int = MAX_BLOCKED_THREADS

    def follow(
        self, folder: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Ingest new files from ``folder`` every ``interval``, or once. Identical documents are not deduplicated."""
        documents = read_documents(
            self.spark, folder, watch=True, files_per_batch=files_per_batch
        )
        return publish_batches(documents, self.target, self.add, interval)

    def add(self, documents: DataFrame, batch_id: int | None = None) -> None:
        """Append ``file, body`` rows as the next batch. Call directly only if no stream writes to this store."""
        classified = materialize(_classify_documents(documents))
        self._statuses().add(
            self._counted(classified), batch_id, **self._sorted_out(classified)
        )

    def documents(self) -> DataFrame:
        """Return the valid documents, with their key metrics as columns and all sections in ``document``."""
        return self._appended("documents")

    def quarantine(self) -> DataFrame:
        """Return the invalid documents, with their ``file``, ``status`` and ``body``."""
        return self._appended("quarantine")

    def warnings(self) -> DataFrame:
        """Return one row per valid document that reports more than ``max_blocked`` blocked threads."""
        return self._appended("warnings")

    def status(self) -> DataFrame:
        """Return each node's counts, last warning time and the metrics from its latest valid document.

        Timestamp ties are broken by the highest blocked thread count, then the highest heap usage.
        """
        return (
            self._statuses()
            .read()
            .select("node", *_COUNT_COLUMNS, "last_warning_ms", "latest.*")
        )

    def _statuses(self) -> MergedTable:
        return MergedTable(self.spark, self.target, _STATUS_SCHEMA, _aggregate_by_node)

    def _appended(self, table_name: str) -> DataFrame:
        empty_df = _classify_documents(
            self.spark.read.schema("file string, body string").parquet()
        )
        return self._statuses().side_table(
            table_name, self._sorted_out(empty_df)[table_name].schema.toDDL()
        )

    def _sorted_out(self, classified: DataFrame) -> dict[str, DataFrame]:
        valid_documents = classified.where("status = 'ok'")
        warning_columns = [
            "node",
            "file",
            "epoch_ms",
            "blocked",
            F.lit("WARN").alias("level"),
        ]
        return {
            "documents": valid_documents.select("node", "file", *TYPED_COLUMNS),
            "quarantine": classified.where("status != 'ok'").select(
                "node", "file", "status", "body"
            ),
            "warnings": valid_documents.where(
                F.col("blocked") > self.max_blocked
            ).select(warning_columns),
        }

    def _counted(self, classified: DataFrame) -> DataFrame:
        is_valid = F.col("status") == "ok"
        is_warning = is_valid & (F.col("blocked") > self.max_blocked)
        return classified.select(
            "node",
            *(
                flag.cast("long").alias(name)
                for name, flag in zip(_COUNT_COLUMNS, [is_valid, ~is_valid, is_warning])
            ),
            F.when(is_warning, F.col("epoch_ms")).alias("last_warning_ms"),
            F.when(is_valid, F.struct("epoch_ms", "blocked", "heap_used")).alias(
                "latest"
            ),
        )


def _classify_documents(documents: DataFrame) -> DataFrame:
    return classify_bodies(
        documents.withColumn("node", F.regexp_extract("file", r"\A([^/]*)/", 1))
    )


def _aggregate_by_node(statuses: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return statuses.groupBy("node").agg(
        *counts, *(F.max(name).alias(name) for name in ("last_warning_ms", "latest"))
    )
