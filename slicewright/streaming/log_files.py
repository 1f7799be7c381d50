"""Tail log files as they grow and rotate.

Each poll lists the folder and advances the cursors of changed files; see ``rolling``. Only the bytes between
the old and new offsets are read, in parallel blocks, and merged into entries. An unterminated line is left for
the next poll. A generation's last entry may still receive more stack trace lines, so it stays *open*: it is
stored with the cursor and merged with the next poll's lines. Cursors, completed entries and quarantined lines
are committed atomically, so a restart neither loses nor duplicates an entry.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewright.functions.text import split_lines
from slicewright.operators.lookup import SizedTable, lookup, materialize_with_size
from slicewright.operators.pieces import normalize_to_lf_utf8, flat_map_with_files
from slicewright.operators.sequences import SEGMENT_COL, Sequences
from slicewright.plans.logs.parsing import (
    HEAD_SCHEMA,
    entry_fields,
    merge_multiline_entries,
    with_head_struct,
)
from slicewright.scratch import materialize, measured
from slicewright.sinks.batches import MergedTable, count_batches, latest_by
from slicewright.sources.files import (
    UNREADABLE,
    Listing,
    line_lengths,
    plan_byte_ranges,
    estimate_read_tasks,
    read_complete_lines,
)
from slicewright.sources.rolling import advance, active_log_path, fingerprint_at_offset
from slicewright.storage import TaskFiles
from slicewright.streaming.runner import run_periodically

_GENERATION_KEY = ["log", "generation"]
_POSITION_SCHEMA = "log string, generation bigint, byte_offset bigint"
_CURSOR_SCHEMA = f"""log string, generation bigint, file string, inode string, stamp string, offset bigint, mark string,
    open struct<byte_offset bigint, head struct<{HEAD_SCHEMA}>, line string>"""
_ADVANCED_CURSOR_SCHEMA = (
    f"{_CURSOR_SCHEMA}, location string, start bigint, error string"
)
_BLOCK_SCHEMA = "log string, generation bigint, block_no bigint, offsets array<bigint>, text string, error string"


@dataclass(frozen=True)
class LogFollower:
    """Tails logs and stores their entries and cursors under ``target``. Only one job may poll at a time.

    ``log`` is the path of a log's active file, relative to the watched folder. ``generation`` numbers its files
    from 0, oldest first, and ``byte_offset`` is a line's starting position within its file.
    """

    spark: SparkSession
    target: str

    def follow(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Poll ``folder`` with ``look`` every ``interval``, or once if none is given."""
        return run_periodically(
            self.spark, self.target, partial(self.look, folder), interval
        )

    def entries(self) -> DataFrame:
        """Return all entries, parsed as by ``ingest_logs``. Open entries contain the lines received so far."""
        completed = self._cursors().side_table(
            "entries", f"{_POSITION_SCHEMA}, {HEAD_SCHEMA}, exception string"
        )
        return completed.union(
            _select_entry_fields(_open_entries(self._cursors().read()))
        )

    def quarantine(self) -> DataFrame:
        """Return each ``line`` that precedes its generation's first entry."""
        return self._cursors().side_table(
            "quarantine", f"{_POSITION_SCHEMA}, line string"
        )

    def failures(self) -> DataFrame:
        """Return ``log, error, look_no`` for each failed log or folder read. It is retried and doesn't block others."""
        return self._cursors().side_table(
            "failures", "log string, error string, look_no bigint"
        )

    def look(self, folder: str) -> None:
        """Ingest new data from the logs under ``folder``, recursively. Compressed files are skipped."""
        listing = Listing.of(self.spark, folder, strict=False)
        n_bytes = F.col("offset") - F.col("start")
        cursors = flat_map_with_files(
            self._changed_logs(listing), advance, _ADVANCED_CURSOR_SCHEMA
        )
        listing_errors = listing.entries.where(F.col("kind") == UNREADABLE).select(
            F.col("name").alias("log"), "error"
        )
        cursors, cursor_stats = measured(
            cursors.unionByName(listing_errors, allowMissingColumns=True).withColumn(
                "n_bytes", n_bytes
            ),
            n_files=F.count("*"),
            n_bytes=F.zeroifnull(F.sum("n_bytes")),
        )
        if not cursor_stats["n_files"]:
            return
        files_to_read = (
            cursors.where(F.col("n_bytes") > 0)
            .drop("open")
            .withColumnRenamed("start", "origin")
        )
        blocks = flat_map_with_files(
            plan_byte_ranges(
                files_to_read, estimate_read_tasks(self.spark, **cursor_stats)
            ),
            _read_block,
            _BLOCK_SCHEMA,
        )
        blocks, block_stats = measured(
            blocks,
            materialize,
            last=F.zeroifnull(F.max("block_no")),
            n_errors=F.count("error"),
        )

        errors = (
            cursors.select("log", "error")
            .union(blocks.select("log", "error"))
            .where(F.isnotnull("error"))
        )
        failures = errors.groupBy("log").agg(F.min("error").alias("error"))
        cursors = cursors.where(F.isnull("error")).drop(
            "location", "start", "n_bytes", "error"
        )
        if block_stats["n_errors"]:
            failed_logs = materialize_with_size(failures)
            cursors = _exclude_failed_logs(cursors, failed_logs)
            blocks = _exclude_failed_logs(blocks.drop("error"), failed_logs)
        self._store(
            cursors,
            _merge_multiline_entries(cursors, blocks, block_stats["last"] + 1),
            failures,
        )

    def _cursors(self) -> MergedTable:
        return MergedTable(
            self.spark,
            self.target,
            f"{_CURSOR_SCHEMA}, look_no bigint",
            latest_by("look_no", _GENERATION_KEY),
        )

    def _changed_logs(self, listing: Listing) -> DataFrame:
        """Build the input rows for ``advance``. Logs whose files all match their cursors are never opened."""
        files = listing.entries.where(F.col("kind") == "file").withColumn(
            "log", active_log_path(F.col("name"))
        )
        files = files.where(F.isnotnull("log"))
        join_keys = ["log", "name", "stamp"]
        cursors = (
            self._cursors()
            .read()
            .select("log", "file", "stamp", F.struct("*"))
            .toDF(*join_keys, "cursor")
        )
        is_unchanged = F.isnotnull("cursor") & F.isnotnull("kind")
        joined = materialize(files.join(cursors.hint("merge"), join_keys, "full"))
        log_states = joined.groupBy("log").agg(
            F.collect_list(F.when(~is_unchanged, F.col("cursor"))).alias("cursors"),
            (F.max("cursor.generation") + 1).alias("n_generations"),
            F.bool_or(F.isnotnull("kind") & (F.col("name") == F.col("log"))).alias(
                "has_current"
            ),
        )
        changed_files = listing.openable(
            joined.where(F.isnull("cursor")).drop("cursor")
        )
        changed_files = changed_files.groupBy("log").agg(
            F.collect_list(F.struct("*")).alias("changed")
        )
        return changed_files.join(log_states, "log").repartition(
            estimate_read_tasks(self.spark, listing.n_entries, 0)
        )

    def _store(
        self, cursors: DataFrame, merged_entries: DataFrame, failures: DataFrame
    ) -> None:
        batch_id = count_batches(self.spark, self.target)
        entries = merged_entries.where(F.isnotnull("head"))
        poll_no = F.lit(batch_id).cast("long").alias("look_no")
        entries = lookup(
            entries,
            entries.groupBy(_GENERATION_KEY).agg(F.max("byte_offset").alias("last")),
            _GENERATION_KEY,
        )
        is_open = F.col("byte_offset") == F.col("last")
        open_entries = entries.where(is_open).select(
            *_GENERATION_KEY, F.struct("byte_offset", "head", "line").alias("open")
        )
        self._cursors().add(
            cursors.drop("open")
            .join(open_entries, _GENERATION_KEY, "left")
            .select("*", poll_no),
            batch_id,
            entries=_select_entry_fields(entries.where(~is_open)),
            quarantine=merged_entries.where(F.isnull("head")).drop("head"),
            failures=failures.select("*", poll_no),
        )


def _exclude_failed_logs(df: DataFrame, failures: SizedTable) -> DataFrame:
    return lookup(df, failures, ["log"]).where(F.isnull("error")).drop("error")


def _read_block(files: TaskFiles, row: dict) -> Iterator[dict]:
    block_start = row["origin"] + row["start"]
    try:
        with files.open(row["location"]) as file:
            line_start, raw = read_complete_lines(
                file,
                block_start,
                block_start + row["length"],
                row["offset"],
                row["origin"],
            )
            if fingerprint_at_offset(file, row["offset"]) != row["mark"]:
                raise OSError(f"{row['file']} was rolled during the look")
    except OSError as error:
        yield {**row, "error": str(error)}
        return
    if raw:
        lengths = line_lengths(raw).astype(np.int64)
        yield {
            **row,
            "offsets": line_start + np.cumsum(lengths) - lengths,
            "text": normalize_to_lf_utf8(raw),
        }


def _merge_multiline_entries(
    cursors: DataFrame, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Merge new lines into entries, continuing any open entries. Each block is a segment of its generation."""
    lines = F.inline(F.arrays_zip("offsets", split_lines(F.col("text")))).alias(
        "byte_offset", "line"
    )
    lines = with_head_struct(
        blocks.select(*_GENERATION_KEY, F.col("block_no").alias(SEGMENT_COL), lines)
    )
    lines = lines.unionByName(_open_entries(cursors).withColumn(SEGMENT_COL, F.lit(0)))
    return materialize(
        merge_multiline_entries(
            Sequences(lines, _GENERATION_KEY, ["byte_offset"], n_blocks)
        )
    )


def _open_entries(cursors: DataFrame) -> DataFrame:
    return cursors.where(F.isnotnull("open")).select(*_GENERATION_KEY, "open.*")


def _select_entry_fields(merged_entries: DataFrame) -> DataFrame:
    return merged_entries.select(*_GENERATION_KEY, "byte_offset", *entry_fields())
