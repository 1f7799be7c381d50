"""Detect new and modified files in a file system folder since the last scan.

A *ledger* tracks the latest version of each path. A scan lists the folder, joins the listing with the ledger,
and copies potentially changed files in parallel blocks. Only then does it commit the results to the ledger,
atomically. An interrupted scan therefore records nothing, unreadable files are retried on the next scan,
and downstream steps read each version from its copy, regardless of what happens to the source file.

A file gets a new version if its size, modification time, inode or content changes. Content is compared unless
the store's change token proves it unchanged, so rewrites that preserve size and modification time are detected.

Most files don't change between scans, so listing tasks emit rows only for files with a recent token and combine
the rest into one state hash (``mark``). If it matches the ledger's hash of its remaining files, none of them were
modified, added or deleted. Otherwise the folder is listed again and compared in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators.pieces import flat_map_with_files
from slicewright.scratch import checkpoint, measured
from slicewright.session import get_broadcast_threshold, min_task_count
from slicewright.sinks.batches import MergedTable, count_batches, batch_folder
from slicewright.sinks.copies import BLOCK_BYTES, CopyStore, compute_sha256
from slicewright.sources.files import (
    UNREADABLE,
    Listing,
    is_unchanged_since_listing,
    hash_file_state,
    plan_byte_ranges,
)
from slicewright.storage import (
    OPEN_COST_BYTES,
    READ_BYTES,
    TaskFiles,
    literal,
    require_task_accessible,
)

_VERSION_TYPE = "struct<version_no bigint, stamp string, n_bytes bigint, modified_ms bigint, location string, sha256 string>"
# ``mark`` is an XOR delta. XORing all rows for a path gives the file's state hash, or 0 if it was deleted.
_LEDGER_SCHEMA = f"""path string, look_no bigint, version {_VERSION_TYPE}, is_new boolean, is_there boolean, token bigint,
    error string, mark bigint"""
# Lookback window: a scan can miss a file that arrives during listing, even if it sees a later one.
_RECENT_NS = 60 * 10**9
_BROADCAST_PATH_BYTES = 512


@dataclass(frozen=True)
class WatchOptions:
    """Options for watching a folder.

    ``trust_times`` detects changes by size and modification time alone on stores without a change token, such as
    HDFS and SFTP. Otherwise every scan rereads those files. If ``whole_digests`` is false, multi-block files
    get no ``sha256``, since computing it requires a single task to read the entire file.
    """

    trust_times: bool = False
    whole_digests: bool = True
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class FileLedger:
    """A watched folder's change log and file copies, stored under ``target``. Only one job may scan at a time."""

    spark: SparkSession
    target: str

    def look(self, folder: str, options: WatchOptions = WatchOptions()) -> None:
        """Scan ``folder`` and record new, overwritten and unreadable files, regardless of name, size or depth.

        Producers should rename files into the folder once complete. A file that changes while being copied
        is deferred to the next scan, and a version that is overwritten between two scans is missed.
        """
        scan_no = self.look_count()
        ledger_df = self._table().unmerged(scan_no)
        trust_times = options.trust_times
        watermark_expr = f"greatest(min(token) FILTER (WHERE look_no = {scan_no - 1}), max(token) - {_RECENT_NS})"
        # Always do a full comparison if any ledger row has a null ``mark``.
        since, ledger_hash = ledger_df.selectExpr(
            f"if(every(mark IS NOT NULL), {watermark_expr}, NULL)", "bit_xor(mark)"
        ).first()
        listing, candidates, metrics = self._suspects(
            folder, ledger_df, trust_times, since
        )
        if (
            since is not None
            and listing.is_direct
            and listing.older_mark != ledger_hash ^ metrics["listed_mark"]
        ):
            listing, candidates, metrics = self._suspects(
                folder, ledger_df, trust_times, None
            )
        if not metrics["n_files"]:
            return
        copied_df = self._copied(
            listing.openable(candidates.where("kind <=> 'file'")), metrics, options
        )
        changes = _detect_changes(
            copied_df.unionByName(
                candidates.where("NOT kind <=> 'file'"), allowMissingColumns=True
            )
        )
        self._table().add_if_any(
            changes.selectExpr("*", f"{scan_no}L AS look_no"), scan_no
        )

    def look_count(self) -> int:
        """Return the number of scans that recorded changes. Only those scans are numbered."""
        return count_batches(self.spark, self.target)

    def versions(self, scan_no: int | None = None) -> DataFrame:
        """Return ``path, look_no, version_no, n_bytes, modified_ms, sha256, location`` for copies from one or all scans."""
        if scan_no is None:
            ledger_df = self._table().side_table("rows", _LEDGER_SCHEMA)
        else:
            ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
                f"{literal(batch_folder(self.target, scan_no))}/rows"
            )
        return (
            ledger_df.where("is_new")
            .select("path", "look_no", "version.*")
            .drop("stamp")
        )

    def failures(self) -> DataFrame:
        """Return ``path, look_no, error`` for unreadable files and folders. A persistent error is reported once."""
        ledger_df = self._table().side_table("rows", _LEDGER_SCHEMA)
        return ledger_df.where(F.col("error").isNotNull()).select(
            "path", "look_no", "error"
        )

    def _table(self) -> MergedTable:
        return MergedTable(self.spark, self.target, _LEDGER_SCHEMA, _latest_per_path)

    def _suspects(
        self, folder: str, ledger_df: DataFrame, trust_times: bool, since: int | None
    ) -> tuple[Listing, DataFrame, dict[str, int]]:
        """Find potentially changed entries and deleted paths, with their ledger state in the ``known`` column.

        In the returned metrics, ``listed_mark`` is the ledger's combined state hash for the paths in the listing.
        """
        listing = Listing.of(self.spark, folder, strict=False, since=since)
        listed_df = listing.entries.where(f"kind IN ('file', '{UNREADABLE}')")
        # A path missing from an incomplete listing may still exist.
        is_complete = (
            listing.missing is None
            and listing.error is None
            and (since is None or not listing.is_direct)
        )
        if (
            not is_complete
            and listing.n_entries * _BROADCAST_PATH_BYTES
            <= get_broadcast_threshold(self.spark)
        ):
            ledger_df = ledger_df.join(
                F.broadcast(listed_df.selectExpr("name AS path")), "path", "semi"
            )
        latest_df = _latest_per_path(ledger_df).selectExpr(
            "path AS name", "struct(*) AS known"
        )
        same_token = f"if(token IS NULL, {trust_times}, token = known.token)"
        is_unchanged = (
            f"known.is_there AND stamp = known.version.stamp AND {same_token}"
        )
        is_up_to_date = f"if(kind IS NULL, NOT known.is_there, {is_unchanged}) AND known.error IS NULL"
        joined_df = listed_df.join(
            latest_df.hint("merge"), "name", "full" if is_complete else "left"
        )
        candidates, metrics = measured(
            joined_df.selectExpr("*", f"({is_up_to_date}) IS NOT TRUE AS is_suspect"),
            lambda df: checkpoint(df.where("is_suspect").drop("is_suspect")),
            n_files=F.expr("count_if(is_suspect)"),
            n_bytes=F.expr("zeroifnull(sum(if(is_suspect, n_bytes, 0)))"),
            largest=F.expr("zeroifnull(max(if(is_suspect, n_bytes, 0)))"),
            listed_mark=F.expr("zeroifnull(bit_xor(if(kind IS NULL, 0, known.mark)))"),
        )
        return listing, candidates, metrics

    def _copied(
        self, candidates: DataFrame, metrics: dict[str, int], options: WatchOptions
    ) -> DataFrame:
        """Copy the files and add ``copy`` and ``sha256``, or an ``error``. Files that are still changing are skipped."""
        store = CopyStore(f"{require_task_accessible(self.spark, self.target)}/copies")
        whole_digests = options.whole_digests

        def copy_block(files: TaskFiles, row: dict) -> Iterator[dict]:
            try:
                if row["error"] is None:
                    with files.open(row["location"]) as file:
                        content = file.read_at(row["length"], row["start"])
                    if len(content) == row["length"] and is_unchanged_since_listing(
                        files, row
                    ):
                        row["copy"] = store.put_block(files, content)
            except OSError as error:
                row["error"] = str(error)
            yield row

        def merge_blocks(files: TaskFiles, row: dict) -> Iterator[dict]:
            blocks = [
                (block.get("copy"), block["length"]) for block in row.pop("blocks")
            ]
            if all(copy for copy, _ in blocks):
                copy = store.join(files, blocks) if len(blocks) > 1 else blocks[0][0]
                row.update(
                    copy=copy,
                    sha256=(
                        compute_sha256(files, copy)
                        if whole_digests or len(blocks) == 1
                        else None
                    ),
                )
                row["mark"] = hash_file_state(row["file"], row["stamp"], row["token"])
            if row["error"] is not None or "copy" in row:
                yield row

        def copy_single_block_file(files: TaskFiles, row: dict) -> Iterator[dict]:
            (block,) = copy_block(files, row)
            return merge_blocks(files, {**block, "blocks": [block]})

        cost_bytes = metrics["n_bytes"] + metrics["n_files"] * OPEN_COST_BYTES
        n_tasks = min(
            min_task_count(self.spark, cost_bytes), 1 + cost_bytes // READ_BYTES
        )
        metadata_df = candidates.selectExpr(
            "kind", "n_bytes", "modified_ms", "stamp", "token", "known", "error"
        )
        fields = f"{metadata_df.schema.toDDL()}, file string, copy string"
        df = plan_byte_ranges(candidates, n_tasks, options.block_bytes)
        finalize = copy_single_block_file
        if metrics["largest"] > options.block_bytes:
            blocks = flat_map_with_files(
                df, copy_block, f"{fields}, block_no bigint, length bigint"
            )
            sorted_blocks = F.sort_array(
                F.collect_list(F.struct("block_no", "copy", "length"))
            ).alias("blocks")
            metadata_aggs = (
                F.any_value(name, True).alias(name) for name in metadata_df.columns
            )
            df = (
                blocks.repartition(n_tasks, "file")
                .groupBy("file")
                .agg(sorted_blocks, *metadata_aggs)
            )
            finalize = merge_blocks
        return flat_map_with_files(
            df, finalize, f"{fields}, sha256 string, mark bigint"
        ).withColumnRenamed("file", "name")


def _latest_per_path(rows: DataFrame) -> DataFrame:
    """Return the latest ledger row for each path, with ``mark`` XORed across all of the path's rows."""
    latest = F.expr(
        "max_by(struct(look_no, version, is_new, is_there, token, error), look_no) AS latest"
    )
    return (
        rows.groupBy("path")
        .agg(latest, F.expr("bit_xor(mark) AS mark"))
        .selectExpr("path", "latest.*", "mark")
    )


def _detect_changes(scanned_df: DataFrame) -> DataFrame:
    """Return the rows to append to the ledger, excluding paths whose recorded state is unchanged."""
    is_same_version = "known.is_there AND stamp = known.version.stamp AND copy = known.version.location"
    states = scanned_df.withColumn(
        "token", F.expr("if(copy IS NULL, NULL, token)")
    ).selectExpr(
        "*",
        f"copy IS NOT NULL AND ({is_same_version}) IS NOT TRUE AS is_new",
        "copy IS NOT NULL OR (kind IS NOT NULL AND known.is_there) IS TRUE AS is_there",
    )
    matches_ledger = "is_there <=> known.is_there AND token <=> known.token AND error <=> known.error"
    version_no = "coalesce(known.version.version_no + 1, 0) AS version_no"
    version = (
        f"struct({version_no}, stamp, n_bytes, modified_ms, copy AS location, sha256)"
    )
    # Give a tracked but unreadable file a hash that no listing produces, so it is never treated as unchanged.
    state_hash = "coalesce(mark, if(is_there, xxhash64(name), 0))"
    return states.where(f"is_new OR NOT ({matches_ledger})").selectExpr(
        "name AS path",
        f"if(is_new, {version}, known.version) AS version",
        "is_new",
        "is_there",
        "token",
        "error",
        f"{state_hash} ^ zeroifnull(known.mark) AS mark",
    )
