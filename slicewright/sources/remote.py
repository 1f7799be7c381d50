"""Fetch files from stores that require a Hadoop connector, such as SFTP, or the session's credentials.

Python tasks can't open these files. Spark's built-in readers copy them byte for byte to the shared scratch
folder, in parallel and with the session's configuration. Jobs then read the copies by byte range.

- A small file is read as a single row by the binary source.
- A large file is split by the text source on a separator byte that is frequent in a leading sample. Appending
  the separator to every row and restoring the BOM that the source drops reproduces the original bytes.
- Spark's sources ignore some names, including those starting with ``_`` or ``.``. Only files they can't read
  are streamed through the driver, one block at a time.

Tasks then recheck each file's size and modification time to detect changes during the read.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicewright.functions.paths import decode_file_uri
from slicewright.functions.text import BOM
from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    group_batches,
    create_local_df,
    get_data_buffer,
    rechunk_bytes,
)
from slicewright.scratch import checkpoint, scratch_folder
from slicewright.session import scan_with_conf, get_segment_bytes
from slicewright.sinks.copies import BLOCK_BYTES, CopyStore
from slicewright.storage import (
    OPEN_COST_BYTES,
    Entry,
    TaskFiles,
    entry_at,
    to_java_string_array,
    literal,
    get_path,
    require_task_accessible,
    read_blocks,
)

_PAGE_ROWS = 20_000
_SAMPLE_BYTES = 1 << 16
_MAX_ROW_BYTES = 1 << 30
_BLOCK_SCHEMA = (
    "path string, split bigint, number bigint, location string, n_bytes bigint"
)
# Paths that Spark's file sources ignore or reject, and extensions that its text source decompresses.
_IGNORED_PATH_PATTERN = re.compile(r"/[_.][^/]*\Z|\._COPYING_\Z|:")
_COMPRESSED_PATH_PATTERN = re.compile(
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z"
)
# An unreadable file doesn't fail the scan. Its output is truncated, which the size check detects later.
_TOLERANT_READ_OPTIONS = {
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    "recursiveFileLookup": True,
}
# By default, Spark launches one listing task per input path.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Looking up block locations costs an extra request per file, or a subprocess on a mounted file system.
_IGNORE_LOCALITY_CONF = {"spark.sql.sources.ignoreDataLocality": "true"}
# The default open cost of 4 MiB packs only a few small files into each task.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": OPEN_COST_BYTES}


def create_dataframe_in_pages(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from driver-side rows, checkpointing each page before consuming the next."""
    pages = (
        checkpoint(create_local_df(spark, page, schema).coalesce(1))
        for page in _paginate(rows)
    )
    return reduce(DataFrame.union, pages, create_local_df(spark, [], schema))


def fetch_remote_files(entries: DataFrame) -> DataFrame:
    """Copy the files in ``entries``, setting ``location`` to the copy and ``source`` to the original.

    A file that can't be fully read, or that changes during the read, gets an ``error`` instead.
    """
    spark = entries.sparkSession
    store = CopyStore(require_task_accessible(spark, scratch_folder(spark, "fetched")))
    source_rows = (
        {**row.asDict(), "source": row.location} for row in entries.toLocalIterator()
    )
    fetched_rows = (
        row
        for page in _paginate(source_rows)
        for row in _fetch_page(spark, page, store)
    )
    return create_dataframe_in_pages(
        spark, fetched_rows, f"{entries.schema.toDDL()}, source string"
    )


def _paginate(rows: Iterable[dict]) -> Iterator[list[dict]]:
    rows = iter(rows)
    while page := list(islice(rows, _PAGE_ROWS)):
        yield page


def _fetch_page(spark: SparkSession, page: list[dict], store: CopyStore) -> list[dict]:
    files = TaskFiles.of(spark)
    file_rows = [row for row in page if row["kind"] == "file"]
    blocks = defaultdict(list)
    scan_groups = defaultdict(list)
    row_limit = get_segment_bytes(spark)
    for row in file_rows:
        source = row["source"]
        try:
            driver_blocks, separator = _plan_file_read(
                spark, source, row["n_bytes"], row_limit
            )
            blocks[source] = [
                (store.put_block(files, block), len(block)) for block in driver_blocks
            ]
        except OSError as error:
            row["error"] = str(error)
            continue
        if separator is not None:
            scan_groups[source.removesuffix(get_path(source)), separator].append(source)

    stamps = {}
    for (fs_uri, separator), sources in scan_groups.items():
        stored_blocks, statuses = _read_remaining_blocks(
            spark, sources, separator, store
        )
        for path, _, _, *block in sorted(stored_blocks):
            blocks[fs_uri + path].append(tuple(block))
        for path, n_bytes, modified_ms in statuses:
            stamps[fs_uri + path] = Entry.of_remote_file(
                fs_uri, n_bytes, modified_ms * 10**6
            ).stamp

    for row in (row for row in file_rows if row["error"] is None):
        source = row["source"]
        try:
            if (
                stamps.get(source) != row["stamp"]
                and entry_at(spark, source).stamp != row["stamp"]
            ):
                raise OSError(f"{source} has changed since it was listed")
            row["location"] = _assemble_copy(
                row, blocks[source], partial(store.join, files)
            )
        except OSError as error:
            row["error"] = str(error)
    return page


def _read_remaining_blocks(
    spark: SparkSession, sources: list[str], separator: str, store: CopyStore
) -> tuple[list[Row], list[Row]]:
    """Store the remaining blocks and return them with each file's path, size and mtime after the read.

    Spark fails the scan if an input file is missing, so it is retried without the missing files.
    """
    try:
        binary_files = _scan_sources(spark, sources, "binaryFile", _SMALL_FILES_CONF)
        rows = (
            _scan_sources(spark, sources, "text", {}, lineSep=separator)
            if separator
            else binary_files
        )
        stored_blocks = _store_blocks(_scan(rows, separator), store).collect()
        # The binary source refetches this metadata on every execution, without opening the files.
        return (
            stored_blocks,
            binary_files.select(
                decode_file_uri(), "length", F.unix_millis("modificationTime")
            ).collect(),
        )
    except AnalysisException:
        existing = [
            source for source in sources if entry_at(spark, source).kind == "file"
        ]
        return (
            _read_remaining_blocks(spark, existing, separator, store)
            if 0 < len(existing) < len(sources)
            else ([], [])
        )


def _plan_file_read(
    spark: SparkSession, source: str, n_bytes: int, row_limit: int
) -> tuple[Iterable[bytes], str | None]:
    """Return the leading blocks that the driver must supply, and the separator for scanning the rest.

    An empty separator means the file is read as a single row. ``None`` means no scan is needed.
    """
    is_compressed = _COMPRESSED_PATH_PATTERN.search(source)
    if (
        not n_bytes
        or _IGNORED_PATH_PATTERN.search(get_path(source))
        or is_compressed
        and n_bytes > _MAX_ROW_BYTES
    ):
        return read_blocks(spark, source, BLOCK_BYTES), None
    if is_compressed or n_bytes <= row_limit:
        return [], ""
    sample = next(read_blocks(spark, source, _SAMPLE_BYTES), b"")
    counts = Counter(sample.decode("ascii", "ignore"))
    separator = next(
        (char for char in "\n}," if counts[char] > 1),
        max(counts, key=counts.get, default="\n"),
    )
    return [BOM.encode()] * sample.startswith(BOM.encode()), separator


def _scan_sources(
    spark: SparkSession, sources: list[str], kind: str, conf: dict, **options: str
) -> DataFrame:
    def read(session: SparkSession) -> DataFrame:
        reader = session.read.format(kind).options(**_TOLERANT_READ_OPTIONS, **options)
        return DataFrame(
            reader._jreader.load(
                to_java_string_array(spark, list(map(literal, sources)))
            ),
            session,
        )

    return scan_with_conf(
        spark,
        {
            _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism,
            **_IGNORE_LOCALITY_CONF,
            **conf,
        },
        read,
    )


def _scan(rows: DataFrame, separator: str) -> DataFrame:
    """Project source rows to ``path, split, content``, preserving row order within each split."""
    content = (
        F.concat("value", F.lit(separator)).cast("binary")
        if separator
        else F.col("content")
    )
    return rows.select(decode_file_uri(), "_metadata.file_block_start", content).toDF(
        "path", "split", "content"
    )


def _store_blocks(rows: DataFrame, store: CopyStore) -> DataFrame:
    files = TaskFiles.of(rows.sparkSession)
    schema = StructType.fromDDL(_BLOCK_SCHEMA)

    def write_blocks(batches: Batches) -> Iterator[dict]:
        for key, split in group_batches(batches, ["path", "split"]):
            for block_no, block in enumerate(
                rechunk_bytes(
                    (get_data_buffer(batch["content"]) for batch in split), BLOCK_BYTES
                )
            ):
                yield dict(
                    zip(
                        schema.names,
                        [*key, block_no, store.put_block(files, block), len(block)],
                    )
                )

    return rows.mapInArrow(
        lambda batches: rows_to_batches(write_blocks(batches), schema), schema
    )


def _assemble_copy(
    row: dict,
    blocks: list[tuple[str, int]],
    concat_blocks: Callable[[list[tuple[str, int]]], str],
) -> str:
    """Assemble a file's blocks and return the copy's location.

    If the file doesn't end with a separator, the extra one appended to its last row is trimmed.
    """
    extra_bytes = sum(n_bytes for _, n_bytes in blocks) - row["n_bytes"]
    if extra_bytes not in (0, 1):
        raise OSError(f"{row['source']} couldn't be read in full")
    if len(blocks) == 1 and not extra_bytes:
        return blocks[0][0]
    return concat_blocks(
        [
            *blocks[:-1],
            *((location, n_bytes - extra_bytes) for location, n_bytes in blocks[-1:]),
        ]
    )
