"""JSON Lines reader that uses Spark's text source and validates with built-in functions only.

The text source provides file splitting, decompression, and support for all of the session's URI schemes and
credentials. Lines end with LF, CR or CRLF, a leading BOM is dropped, and invalid UTF-8 becomes U+FFFD. As usual
in Spark, names starting with ``_`` or ``.`` are ignored, so a file can be staged under such a name and then
renamed. Spark's JSON source isn't used because it reformats values and ignores text after the first value.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.json_text import compact, is_value
from slicewright.functions.paths import decode_file_uri, strip_scheme
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize
from slicewright.sources.files import Listing, Paths
from slicewright.sources.tables import UNLIMITED_FILE_AGE
from slicewright.storage import literal, get_path, qualify_location

_SPLIT_KEY = ["uri", "split"]
# Matches the relative paths that Spark's file sources ignore.
_IGNORED_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*/|_[^/]*\z)"


class JsonLines(NamedTuple):
    """Scanned ``files``, with their ``Listing`` name in the ``file`` column, and their ``fingerprint``.

    ``lines`` has one row per non-blank line (blank means only spaces and tabs), with its ``file`` and a
    zero-based ``line_no`` that also counts blank lines. If a line is exactly one JSON value, ``element`` holds
    it with whitespace outside strings removed. Otherwise, ``line`` holds the raw text.
    """

    files: DataFrame
    lines: DataFrame
    fingerprint: str

    @classmethod
    def scan(cls, spark: SparkSession, paths: Paths) -> Self:
        """Read ``paths`` recursively in a single pass. Raises ``FileNotFoundError`` if a path is missing."""
        listing = Listing.of(spark, paths)
        if listing.missing:
            raise FileNotFoundError(listing.missing)
        files = listing.entries.where(
            (F.col("kind") == "file") & ~F.col("name").rlike(_IGNORED_PATH_PATTERN)
        )
        files = files.select(
            F.col("name").alias("file"), strip_scheme("location").alias("path")
        )
        validated = materialize(read_validated_lines(spark, paths))

        # Row IDs are consecutive within a split, so per-split counts give line numbers without shuffling the lines.
        splits = validated.groupBy(_SPLIT_KEY).agg(
            F.min("row").alias("first_row"), F.count("*").alias("n_lines")
        )
        splits = Sequences(splits, ["uri"], ["split"]).sums_before(
            n_before=F.col("n_lines")
        )
        splits = splits.withColumn("path", decode_file_uri("uri")).join(files, "path")
        line_offsets = splits.select(
            *_SPLIT_KEY, "file", (F.col("n_before") - F.col("first_row")).alias("shift")
        )
        non_blank = lookup(
            validated.where(F.isnotnull("element") | _is_non_blank(F.col("line"))),
            line_offsets,
            _SPLIT_KEY,
            "inner",
        )
        lines = non_blank.select(
            "file", (F.col("row") + F.col("shift")).alias("line_no"), "element", "line"
        )
        return cls(files.select("file"), lines, listing.fingerprint)


def read_validated_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each line as ``element`` (valid JSON) or ``line``, with ``uri``, ``split`` and an increasing ``row`` ID."""
    locations = {
        literal(qualify_location(spark, path))
        for path in ([paths] if isinstance(paths, str) else paths)
    }
    # Drop nested paths, which would otherwise be read twice.
    root_paths = [
        path
        for path in locations
        if not any(path[:i] in locations for i, char in enumerate(path) if char == "/")
    ]
    lines = spark.read.text(sorted(root_paths), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.make_valid_utf8("value").alias("line"),
    )
    line = F.col("line")
    validated = lines.withColumn("element", F.when(is_value(line), compact(line)))
    return validated.withColumn("line", F.when(F.isnull("element"), line))


def read_documents(
    spark: SparkSession,
    folder: str,
    *,
    watch: bool = False,
    files_per_batch: int = 1000
) -> DataFrame:
    """Read each non-blank line as ``body``, with its ``file`` path relative to ``folder``.

    Blank means only spaces and tabs. With ``watch``, stream files as they arrive. They must not change afterwards.
    """
    folder = qualify_location(spark, folder)
    reader = spark.read
    if watch:
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
    relative_path = F.substr(
        decode_file_uri(), F.lit(len(get_path(folder).rstrip("/")) + 2)
    )
    lines = reader.text(literal(folder), recursiveFileLookup=True).where(
        _is_non_blank(F.col("value"))
    )
    return lines.select(
        relative_path.alias("file"), F.make_valid_utf8("value").alias("body")
    )


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t")) != ""
