"""Listing, tailing and searching raw log files.

A ``source`` is a table ``node_id, file_name, line_pos, line, modified_at``, or the paths of log
files or folders. Path sources have a null ``node_id``, and a missing path raises ``FileNotFoundError``.
"""

from dataclasses import replace
from string import digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.json_text import (
    array_literal,
    number_literal,
    object_literal,
    string_literal,
)
from slicewright.functions.text import (
    concat_ordered,
    contains_ignoring_case,
    line_bytes,
)
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.newest import get_latest_in_small_groups, get_latest_rows
from slicewright.operators.sequences import Sequences
from slicewright.sources.files import FileSet, Paths, list_paths
from slicewright.sources.tables import read_table

FILE_KEY = ["node_id", "file_name"]

_MAX_ROLL_DIGITS = 9


def _with_null_node_id(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("file", "file_name").withColumn(
        "node_id", F.lit(None).cast("long")
    )


def log_lines(spark: SparkSession, source: DataFrame | Paths) -> DataFrame:
    """Read ``node_id, file_name, line_pos, line`` from a table or path source."""
    if not isinstance(source, DataFrame):
        source = _with_null_node_id(FileSet.at(spark, source).lines())
    return source.select(*FILE_KEY, "line_pos", "line")


def select_log_file(lines: DataFrame, node_id: int, file_name: str) -> DataFrame:
    """Filter a table source to one file. Raises ``FileNotFoundError`` if the node has no such file."""
    file_lines = lines.where(
        (F.col("node_id") == node_id) & (F.col("file_name") == file_name)
    )
    if file_lines.isEmpty():
        raise FileNotFoundError(f"{file_name} on node {node_id}")
    return file_lines


def list_log_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """List the files in name order. A directory source yields only regular files, and none if it is missing."""
    if isinstance(source, DataFrame):
        files = source.groupBy(FILE_KEY).agg(
            F.sum(line_bytes("line")).alias("n_bytes"),
            F.unix_millis(F.max("modified_at")).alias("last_modified_ms"),
        )
    else:
        files = list_paths(spark, source, recursive=False).where(
            F.col("kind") == "file"
        )
        files = _with_null_node_id(
            files.withColumnsRenamed(
                {"name": "file", "modified_ms": "last_modified_ms"}
            )
        )
    numbered = Sequences.of(files, ["node_id"], ["file_name"]).numbered("pos")
    return numbered.select(*FILE_KEY, "pos", "n_bytes", "last_modified_ms")


def tail(spark: SparkSession, source: DataFrame | Paths, lines: int = 100) -> DataFrame:
    """Return the last ``lines`` lines of each file, with ``pos`` and ``n_kept``, or no rows if ``lines <= 0``."""
    if not isinstance(source, DataFrame):
        source = _with_null_node_id(FileSet.at(spark, source).last_lines(lines))
    return get_latest_rows(log_lines(spark, source), FILE_KEY, ["line_pos"], lines)


def search(
    spark: SparkSession, source: DataFrame | Paths, pattern: str, lines: int = 50
) -> DataFrame:
    """Return the ``tail`` of the lines that contain ``pattern``, ignoring case."""
    return tail(
        spark,
        log_lines(spark, source).where(contains_ignoring_case("line", pattern)),
        lines,
    )


def render_responses(
    spark: SparkSession,
    source: DataFrame | Paths,
    lines: int,
    pattern: str | None = None,
) -> DataFrame:
    """Render each file's tail, or its search results for ``pattern``, as a JSON response."""
    return _render_file_responses(
        _list_file_keys(spark, source), source, lines, pattern
    )


def _list_file_keys(spark: SparkSession, source: DataFrame | Paths) -> DataFrame:
    """Return the keys of all files, including empty files on disk."""
    if not isinstance(source, DataFrame):
        source = _with_null_node_id(
            FileSet.at(spark, source).listing.withColumnRenamed("name", "file")
        )
    return source.select(FILE_KEY).distinct()


def _render_file_responses(
    file_keys: DataFrame, source: DataFrame | Paths, lines: int, pattern: str | None
) -> DataFrame:
    spark = file_keys.sparkSession
    result_lines = (
        tail(spark, source, lines)
        if pattern is None
        else search(spark, source, pattern, lines)
    )
    files = (
        result_lines.select(
            *FILE_KEY, "pos", string_literal(F.col("line")).alias("line")
        )
        .unionByName(file_keys, allowMissingColumns=True)
        .groupBy(FILE_KEY)
        .agg(
            F.count("line").alias("n_lines"),
            concat_ordered("line", "pos", ",").alias("content"),
        )
    )
    count = number_literal(F.col("n_lines"))
    if pattern is None:
        summary = {"lines": count}
    else:
        summary = {"pattern": string_literal(F.lit(pattern)), "matches": count}
    response = object_literal(
        file=string_literal(F.col("file_name")),
        **summary,
        content=array_literal(F.col("content")),
    )
    return files.select(*FILE_KEY, "n_lines", response.alias("response"))


def render_requested_files(
    requests: DataFrame,
    source: DataFrame | Paths,
    lines: int,
    pattern: str | None = None,
) -> DataFrame:
    """Like ``render_responses``, but only for the distinct ``node_id, file_name`` pairs in ``requests``.

    A missing file gets an error response and a null ``n_lines``. For path sources, only the requested
    files are opened, and tails are read from the end of each file.
    """
    spark = requests.sparkSession
    requested_keys = materialize_with_size(requests.select(FILE_KEY).distinct())
    if isinstance(source, DataFrame):
        requested_lines = lookup(
            log_lines(spark, source), requested_keys, FILE_KEY, "inner"
        )
        existing_keys = requested_lines.select(FILE_KEY).distinct()
    else:
        files = FileSet.at(spark, source)
        requested_names = requested_keys.named("node_id", "name")
        files = replace(
            files,
            listing=lookup(
                _with_null_node_id(files.listing),
                requested_names,
                ["node_id", "name"],
                "inner",
            ),
        )
        requested_lines = _with_null_node_id(
            files.last_lines(lines) if pattern is None else files.lines()
        )
        existing_keys = files.listing.select(
            "node_id", F.col("name").alias("file_name")
        )
    responses = _render_file_responses(existing_keys, requested_lines, lines, pattern)
    error = object_literal(
        error=string_literal(
            F.concat_ws("", F.lit("Log file not found: "), "file_name")
        )
    )
    return lookup(requested_keys.rows, responses, FILE_KEY).withColumn(
        "response", F.coalesce("response", error)
    )


def render_listings(
    spark: SparkSession, source: DataFrame | str, log_dir: str = "logs"
) -> DataFrame:
    """Render each node's file listing as a JSON response.

    A directory source always gets a response: an empty listing if it is missing, or an error if it can't be listed.
    """
    try:
        listing = list_log_files(spark, source)
    except OSError as error:
        null_columns = (
            F.lit(None).cast("long").alias(name) for name in ("node_id", "n_files")
        )
        response = object_literal(error=string_literal(F.lit(str(error))))
        return spark.range(1).select(*null_columns, response.alias("response"))
    file_json = object_literal(
        name=string_literal(F.col("file_name")),
        size=number_literal(F.col("n_bytes")),
        lastModified=F.col("last_modified_ms").cast("string"),
    )
    files = listing.select("node_id", "pos", file_json.alias("file"))
    if not isinstance(source, DataFrame):
        files = files.unionByName(spark.range(1).select(), allowMissingColumns=True)
        log_dir = source
    files_json = array_literal(concat_ordered("file", "pos", ","))
    response = object_literal(logDir=string_literal(F.lit(log_dir)), files=files_json)
    return files.groupBy("node_id").agg(
        F.count("file").alias("n_files"), response.alias("response")
    )


def _select_application_logs(lines: DataFrame) -> DataFrame:
    """Select the lines of ``.log`` files, adding ``app`` and a ``file_no`` that gives the rotation order."""
    name = F.col("file_name")
    stem = F.col("stem")
    suffix = F.col("suffix")
    is_number = F.length(suffix).between(1, _MAX_ROLL_DIGITS) & (
        F.ltrim(suffix, F.lit(digits)) == ""
    )
    is_rolled = (suffix != stem) & is_number
    app = F.when(
        is_rolled, F.left(stem, F.length(stem) - F.length(suffix) - 1)
    ).otherwise(stem)
    file_no = F.when(is_rolled, suffix.try_cast("long")).otherwise(10**_MAX_ROLL_DIGITS)
    return (
        lines.where(name.endswith(".log"))
        .withColumn("stem", F.left(name, F.length(name) - len(".log")))
        .withColumn("suffix", F.substring_index(stem, "-", -1))
        .select(
            *FILE_KEY, app.alias("app"), file_no.alias("file_no"), "line_pos", "line"
        )
    )


def search_rolled_logs(
    lines: DataFrame, pattern: str, n_matches: int = 50
) -> DataFrame:
    """Return each application's last ``n_matches`` matches across its files, with the line after each.

    An application's files are ordered ``APP-1.log``, ``APP-2.log`` and so on, then ``APP.log``.
    """
    keys = ["node_id", "app"]
    order = ["file_no", "file_name", "line_pos"]
    logs = _select_application_logs(lines)
    is_match = contains_ignoring_case("line", pattern)
    sort_key = F.struct(*order)

    # Lines before the earliest returned match can't affect the result, so drop them before sorting.
    latest_matches = get_latest_rows(
        logs.where(is_match).drop("line"), keys, order, n_matches
    )
    start_positions = latest_matches.groupBy(keys).agg(F.min(sort_key).alias("start"))
    tail_lines = lookup(logs, start_positions, keys, how="inner").where(
        sort_key >= F.col("start")
    )
    lines_with_next = Sequences.of(
        tail_lines.drop("start"), keys, order, within=lines
    ).with_next("next", "line")
    return get_latest_in_small_groups(
        lines_with_next.where(is_match), keys, order, n_matches
    ).select(
        *keys,
        "pos",
        "file_name",
        "line_pos",
        "line",
        F.col("next.line").alias("next_line"),
    )


def log_file_listing(spark: SparkSession, tables: str) -> DataFrame:
    """List each node's log files in name order, with size and last modified time."""
    return list_log_files(spark, read_table(spark, tables, "log_lines"))


def log_file_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last 100 lines of each log file."""
    tail_lines = tail(spark, read_table(spark, tables, "log_lines"))
    return tail_lines.select(
        *FILE_KEY, "pos", "line", F.col("n_kept").alias("n_returned")
    )


def log_file_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return each log file's last 50 lines that contain "error"."""
    matches = search(spark, read_table(spark, tables, "log_lines"), "ERROR")
    return matches.select(
        *FILE_KEY, "pos", "line_pos", "line", F.col("n_kept").alias("n_matches")
    )


def log_tail_response(spark: SparkSession, tables: str) -> DataFrame:
    """Render the last 100 lines of each log file as a JSON response."""
    return render_responses(spark, read_table(spark, tables, "log_lines"), 100)


def log_search_response(spark: SparkSession, tables: str) -> DataFrame:
    """Render each log file's last 50 lines that contain "error" as a JSON response, even if none match."""
    return render_responses(spark, read_table(spark, tables, "log_lines"), 50, "ERROR")


def log_listing_response(spark: SparkSession, tables: str) -> DataFrame:
    """Render each node's list of log files as a JSON response."""
    return render_listings(spark, read_table(spark, tables, "log_lines"))


def rolled_log_response(spark: SparkSession, tables: str) -> DataFrame:
    """Render the tail of each application's oldest rolled log as a JSON response, or an error if it has none."""
    lines = read_table(spark, tables, "log_lines")
    oldest_log_requests = _select_application_logs(lines).withColumn(
        "file_name", F.concat("app", F.lit("-1.log"))
    )
    return render_requested_files(oldest_log_requests, lines, 100)


def rolled_log_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return each application's last 50 lines that contain "error", with the line after each."""
    return search_rolled_logs(read_table(spark, tables, "log_lines"), "error")
