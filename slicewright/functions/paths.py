"""Helpers for '/'-separated paths. The root folder is the empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.binary import sha256
from slicewright.functions.text import count_char

# File name and path length limits on common file systems.
_MAX_SEGMENT_BYTES = 255
_MAX_PATH_BYTES = 4095


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def ancestors(path: Column) -> Column:
    """Return the ancestor folders of ``path``, root first, so that the array index is the depth."""
    depths = F.sequence(F.lit(0), count_char(path, "/").cast("int"))
    return F.transform(
        depths, lambda depth: F.array_join(F.slice(F.split(path, "/"), 1, depth), "/")
    )


def safe_segment(name: Column) -> Column:
    """Sanitize a string for use as a single file name.

    Invalid names are replaced with a placeholder starting with ``%``, as are names that look like a
    placeholder, to avoid collisions. All other names are unchanged.
    """
    needs_hashing = name.rlike(r"[/\x00]|\A%[sp][0-9a-f]{64}\z") | (
        F.octet_length(name) > _MAX_SEGMENT_BYTES
    )
    return (
        F.when(needs_hashing, F.concat(F.lit("%s"), sha256(name)))
        .when(name.isin("", ".", ".."), F.concat(F.lit("%"), name))
        .when(name.isin("%", "%.", "%.."), F.concat(F.lit("%s"), sha256(name)))
        .otherwise(name)
    )


def confine_path(path: Column, folder: str) -> Column:
    """Make an untrusted path relative to ``folder``, preventing path traversal and enforcing length limits.

    The folder is treated as the root, so ``/a/b`` and ``a/b`` refer to the same file.
    """
    return limit_path_length(sanitize_segments(path), folder)


def sanitize_segments(path: Column) -> Column:
    """Strip leading slashes from ``path`` and sanitize each segment."""
    return F.array_join(
        F.transform(F.split(F.ltrim(path, F.lit("/")), "/"), safe_segment), "/"
    )


def limit_path_length(rel_path: Column, folder: str) -> Column:
    """Return ``rel_path``, or a hashed placeholder if the full path under ``folder`` would be too long."""
    return F.when(
        _is_too_long(rel_path, folder), F.concat(F.lit("%p"), sha256(rel_path))
    ).otherwise(rel_path)


def is_safe_path(path: Column, folder: str) -> Column:
    """Check whether ``path``, without sanitizing, is a valid path that stays inside ``folder``."""

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (
            F.octet_length(segment) <= _MAX_SEGMENT_BYTES
        )

    return (
        F.forall(F.split(path, "/"), is_valid_segment)
        & ~path.contains("\0")
        & ~_is_too_long(path, folder)
    )


def _is_too_long(rel_path: Column, folder: str) -> Column:
    return F.octet_length(rel_path) > _MAX_PATH_BYTES - len(
        f"{folder.removeprefix('file:')}/".encode()
    )


def strip_scheme(uri: Column | str) -> Column:
    """Strip the scheme and authority from a fully qualified URI."""
    return F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")


def decode_file_uri(uri: Column | str = "_metadata.file_path") -> Column:
    """Decode the percent-encoded URI that Spark reports for a row's source file into an absolute path."""
    return F.url_decode(F.replace(strip_scheme(uri), F.lit("+"), F.lit("%2B")))
