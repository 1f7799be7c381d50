"""Track the read offset of each log file across rotations and renames.

A *log* consists of an active file such as ``app.log`` and its rotated files: ``app-1.log``,
``app-2026-01-31-2.log``, ``app.log.1`` or ``app.log.old``. Each file is a *generation* with a *cursor*, which
holds the read ``offset`` and a fingerprint (``mark``) of the file's first bytes and those just before the offset.
A file resumes from a cursor only if the fingerprint matches. Inodes, where available, distinguish identical files.
"""

import hashlib
import posixpath
import re
from collections.abc import Iterator

from pyarrow import NativeFile
from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.paths import base_name, parent
from slicewright.storage import TaskFiles

# Capture groups: stem, numbers before the extension, extension, and suffix after the extension.
_LOG_NAME_PATTERN = r"(?s)^(.+?)((?:[-._][0-9]+)*+)(?:(\.log)([-.].*)?)?$"
# Matches hidden files and compressed rotated files.
_NON_LOG_PATTERN = r"(?i)\A\.|\.(bz2|gz|lz4|xz|zip|zst)\z"
_FINGERPRINT_BYTES = 256
_LOOK_BACK_BYTES = 1 << 12


def active_log_path(path: Column) -> Column:
    """Map a log file's path to the path of its log's active file, or to null if it isn't a log file."""
    active_name = F.regexp_replace(base_name(path), _LOG_NAME_PATTERN, "$1$3")
    return F.when(
        ~base_name(path).rlike(_NON_LOG_PATTERN),
        F.concat_ws("/", F.nullif(parent(path), F.lit("")), active_name),
    )


def fingerprint_at_offset(file: NativeFile, offset: int) -> str:
    n_bytes = min(offset, _FINGERPRINT_BYTES)
    return hashlib.sha256(
        file.read_at(n_bytes, 0) + file.read_at(n_bytes, offset - n_bytes)
    ).hexdigest()


def advance(files: TaskFiles, log: dict) -> list[dict]:
    """Return a log's updated cursors, each with the ``start`` offset of its new lines, or one ``error`` row.

    ``log`` holds the ``changed`` files, the ``cursors`` not matched to an unchanged file,
    ``n_generations`` and ``has_current``. A file with no matching cursor starts a new generation.
    """
    try:
        return list(_advance_cursors(files, log))
    except OSError as error:
        return [{"log": log["log"], "error": str(error)}]


def _advance_cursors(files: TaskFiles, log: dict) -> Iterator[dict]:
    changed_files = sorted(log["changed"], key=_age)
    n_generations = log["n_generations"] or 0
    if error := next(
        (entry["error"] for entry in changed_files if entry["error"]), None
    ):
        raise OSError(error)
    cursors_by_name = _match_files_to_cursors(
        files, changed_files, log["cursors"] or [], n_generations - 1
    )
    for entry in changed_files:
        if (cursor := cursors_by_name.get(entry["name"])) is None:
            cursor = {"log": log["log"], "generation": n_generations, "offset": 0}
            n_generations = n_generations + 1
        with files.open(entry["location"]) as file:
            is_finished = log["has_current"] and entry["name"] != log["log"]
            end = (
                entry["n_bytes"]
                if is_finished
                else _find_last_line_end(file, cursor["offset"], entry["n_bytes"])
            )
            fingerprint = fingerprint_at_offset(file, end)
        if entry["inode"] and files.entry(entry["location"]).inode != entry["inode"]:
            raise OSError(f"{entry['name']} was rolled during the look")
        # Clear the stamp if the last line is incomplete, so the file is rechecked even if it doesn't change.
        stamp = entry["stamp"] if end == entry["n_bytes"] else None
        new_cursor = cursor | {
            "file": entry["name"],
            "inode": entry["inode"],
            "stamp": stamp,
            "offset": end,
            "mark": fingerprint,
        }
        if new_cursor != cursor:
            yield new_cursor | {
                "location": entry["location"],
                "start": cursor["offset"],
            }


def _age(entry: dict) -> tuple:
    """Return an oldest-first sort key: numbers before the extension, mtime, then numeric suffixes descending."""
    _, infix, extension, suffix = re.match(
        _LOG_NAME_PATTERN, posixpath.basename(entry["name"])
    ).groups("")
    infix, suffix = (infix, suffix) if extension else ("", infix)
    infix_numbers, suffix_numbers = (
        [int(number) for number in re.findall("[0-9]+", part)]
        for part in (infix, suffix)
    )
    return (
        not (infix or suffix),
        infix_numbers,
        entry["modified_ms"],
        [-number for number in suffix_numbers],
        entry["name"],
    )


def _match_files_to_cursors(
    files: TaskFiles,
    changed_files: list[dict],
    cursors: list[dict],
    latest_generation: int,
) -> dict[str, dict]:
    """Map each file name to the cursor it resumes from, applying the most reliable match rules first."""

    def is_same_inode(entry: dict, cursor: dict) -> bool:
        return (
            entry["inode"] is not None
            and entry["inode"] == cursor["inode"]
            and cursor["offset"] > 0
        )

    def is_renamed(entry: dict, cursor: dict) -> bool:
        return entry["stamp"] == cursor["stamp"]

    def is_already_rotated(entry: dict, cursor: dict) -> bool:
        same_name_or_size = (
            entry["name"] == cursor["file"] or entry["n_bytes"] == cursor["offset"]
        )
        return same_name_or_size and cursor["log"] not in (
            entry["name"],
            cursor["file"],
        )

    def was_latest_or_active(_: dict, cursor: dict) -> bool:
        return (
            cursor["generation"] == latest_generation
            or cursor["file"] == cursor["log"]
            and cursor["offset"] > 0
        )

    def matches_fingerprint(entry: dict, cursor: dict) -> bool:
        with files.open(entry["location"]) as file:
            return (
                entry["n_bytes"] >= cursor["offset"]
                and fingerprint_at_offset(file, cursor["offset"]) == cursor["mark"]
            )

    cursors_by_name = {}
    unmatched_cursors = sorted(cursors, key=lambda cursor: -cursor["generation"])
    for rule in is_renamed, is_same_inode, is_already_rotated, was_latest_or_active:
        for entry in (
            entry for entry in changed_files if entry["name"] not in cursors_by_name
        ):
            if cursor := next(
                (
                    c
                    for c in unmatched_cursors
                    if rule(entry, c) and matches_fingerprint(entry, c)
                ),
                None,
            ):
                cursors_by_name[entry["name"]] = cursor
                unmatched_cursors.remove(cursor)
    return cursors_by_name


def _find_last_line_end(file: NativeFile, start: int, size: int) -> int:
    """Return the end offset of the last complete line after ``start``, or ``start`` if there is none.

    A CR at the end of the file is ignored because it may be the first byte of a CRLF.
    """
    for window_end in range(size, start, -_LOOK_BACK_BYTES):
        window_start = max(window_end - _LOOK_BACK_BYTES, start)
        window = file.read_at(window_end - window_start, window_start)
        if (
            n_bytes := max(
                window.rfind(b"\n"), window.rfind(b"\r", 0, size - 1 - window_start)
            )
            + 1
        ):
            return window_start + n_bytes
    return start
