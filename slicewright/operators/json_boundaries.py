"""Find top-level element boundaries in a JSON array split into pieces at arbitrary offsets.

A byte's meaning depends on the lexer *mode* (inside a string or not, after a backslash or not) and
the nesting depth. Each piece can be summarised for all four entry modes, and combining the
summaries gives every piece's actual entry state without a sequential pass.

A summary has one row per entry mode: ``(exit mode, depth delta, minimum depth after a bracket or
comma, commas at that depth, bytes)``. Only row 0 is needed for text that starts a file: a minimum
depth of 1 means the array is still open, and the comma count is then its number of complete elements.
"""

import json
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np

from slicewright.operators.json_syntax import compacted

_IN_STRING, _ESCAPED = 1, 2
_NO_DEPTH_SENTINEL = 1 << 60
_BOM, _WHITE_SPACE = "\ufeff".encode(), b" \t\r\n"

EMPTY_SUMMARY = np.array(
    [(mode, 0, _NO_DEPTH_SENTINEL, 0, 0) for mode in range(4)], dtype=np.int64
)

_IS_STRUCTURAL = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_STEP = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


class ScanCursor(NamedTuple):
    """Scan state within a file, equal to row 0 of the summary of all preceding bytes."""

    mode: int = 0
    depth: int = 0
    lowest: int = _NO_DEPTH_SENTINEL
    item_no: int = 0
    offset: int = 0


class _Marks(NamedTuple):
    """Index of a text's structural characters: unescaped quotes, brackets and commas."""

    quotes: np.ndarray
    positions: np.ndarray
    steps: np.ndarray
    after_odd_quotes: np.ndarray
    ends_escaped: bool

    @classmethod
    def of(cls, text: bytes, mode: int) -> "_Marks":
        if mode & _ESCAPED:
            text = b"_" + text[1:]
        if b"\\" in text:
            text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        positions = np.flatnonzero(np.frombuffer(text.translate(_IS_STRUCTURAL), bool))
        chars = np.frombuffer(text, np.uint8)[positions]
        is_quote = chars == ord('"')
        delimiters = np.flatnonzero(~is_quote)
        after_odd_quotes = (delimiters - np.arange(len(delimiters))) % 2 == 1
        steps = _DEPTH_STEP[chars[delimiters]]
        return cls(
            positions[is_quote],
            positions[delimiters],
            steps,
            after_odd_quotes,
            text.endswith(b"\\"),
        )

    def outside_strings(self, mode: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of delimiters outside strings, the depth after each, and a comma mask."""
        is_unquoted = self.after_odd_quotes == bool(mode & _IN_STRING)
        steps = self.steps[is_unquoted]
        return self.positions[is_unquoted], np.cumsum(steps, dtype=np.int64), steps == 0

    def summary(self, mode: int, n_bytes: int) -> tuple[int, ...]:
        exit_mode = (mode + len(self.quotes)) % 2 + _ESCAPED * self.ends_escaped
        _, depths, is_comma = self.outside_strings(mode)
        if not len(depths):
            return exit_mode, 0, _NO_DEPTH_SENTINEL, 0, n_bytes
        min_depth = int(depths.min())
        return (
            exit_mode,
            int(depths[-1]),
            min_depth,
            int((is_comma & (depths == min_depth)).sum()),
            n_bytes,
        )


def _advance_cursor(first: tuple[int, ...], second: tuple[int, ...]) -> ScanCursor:
    _, depth, first_min, n_commas, n_bytes = first
    second_min = second[2] if second[2] == _NO_DEPTH_SENTINEL else depth + second[2]
    min_depth = min(first_min, second_min)
    n_commas = n_commas * (first_min == min_depth) + second[3] * (
        second_min == min_depth
    )
    return ScanCursor(
        second[0], depth + second[1], min_depth, n_commas, n_bytes + second[4]
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the summaries of two adjacent pieces."""
    return np.array(
        [_advance_cursor(row, second[row[0]].tolist()) for row in first.tolist()],
        np.int64,
    )


def summarize(pieces: Iterable[bytes]) -> np.ndarray:
    """Return the combined summary of consecutive pieces."""

    def summarize_piece(text: bytes) -> np.ndarray:
        marks = {escaped: _Marks.of(text, escaped) for escaped in (0, _ESCAPED)}
        return np.array(
            [marks[mode & _ESCAPED].summary(mode, len(text)) for mode in range(4)]
        )

    return reduce(combine, map(summarize_piece, filter(len, pieces)), EMPTY_SUMMARY)


def count_items(pieces: Iterable[bytes]) -> int:
    """Count the elements of a well-formed, non-empty array."""
    cursor, n_commas = ScanCursor(), 0
    for text in pieces:
        marks = _Marks.of(text, cursor.mode)
        _, depths, is_comma = marks.outside_strings(cursor.mode)
        n_commas += int((is_comma & (depths + cursor.depth == 1)).sum())
        cursor = _advance_cursor(cursor, marks.summary(cursor.mode, len(text)))
    return n_commas + 1


def scan_piece(text: bytes, cursor: ScanCursor) -> tuple[dict, ScanCursor]:
    """Scan one piece of a file and return the result and next cursor. The result may include:

    - ``opens`` or ``stray``: the array starts here, or non-array content does;
    - ``first_item``, ``sizes``, ``text``: the complete elements, minified and LF-terminated;
    - ``malformed``: those elements aren't valid JSON;
    - ``edges``: raw fragments of elements that begin or end in another piece;
    - ``end``: the number of bytes from the start of the file through the closing bracket.
    """
    if cursor.lowest <= 0 or not text:
        return {}, cursor
    marks = _Marks.of(text, cursor.mode)
    next_cursor = _advance_cursor(cursor, marks.summary(cursor.mode, len(text)))
    result, start = {"edges": []}, None

    if cursor.lowest == _NO_DEPTH_SENTINEL:
        stripped = (text if cursor.offset else text.removeprefix(_BOM)).lstrip(
            _WHITE_SPACE
        )
        if not stripped.startswith(b"["):
            return {"stray": bool(stripped)}, next_cursor
        result["opens"], start = True, len(text) - len(stripped) + 1

    positions, depths, is_comma = marks.outside_strings(cursor.mode)
    depths += cursor.depth
    ends = positions[(depths <= 0) | (is_comma & (depths == 1))] + 1
    if next_cursor.lowest <= 0:
        array_end = int(positions[np.argmax(depths <= 0)]) + 1
        ends, result["end"] = ends[ends <= array_end], cursor.offset + array_end

    def add_fragment(item_no: int, begin: int, end: int) -> None:
        fragment = {
            "item_no": item_no,
            "offset": cursor.offset + begin,
            "raw": text[begin:end],
        }
        result["edges"].append(fragment)

    item_no = cursor.item_no
    if start is None:
        start = int(ends[0]) if len(ends) else len(text)
        add_fragment(item_no, 0, start)
        item_no, ends = item_no + 1, ends[1:]
    if len(ends):
        result.update(
            _extract_complete_elements(
                text, start, ends, marks.quotes, cursor.mode, item_no
            )
        )
        start = int(ends[-1])
    if "end" not in result and start < len(text):
        add_fragment(item_no + len(ends), start, len(text))
    return result, next_cursor


def parse_boundary_element(raw: bytes, item_no: int) -> dict:
    """Parse one element reassembled from fragments, including its trailing comma or bracket."""
    return _extract_complete_elements(
        raw, 0, np.array([len(raw)]), _Marks.of(raw, 0).quotes, 0, item_no
    )


def stream_boundary_element(
    fragments: Iterable[bytes], item_no: int, with_text: bool
) -> dict:
    """Like ``parse_boundary_element``, for any element size. Uses constant memory unless ``with_text``."""

    def close_array(fragments: Iterable[bytes]) -> Iterable[bytes]:
        last = b""
        for fragment in filter(len, fragments):
            yield last
            last = fragment
        yield last[:-1] + b"]" if last.endswith(b",") else last
        nonlocal may_be_empty
        may_be_empty = not item_no and last.endswith(b"]")

    may_be_empty, n_bytes, text_pieces = False, 0, []
    try:
        for piece in compacted(chain([b"["], close_array(fragments))):
            n_bytes += len(piece)
            text_pieces += [piece] * with_text
    except ValueError:
        return {"malformed": True}
    if n_bytes == len(b"[]"):
        return {} if may_be_empty else {"malformed": True}
    return {
        "first_item": item_no,
        "sizes": [n_bytes - 1],
        "text": b"".join(text_pieces)[1:-1] + b"\n",
    }


def _reject_constant(constant: str):
    """``parse_constant`` hook that rejects NaN and Infinity, which Python accepts but JSON forbids."""
    raise ValueError(f"{constant} is no JSON value")


def _validate_and_count(elements: bytes) -> int:
    """Count comma-separated JSON values, raising if any is invalid. Parsed objects are discarded."""
    array = f"[{elements.decode(errors='replace')}]"
    try:
        return len(
            json.loads(
                array, parse_constant=_reject_constant, parse_int=len, object_hook=len
            )
        )
    except RecursionError:
        return count_items(filter(len, compacted([b"[", elements, b"]"])))


def _extract_complete_elements(
    text: bytes,
    start: int,
    ends: np.ndarray,
    quotes: np.ndarray,
    mode: int,
    item_no: int,
) -> dict:
    body = text[start : ends[-1]]
    closes_array = not body.endswith(b",")
    try:
        n_items = _validate_and_count(body[:-1])
    except ValueError:
        return {"malformed": True}
    if body.endswith(b"}") or (n_items == 0 and (item_no or not closes_array)):
        return {"malformed": True}
    if n_items == 0:
        return {}

    data = np.frombuffer(body, np.uint8).copy()
    whitespace = np.flatnonzero(data <= ord(" "))
    whitespace = whitespace[
        np.searchsorted(quotes, whitespace + start) % 2 == mode & _IN_STRING
    ]
    data[ends - 1 - start] = ord("\n")
    lines = np.delete(data, whitespace).tobytes()
    if not lines.isascii():
        lines = lines.decode(errors="replace").encode()
    line_ends = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n"))
    return {
        "first_item": item_no,
        "sizes": np.diff(line_ends, prepend=-1),
        "text": lines,
    }
