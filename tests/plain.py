"""Sequential pure-Python reference implementations used to verify the library's Spark results."""

import hashlib
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*"|[^ \t\r\n"]+', re.DOTALL)
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")

# Half-width and full-width kana and punctuation, in the order of the half-width code points.
_HALFWIDTH_KANA = "｡｢｣､･ｦｧｨｩｪｫｬｭｮｯｰｱｲｳｴｵｶｷｸｹｺｻｼｽｾｿﾀﾁﾂﾃﾄﾅﾆﾇﾈﾉﾊﾋﾌﾍﾎﾏﾐﾑﾒﾓﾔﾕﾖﾗﾘﾙﾚﾛﾜﾝﾞﾟ"
_FULLWIDTH_KANA = (
    "。「」、・ヲァィゥェォャュョッーアイウエオカキクケコサシスセソ"
    "タチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワン゛゜"
)
_VOICED_KANA = "ガギグゲゴザジズゼゾダヂヅデドバビブベボパピプペポヴ"


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def n_bytes(text: str) -> int:
    return len(text.encode())


def format_utc_timestamp(epoch_ms: int) -> str:
    return (datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)).isoformat(
        " ", "milliseconds"
    )


def groups(rows: Iterable, key: Callable, sort_key: Callable | None = None) -> dict:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=sort_key) if sort_key else rows:
        rows_by_key[key(row)].append(row)
    return rows_by_key


def partition_records(
    records: Iterable,
    max_bytes: int = 0,
    max_items: int = 0,
    reserved_bytes: int = 0,
    size=None,
):
    """Split records into a list of partitions. A record's size is its byte length plus 1 unless ``size`` is given."""
    partitions, partition_bytes = [], 0
    for record in records:
        record_bytes = size(record) if size else n_bytes(record) + 1
        if (
            not partitions
            or 0 < max_bytes < partition_bytes + record_bytes
            or len(partitions[-1]) == max_items
        ):
            partitions.append([])
            partition_bytes = reserved_bytes
        partitions[-1].append(record)
        partition_bytes += record_bytes
    return partitions


def decode_lines(content: bytes) -> list[str]:
    return [line.decode(errors="replace") for line in content.splitlines()]


def join_lines(lines: Iterable[str]) -> str:
    return "".join(f"{line}\n" for line in lines)


def csv_partitions(
    lines: list[str], max_bytes=0, max_items=0, header=True
) -> list[str]:
    header_line = join_lines(lines[:1]) if header else ""
    return [
        header_line + join_lines(p)
        for p in partition_records(
            lines[header:], max_bytes, max_items, n_bytes(header_line)
        )
    ]


def json_partitions(
    elements: list[str], max_bytes=0, max_items=0
) -> list[tuple[int, str]]:
    return [
        (len(p), f"[{','.join(p)}]")
        for p in partition_records(elements, max_bytes, max_items)
    ]


def _reject_json_constant(name: str):
    raise ValueError(name)


def strict_json(text: str | None):
    """Parse the text as a single strict JSON value, returning None if it is invalid."""
    try:
        return json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None


def parse_json_array(text: str) -> tuple[str, list[str], int | None]:
    """Return the parse status, the minified elements and the byte count through the closing bracket."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    elements = []
    pos = _WHITESPACE_PATTERN.match(text, text.startswith("\ufeff")).end()
    if not text.startswith("[", pos):
        return "INVALID_PARAMETER", [], None
    if text.startswith("]", next_pos := _WHITESPACE_PATTERN.match(text, pos + 1).end()):
        pos = next_pos
    while not text.startswith("]", pos):
        start = _WHITESPACE_PATTERN.match(text, pos + 1).end()
        try:
            _, end = decoder.raw_decode(text, start)
        except ValueError:
            return "IO_OPERATION_FAILED", [], None
        elements.append("".join(_TOKEN_PATTERN.findall(text[start:end])))
        pos = _WHITESPACE_PATTERN.match(text, end).end()
        if not text.startswith((",", "]"), pos):
            return "IO_OPERATION_FAILED", [], None
    return "OK", elements, n_bytes(text[: pos + 1])


def parse_json_lines(content: bytes, max_bytes=0, max_items=0) -> list[tuple]:
    """Return ``(line_no, status, element, part_id)`` for each non-blank line."""
    elements = {}
    for line_no, line in enumerate(
        decode_lines(content.removeprefix("\ufeff".encode()))
    ):
        if line.strip(" \t"):
            _, parsed, end = parse_json_array(f"[{line}]")
            elements[line_no] = (
                parsed[0] if len(parsed) == 1 and end == n_bytes(line) + 2 else None
            )
    valid_line_nos = [line_no for line_no, element in elements.items() if element]
    partitions = partition_records(
        valid_line_nos,
        max_bytes,
        max_items,
        size=lambda line_no: n_bytes(elements[line_no]) + 1,
    )
    part_ids = {
        line_no: part_id
        for part_id, line_nos in enumerate(partitions)
        for line_no in line_nos
    }
    return [
        (n, "ok" if element else "malformed", element, part_ids.get(n))
        for n, element in elements.items()
    ]


def to_json(value) -> str:
    """Serialize to compact JSON, using Unicode escapes for backspace and form feed."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(.)", lambda m: {"b": r"\u0008", "f": r"\u000c"}.get(m[1], m[0]), text
    )


def narrow(text: str | None) -> str | None:
    def to_halfwidth(char: str) -> str:
        if char in _VOICED_KANA:
            base, mark = unicodedata.normalize("NFD", char)
            return to_halfwidth(base) + {"\u3099": "ﾞ", "\u309a": "ﾟ"}[mark]
        if char in _FULLWIDTH_KANA:
            return _HALFWIDTH_KANA[_FULLWIDTH_KANA.index(char)]
        if "\uff01" <= char <= "\uff5d" and char not in "＂＇＼":
            return chr(ord(char) - 0xFEE0)
        return " " if char == "\u3000" else char

    return text and "".join(map(to_halfwidth, text))


def widen(text: str | None) -> str | None:
    def to_fullwidth(match: re.Match) -> str:
        char = match[0]
        if len(char) == 2:
            return next(kana for kana in _VOICED_KANA if narrow(kana) == char)
        if char in _HALFWIDTH_KANA:
            return _FULLWIDTH_KANA[_HALFWIDTH_KANA.index(char)]
        if "!" <= char <= "}" and char not in "\"'\\":
            return chr(ord(char) + 0xFEE0)
        return "\u3000" if char == " " else char

    return text and re.sub("[ｳｶ-ﾄﾊ-ﾎ]ﾞ|[ﾊ-ﾎ]ﾟ|.", to_fullwidth, text)


def resolve_chain(parents: dict[int, int], node: int) -> tuple[int, int, bool]:
    """Follow parent links from a node and return ``(root, depth, cyclic)``."""
    depths = {}
    while node in parents and node not in depths:
        depths[node] = len(depths)
        node = parents[node]
    if node in depths:
        return min(list(depths)[depths[node] :]), depths[node], True
    return node, len(depths), False


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components as sets of nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {n for node in frontier for n in neighbours[node]} - component
        ):
            component = component | frontier
        unvisited -= component
        components.append(component)
    return components
