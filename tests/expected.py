"""Brute-force reference results for standard queries that SQL can't express, named after each query."""

import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from tests import plain
from tests.plain import digest, groups, join_lines, n_bytes

_CONTACT_TEXT_COLUMNS = ("name_kana", "company", "address", "phone", "email", "note")
_VERSION_SORT_KEY = itemgetter("uploaded_at", "upload_id")


def table(tables_dir: str, name: str, dedup_key: str | None = None) -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    return list({row[dedup_key]: row for row in rows}.values()) if dedup_key else rows


def csv_files(tables_dir: str) -> dict[int, list[str]]:
    files = groups(
        table(tables_dir, "csv_lines"), itemgetter("file_id"), itemgetter("line_pos")
    )
    return {file_id: [row["line"] for row in rows] for file_id, rows in files.items()}


def _json_files(tables_dir: str) -> dict[int, tuple]:
    files = groups(
        table(tables_dir, "json_blocks"), itemgetter("file_id"), itemgetter("block_pos")
    )
    return {
        key: plain.parse_json_array("".join(r["block"] for r in rows))
        for key, rows in files.items()
    }


def _json_partitions(tables_dir: str, *limits: int):
    for file_id, (_, elements, _) in _json_files(tables_dir).items():
        for part_id, (n_items, text) in enumerate(
            plain.json_partitions(elements, *limits)
        ):
            yield file_id, part_id, n_items, text


def _uploads(tables_dir: str, *extensions: str) -> list[dict]:
    uploads = sorted(table(tables_dir, "uploads", "upload_id"), key=_VERSION_SORT_KEY)
    return [
        upload
        for upload in uploads
        if upload["path"].lower().endswith(extensions or "")
    ]


def _latest_contents(tables_dir: str, *extensions: str) -> dict[str, bytes]:
    return {
        upload["path"]: upload["content"]
        for upload in _uploads(tables_dir, *extensions)
    }


@cache
def _parse_uploaded_array(content: bytes) -> tuple:
    return plain.parse_json_array(content.decode(errors="replace"))


def count_json_items(tables_dir):
    for file_id, (status, elements, size) in _json_files(tables_dir).items():
        yield file_id, status, len(elements) if status == "OK" else None, size


def scan_json_elements(tables_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for file_id, (_, elements, _) in _json_files(tables_dir).items():
        for n, element in enumerate(elements):
            yield file_id, n, type_names.get(
                type(plain.strict_json(element)), "number"
            ), element


def json_partition_job(tables_dir):
    for file_id, part_id, n_items, text in _json_partitions(tables_dir, 10240):
        yield file_id, part_id, f"p_{part_id:05}.json", n_items, n_bytes(text), digest(
            text
        )


def partition_json_by_items(tables_dir):
    return _json_partitions(tables_dir, 0, 10)


def partition_json_by_both(tables_dir, max_bytes=1024, max_items=10):
    for parts in groups(
        _json_partitions(tables_dir, max_bytes, max_items), itemgetter(0)
    ).values():
        item_offsets = accumulate((part[2] for part in parts), initial=0)
        for (file_id, part_id, n_items, text), item_offset in zip(parts, item_offsets):
            reason = (
                "items"
                if n_items == max_items
                else "end" if part_id == len(parts) - 1 else "size"
            )
            yield file_id, part_id, item_offset, n_items, n_bytes(text), reason


def partition_json_by_size(tables_dir):
    return partition_json_by_both(tables_dir, 10240, 0)


def narrow_then_partition(tables_dir):
    for file_id, lines in csv_files(tables_dir).items():
        original_lines = iter(lines[1:])
        for part_id, text in enumerate(
            plain.csv_partitions(list(map(plain.narrow, lines)), 10240)
        ):
            n_changed = sum(
                line != next(original_lines) for line in text.split("\n")[1:-1]
            )
            yield file_id, part_id, n_changed, text.count("\n"), n_bytes(text), digest(
                text
            )


def table_export_json_batches(tables_dir):
    rows_by_source = groups(
        table(tables_dir, "documents"), itemgetter("source"), itemgetter("doc_id")
    )
    for source, rows in rows_by_source.items():
        elements = [
            plain.to_json({key: row[key] for key in ("doc_id", "lang", "text")})
            for row in rows
        ]
        for part_id, (n_items, text) in enumerate(
            plain.json_partitions(elements, 65536, 25)
        ):
            first_id = plain.strict_json(text)[0]["doc_id"]
            yield first_id, source, part_id, n_items, n_bytes(text), digest(text)


def scan_lines(tables_dir):
    for upload in _uploads(tables_dir, ".csv", ".txt"):
        for n, line in enumerate(plain.decode_lines(upload["content"])):
            yield upload["upload_id"], n, line, n_bytes(line)


def csv_partition_report(tables_dir):
    for upload in _uploads(tables_dir, ".csv"):
        texts = plain.csv_partitions(plain.decode_lines(upload["content"]), 1024)
        for n, text in enumerate(texts, 1):
            yield upload["upload_id"], n, n_bytes(text), sum(
                map(bool, text.split("\n"))
            ), len(texts)


def stream_partition_uploads(tables_dir):
    for upload in _uploads(tables_dir, ".csv"):
        for n, text in enumerate(
            plain.csv_partitions(plain.decode_lines(upload["content"]), 10240)
        ):
            yield upload["upload_id"], n, n_bytes(text), text.count("\n"), digest(text)


def json_partition_report(tables_dir):
    for upload in _uploads(tables_dir, ".json"):
        parts = plain.json_partitions(_parse_uploaded_array(upload["content"])[1], 1024)
        for n, (n_items, text) in enumerate(parts, 1):
            yield upload["upload_id"], n, n_bytes(text), n_items, len(parts)


def compact_small_csv_files(tables_dir):
    records = []
    for path, content in sorted(_latest_contents(tables_dir, ".csv").items()):
        lines = plain.decode_lines(content.removeprefix("\ufeff".encode()))
        records += [(lines[0], path, line) for line in lines[1:]]
    for header, rows in groups(records, itemgetter(0)).items():
        parts = plain.partition_records(
            rows, 51200, 0, n_bytes(header) + 1, lambda row: n_bytes(row[2]) + 1
        )
        for n, part in enumerate(parts):
            _, paths, lines = zip(*part)
            text = join_lines([header, *lines])
            yield header, n, len(set(paths)), len(lines) + 1, n_bytes(text), digest(
                text
            )


def _request_totals(tables_dir, file_format, partition_fn):
    files = _latest_contents(tables_dir)
    partition_fn = cache(partition_fn)
    defaults = {
        "partition_size": "50",
        "size_unit": "MB",
        "max_items": "0",
        "include_header": True,
    }
    for request in table(tables_dir, "partition_requests"):
        if request["file_format"] != file_format:
            continue
        size, unit, max_items, include_header = (
            d if request[k] is None else request[k] for k, d in defaults.items()
        )
        is_numeric = all(
            re.fullmatch("-?[0-9]{1,9}", value) for value in (size, max_items)
        )
        if (
            not is_numeric
            or unit not in ("KB", "MB", "GB")
            or max(int(size), int(max_items)) <= 0
        ):
            status, parts = "INVALID_PARAMETER", []
        elif request["path"] not in files:
            status, parts = "NOT_FOUND", []
        else:
            max_bytes = int(size) * 1024 ** ("KMG".index(unit[0]) + 1)
            status, parts = partition_fn(
                files[request["path"]], max_bytes, int(max_items), include_header
            )
        totals = (
            len(parts),
            sum(n_bytes(text) for _, text in parts),
            sum(n for n, _ in parts),
        )
        yield request["request_id"], status, *(totals if status == "OK" else [None] * 3)


def csv_request_totals(tables_dir):
    def partition_csv(content, *options):
        texts = plain.csv_partitions(plain.decode_lines(content), *options)
        return "OK", [(text.count("\n"), text) for text in texts]

    return _request_totals(tables_dir, "csv", partition_csv)


def json_request_totals(tables_dir):
    def partition_json(content, max_bytes, max_items, _):
        status, elements, _ = _parse_uploaded_array(content)
        return status, plain.json_partitions(elements, max_bytes, max_items)

    return _request_totals(tables_dir, "json", partition_json)


def reupload_changes(tables_dir):
    for path, versions in groups(_uploads(tables_dir), itemgetter("path")).items():
        for old, new in pairwise(versions):
            old_counts, new_counts = (
                Counter(upload["content"].splitlines()) for upload in (old, new)
            )
            changes = (new_counts - old_counts).total(), (
                old_counts - new_counts
            ).total()
            yield new["upload_id"], path, old["upload_id"], old["content"] == new[
                "content"
            ], *changes


def _get_typed_value(document, path: str, *allowed_types: type):
    """Return the value at a dotted path, cast to the first allowed type, or None if its type isn't allowed.

    If only ``int`` is allowed, values outside the signed 64-bit range also return None.
    """
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    if (
        allowed_types == (int,)
        and type(document) is int
        and not -(2**63) <= document < 2**63
    ):
        return None
    return allowed_types[0](document) if type(document) in allowed_types else None


def staff_json_upsert(tables_dir):
    latest_by_id, counts = {}, Counter()
    for upload in _uploads(tables_dir, ".json"):
        for record in map(
            plain.strict_json, _parse_uploaded_array(upload["content"])[1]
        ):
            if (key := _get_typed_value(record, "id", int)) is not None:
                text_values = (
                    _get_typed_value(record, name, str)
                    for name in ("name", "email", "department")
                )
                latest_by_id[key] = (
                    *text_values,
                    _get_typed_value(record, "salary", int),
                    upload["upload_id"],
                )
                counts[key] += 1
    return [(key, *record, counts[key]) for key, record in latest_by_id.items()]


def _polls(tables_dir, *endpoints):
    for poll in table(tables_dir, "metric_polls", "poll_id"):
        if not endpoints or poll["endpoint"] in endpoints:
            polled_ms = round(poll["polled_at"].timestamp() * 1e6) // 1000
            yield poll, (
                poll["poll_id"],
                poll["node_id"],
            ), polled_ms, plain.strict_json(poll["body"])


def metrics_ingest(tables_dir):
    for _, key, _, body in _polls(tables_dir, "all"):
        if (
            not isinstance(body, dict)
            or (_get_typed_value(body, "timestamp", int) or 0) <= 0
        ):
            yield *key, "incomplete" if isinstance(body, dict) else "malformed", *[
                None
            ] * 9
            continue
        arrays = _get_typed_value(body, "memoryPools", list), _get_typed_value(
            body, "gc", list
        )
        yield (
            *key,
            "ok",
            body["timestamp"],
            _get_typed_value(body, "cpu.processCpuLoad", float, int),
            *(
                _get_typed_value(body, p, int)
                for p in ("memory.heap.used", "memory.heap.max", "threads.threadCount")
            ),
            _get_typed_value(body, "threads.states.BLOCKED", int) or 0,
            _get_typed_value(body, "runtime.uptime", int),
            *(None if array is None else len(array) for array in arrays),
        )


def expected_node_status(bodies: list[str]) -> tuple:
    """Compute a node's expected status from its JSON metric payloads."""
    valid_samples = [
        (
            body["timestamp"],
            _get_typed_value(body, "threads.states.BLOCKED", int) or 0,
            _get_typed_value(body, "memory.heap.used", int),
        )
        for body in map(plain.strict_json, bodies)
        if (_get_typed_value(body, "timestamp", int) or 0) > 0
    ]
    warnings = [timestamp for timestamp, n_blocked, _ in valid_samples if n_blocked > 5]
    latest = max(
        valid_samples,
        key=lambda sample: (*sample[:2], sample[2] is not None, sample[2]),
        default=[None] * 3,
    )
    return (
        len(valid_samples),
        len(bodies) - len(valid_samples),
        len(warnings),
        max(warnings, default=None),
        *latest,
    )


def metrics_flatten(tables_dir):
    for poll, key, _, body in _polls(tables_dir):
        queue = [([], body)]
        for path, value in queue:
            if isinstance(value, dict | list):
                children = (
                    value.items() if isinstance(value, dict) else enumerate(value)
                )
                queue += [([*path, str(name)], child) for name, child in children]
            elif path and type(value) in (int, float):
                yield *key, poll["endpoint"], ".".join(path), float(value)


def stream_cpu_health_log(tables_dir):
    for poll, key, polled_ms, body in _polls(tables_dir, "cpu"):
        if isinstance(body, dict):
            metric_names = "processCpuLoad", "systemCpuLoad", "systemLoadAverage"
            loads = (_get_typed_value(body, name, float, int) for name in metric_names)
            cleaned_loads = (
                None if load is None or load < 0 else load for load in loads
            )
            yield *key, polled_ms, "INFO", f"CPU metrics: {poll['body']}", *cleaned_loads


def stream_blocked_alerts(tables_dir):
    for poll, key, polled_ms, body in _polls(tables_dir, "threads", "all"):
        path = (
            "states.BLOCKED"
            if poll["endpoint"] == "threads"
            else "threads.states.BLOCKED"
        )
        if (n_blocked := _get_typed_value(body, path, int) or 0) > 5:
            yield *key, polled_ms, n_blocked, "WARN"


def recent_logs_response(tables_dir):
    entries = table(tables_dir, "log_entries", "entry_id")
    for node, rows in groups(
        entries, itemgetter("node_id"), itemgetter("epoch_ms", "entry_id")
    ).items():
        recent_entries = [
            {
                "timestamp": plain.format_utc_timestamp(row["epoch_ms"]),
                "epochMillis": row["epoch_ms"],
            }
            | {name: row[name] for name in ("level", "logger", "message", "thread")}
            | ({} if row["exception"] is None else {"exception": row["exception"]})
            for row in rows[-100:]
        ]
        size = min(len(rows), 5000)
        body = {
            "bufferCapacity": 5000,
            "bufferSize": size,
            "count": len(recent_entries),
            "entries": recent_entries,
        }
        yield node, size, len(recent_entries), plain.to_json(body)


def _log_files(tables_dir):
    files = groups(
        table(tables_dir, "log_lines"),
        itemgetter("node_id", "file_name"),
        itemgetter("line_pos"),
    )
    return [(*key, [row["line"] for row in rows]) for key, rows in files.items()]


def log_tail_response(tables_dir):
    for node, name, lines in _log_files(tables_dir):
        tail = lines[-100:]
        yield node, name, len(tail), plain.to_json(
            {"file": name, "lines": len(tail), "content": tail}
        )


def log_search_response(tables_dir):
    for node, name, lines in _log_files(tables_dir):
        matches = [line for line in lines if "error" in line.lower()][-50:]
        body = {
            "file": name,
            "pattern": "ERROR",
            "matches": len(matches),
            "content": matches,
        }
        yield node, name, len(matches), plain.to_json(body)


def log_listing_response(tables_dir):
    for node, lines in groups(
        table(tables_dir, "log_lines"), itemgetter("node_id")
    ).items():
        files = []
        for name, rows in sorted(groups(lines, itemgetter("file_name")).items()):
            timestamps = [
                row["modified_at"] for row in rows if row["modified_at"] is not None
            ]
            modified = (
                {"lastModified": round(max(timestamps).timestamp() * 1e6) // 1000}
                if timestamps
                else {}
            )
            files.append(
                {
                    "name": name,
                    "size": sum(plain.n_bytes(row["line"]) + 1 for row in rows),
                    **modified,
                }
            )
        yield node, len(files), plain.to_json({"logDir": "logs", "files": files})


def rolled_log_response(tables_dir):
    tails = {
        (node, name): response
        for node, name, *response in log_tail_response(tables_dir)
    }
    stems = (
        (node, name.removesuffix(".log"))
        for node, name in tails
        if name.endswith(".log")
    )
    for node, name in {
        (node, re.sub(r"-[0-9]{1,9}\Z", "", stem) + "-1.log") for node, stem in stems
    }:
        yield node, name, *tails.get(
            (node, name),
            (None, plain.to_json({"error": f"Log file not found: {name}"})),
        )


def lock_wait_chains(tables_dir):
    waiting_threads = [
        row
        for row in table(tables_dir, "thread_samples")
        if row["lock_owner_id"] is not None
    ]
    for dump_key, rows in groups(
        waiting_threads, itemgetter("node_id", "epoch_ms")
    ).items():
        wait_for_graph = {row["thread_id"]: row["lock_owner_id"] for row in rows}
        for thread_id in wait_for_graph:
            root, depth, has_cycle = plain.resolve_chain(wait_for_graph, thread_id)
            status = (
                "waiting"
                if not has_cycle
                else "behind_deadlock" if depth else "deadlocked"
            )
            yield *dump_key, thread_id, status, root, depth


def to_fullwidth(tables_dir, convert=plain.widen):
    for row in table(tables_dir, "contacts"):
        yield row["contact_id"], *(convert(row[name]) for name in _CONTACT_TEXT_COLUMNS)


def to_halfwidth(tables_dir):
    return to_fullwidth(tables_dir, plain.narrow)


def width_key_groups(tables_dir):
    companies = [
        row["company"] for row in table(tables_dir, "contacts") if row["company"]
    ]
    for key, variants in groups(companies, plain.narrow).items():
        counts = Counter(variants)
        yield key, len(variants), len(counts), max(sorted(counts), key=counts.get)


def contact_match_clusters(tables_dir):
    edges = []
    for row in table(tables_dir, "contacts"):
        for column in "phone", "email":
            match_key = plain.narrow(row[column] or "").strip(" ").encode().lower()
            edges.append(
                (
                    row["contact_id"],
                    (column, match_key) if match_key else row["contact_id"],
                )
            )
    for component in plain.find_connected_components(edges):
        members = sorted(node for node in component if isinstance(node, int))
        yield from ((member, members[0], len(members)) for member in members)
