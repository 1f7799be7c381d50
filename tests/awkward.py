"""Generators for small test tables that cover edge cases.

All data is synthetic, including the people, addresses and log messages, and the
deliberately malformed text, JSON and base64.
"""

import base64
import json
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slicewright.sources.schemas import TABLE_SCHEMAS

SCHEMAS = {
    **TABLE_SCHEMAS,
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "documents": "doc_id bigint, text string, lang string, source string",
}

BOM = "\ufeff"
STAFF_HEADER = "id,name,email,department,salary"

TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "Error 7 of 12",
        "TIMEOUT",
        "ＥＲＲＯＲ",
        "タイムアウト",
        "ΣΑΣ É 😀",
    ),
    *(
        "95% full",
        "shelf [3]",
        'say "hi", \\ back',
        "a\tb\r\nc",
        "\0\b\f\x1b\x7f",
        "\u2028\x85 \\b",
    ),
]

CSV_LINES = [
    *(
        "",
        " ",
        ",",
        ",,,,",
        "a,,b,,",
        ",a",
        '"open',
        'close"',
        "ガパヴヷ\u3000ＡＢ＂～ｶﾞ",
        "\0\u2028\x85",
    ),
    *(
        STAFF_HEADER,
        BOM + STAFF_HEADER,
        BOM + BOM + STAFF_HEADER,
        "x" * 991,
        "x" * 992,
        "é" * 6000,
    ),
    *(
        "1,a,b,c,2",
        '"007","a,b","""","",""',
        '2,"a""b",,,',
        '3,a"b,c,d,1',
        '4,"a"b,c,d,1',
        "5,a,b,c",
    ),
    *(
        f"{'9' * 18},,,,{'9' * 9}",
        f"{'9' * 19},,,,",
        f"6,,,,{'9' * 10}",
        "７,a,b,c,1",
        "8,a,b,c,-1",
    ),
    *(
        '9,"$1 \\",b,"\u2028",1',
        '10,"a,b",c,1',
        "11,a,b,c,1,",
        " 12,a,b,c,1",
        '13,"""a""",b,c,"5"',
    ),
]

JSON_ELEMENTS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "1.50E+3",
        "1" * 60,
        '""',
        '"\\\\"',
        '"\\\\\\""',
        '"é😀"',
    ),
    *(
        '"a, [b] {c}"',
        '"\\u00e9 \\n\\/"',
        "[ ]",
        "{ }",
        "[[1, 2], [ ] ]",
        '{"b" : 1,\n"a":[ "]" ]}',
    ),
    *(
        '"' + "\\\\" * 150 + '"',
        json.dumps({"long": "x y" * 400}),
        '{"id":"1"}',
        '{"ID":1}',
    ),
    *(
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":9223372036854775808}',
        '{"x":{"id":1}}',
        '[{"id":1}]',
    ),
    *(
        '{"id":1,"id":"no"}',
        '{"id":null,"id":-0}',
        '{"id":2,"name":"a","name":3,"salary":"5"}',
    ),
    '{"id":-9223372036854775808,"name":"","email":{"a":1,"a":2},"department":null,"salary":1.5}',
    '{"\\u0069d":3,"name":" \\"q\\" ","email":"e@example.com","department":["d"],"salary":7}',
    '{"id":4,"name":"first","name":{"a":1,"a":2},"salary":1,"salary":null}',
]

JSON_FILES = [
    *(
        "",
        " \n",
        BOM,
        "[]",
        BOM + " [ \r\n ] ",
        " " + BOM + "[]",
        "x[1]",
        '"[1]"',
        '{"a":[1]}',
        "7",
    ),
    *(
        "[",
        "[1",
        "[1,",
        "[1,]",
        "[,]",
        "[,1]",
        "[1,,2]",
        "[1 2]",
        "[tr ue]",
        "[1}",
        "[{]}",
        "[[1]",
    ),
    *(
        "[01]",
        "[1.]",
        "[NaN]",
        "[-Infinity]",
        "['a']",
        '["a\nb"]',
        '["\\x"]',
        '["a]',
        "[\\1]",
        "[\f1]",
    ),
    *(
        '[1] "x',
        "[1]]",
        "[1],[2]",
        '[1]{"a":[2,3]} \\',
        "[" + " " * 500 + "]",
        " " * 500 + "[1]",
    ),
]

POLL_BODIES = [
    *(
        None,
        "",
        "{}",
        "[]",
        "7",
        "null",
        "<html>",
        '{"timestamp":1} x',
        '{"timestamp":1}{}',
        "[1,[2.5]]",
    ),
    *(
        '{"timestamp":1}]',
        "{'timestamp':1}",
        '{"timestamp":1,"a":NaN}',
        ' {"timestamp":1}\n',
        BOM + "{}",
    ),
    *(
        '{"timestamp":0}',
        '{"timestamp":1.0}',
        '{"timestamp":"1"}',
        '{"Timestamp":1}',
        '{"":{"a.b":1}}',
    ),
    *(
        '{"timestamp":9223372036854775808}',
        '{"timestamp":1,"timestamp":2}',
        '{"states":{"BLOCKED":9}',
    ),
    *(
        '{"states":{"NEW":"x","BLOCKED":6}}',
        '{"states":{"BLOCKED":6.0}}',
        '{"states":{"blocked":9}}',
    ),
    *(
        '{"states":{"BLOCKED":5}}',
        '{"states":[{"BLOCKED":9}]}',
        '[{"states":{"BLOCKED":9}}]',
    ),
    *('{"timestamp":1,"timestamp":"x"}', '{"states":{"BLOCKED":9,"BLOCKED":"x"}}'),
    '{"availableProcessors":"x","processCpuLoad":1,"systemCpuLoad":"0.5","systemLoadAverage":-1}',
    '{"processCpuTime":[{}],"processCpuLoad":"NaN","systemCpuLoad":2.5e-1,"systemLoadAverage":0}',
    '{"memoryPools":[1,null,{"usage":[]}],"gc":{},"cpu":[],"threads":"","runtime":{"uptime":-1},'
    '"memory":{"heap":{"used":{"a":1},"max":-1}},"timestamp":5}',
    '{"timestamp":5,"gc":[],"memoryPools":"[1]","cpu":{"processCpuLoad":true},'
    '"threads":{"threadCount":4000000000,"states":{"NEW":[1],"BLOCKED":4000000000}}}',
]

PATHS = [
    *(
        "a.csv",
        "A.CSV",
        "a.csv/b.csv",
        "in/a.json",
        "in/B.Json",
        "In/c.txt",
        "in",
        "in/deep/er/d.csv",
    ),
    *(
        "in/é.csv",
        "in/É.csv",
        "in/受注 1.json",
        "in/_x.csv",
        "in/😀",
        "in/ｚ",
        "x.csv\n",
        "csv",
        "in/..",
    ),
]

LEVELS = [
    "TRACE",
    "DEBUG",
    "INFO",
    "WARN",
    "ERROR",
    "ERROR",
    "ERROR",
    "FATAL",
    "error",
    "NOTICE",
]

# Shortly before daylight saving time starts in New York, when interpreted as local time.
_START_MS = 1_741_485_540_000


def _random_timestamp(random: Random) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        microseconds=random.randint(-3, 3) * 700
    )


def _random_epoch_ms(random: Random) -> int:
    return _START_MS + random.randrange(30) * 30_000 + random.choice([0, 0, 1])


def _random_positions(random: Random, count: int) -> list[int]:
    max_gap = random.choice([1, 3, 10**15])
    gaps = (random.randint(1, max_gap) for _ in range(count))
    return list(accumulate(gaps, initial=random.randint(-50, 50)))


def _with_duplicates(random: Random, rows: list) -> list:
    return rows + random.choices(rows, k=len(rows) // 5) + rows[-1:] * 30


def random_json_file(random: Random) -> str:
    separator = random.choice([",", " ,\n\t"])
    return f"[{separator.join(random.choices(JSON_ELEMENTS, k=random.choice([1, 10, 20, 45])))}]"


def split_randomly(random: Random, text: str) -> list[str]:
    split_points = sorted(
        random.choices(range(len(text) + 1), k=min(len(text) * 4, 40))
    )
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _csv_lines(random: Random):
    headers = [
        STAFF_HEADER,
        BOM + "id,name,email,dept,salary",
        "",
        "ＩＤ,ガス",
        "h" * 11_000,
        '"a',
    ]
    files = [[STAFF_HEADER], [STAFF_HEADER, *CSV_LINES], ["y" * 511] * 5]
    files += [
        [header, *random.choices(CSV_LINES, k=random.choice([3, 60]))]
        for header in headers
    ]
    for file_id, lines in enumerate(files, -2):
        yield from (
            (file_id, *line)
            for line in zip(_random_positions(random, len(lines)), lines)
        )


def _json_blocks(random: Random):
    files = [
        *JSON_FILES,
        *(random_json_file(random) for _ in range(6)),
        random_json_file(random)[:-9],
    ]
    for file_id, text in enumerate(files):
        blocks = split_randomly(random, text)
        yield from (
            (file_id, *block)
            for block in zip(_random_positions(random, len(blocks)), blocks)
        )


def _uploads(random: Random):
    def random_csv_content() -> bytes:
        lines = [
            random.choice(["h", BOM + "h", ""]),
            *random.choices(CSV_LINES, k=random.randrange(40)),
        ]
        line_endings = [
            b"\n",
            b"\r\n",
            b"\r",
            b"\n\r",
            b"\xe3\x81\n",
            b"\xff\xed\xa0\x80\r",
        ]
        return b"".join(
            line.encode() + random.choice(line_endings) for line in lines
        ) + random.choice([b"", b"z"])

    files = [(random.choice(PATHS), random_csv_content()) for _ in range(40)]
    files += [
        (f"tiny/{n}.csv", c)
        for n, c in enumerate([b"", b"\n", b"\n\n", b"h", BOM.encode()])
    ]
    files += [(f"bad/{n}.json", text.encode()) for n, text in enumerate(JSON_FILES)]
    files += [
        (random.choice(PATHS[3:5]), random_json_file(random).encode())
        for _ in range(16)
    ]
    files += [("in/受注 1.json", b'["\xff", "\xe3\x81"]')]
    files += [("all.json", f"[{','.join(JSON_ELEMENTS)}]".encode())]
    files += [
        ("same.txt", c)
        for c in (b"a\nb", b"a\nb", b"b\r\na\r\n", b"\xff", b"\xfe", b"") * 3
    ]
    rows = [
        (
            n,
            _random_timestamp(random),
            path,
            path.split("/")[-1],
            7,
            random.choice(TEXTS),
            "upload",
            content,
        )
        for n, (path, content) in enumerate(files)
    ]
    return _with_duplicates(random, rows)


def _partition_requests(random: Random):
    limit_values = [None, "0", "1", "1", "2", "007", "-3", "-0", "999999999"] * 3
    limit_values += ["", " 1", "1\n", "+1", "１", "1000000000"]
    paths = [
        *PATHS,
        None,
        "",
        "in/",
        "in/deep",
        "gone",
        *(f"tiny/{n}.csv" for n in range(5)),
    ] * 3
    paths += [f"bad/{n}.json" for n in range(len(JSON_FILES))]
    for n in range(400):
        unit = random.choice(["KB"] * 8 + [None, "GB", "kb", ""])
        limits = (
            random.choice(limit_values),
            unit,
            random.choice(limit_values),
            random.choice([None, True, False]),
        )
        yield n, _random_timestamp(random), random.choice(
            ["csv", "json"] * 4 + ["CSV"]
        ), random.choice(paths), *limits


def _concat_requests(random: Random):
    targets = [
        None,
        "out",
        "out/a",
        "../up",
        "/",
        "",
        "a//b",
        "n" * 300,
        "/tmp/result.csv",
    ]
    for n in range(40):
        sources = random.choices(
            [*PATHS, "tiny/0.csv", "gone", None], k=random.randrange(4)
        )
        yield n, _random_timestamp(random), None if n == 0 else sources, random.choice(
            targets
        )


def _transfer_calls(random: Random):
    base64_edge_cases = [None, "", "Q", "QQ", "QR", "QQ=", "QQ==", "QUI", "QUI="]
    base64_edge_cases += ["=", "====", "QQ==QQ==", "QUJD\n", "-_-_"]
    rows = []
    for session_id in ["", "..", "a/b", *map(str, range(40))]:
        steps = [
            "start",
            *["chunk"] * random.choice([0, 2, 5, 30]),
            "end",
            "chunk",
            "end",
        ]
        for call_no, step in enumerate(steps, random.choice([0, 0, 0, 0, -1])):
            step = (
                step
                if random.random() < 0.93
                else random.choice(["start", "end", "CHUNK"])
            )
            valid_base64 = base64.b64encode(
                random.randbytes(random.randrange(9))
            ).decode()
            content = (
                valid_base64
                if random.random() < 0.7
                else random.choice(base64_edge_cases)
            )
            if random.random() < 0.97:
                path = random.choice([None, "", "../../up", "in/a.bin"])
                rows.append(
                    (
                        session_id,
                        call_no,
                        _random_timestamp(random),
                        step,
                        path,
                        content,
                    )
                )
    return _with_duplicates(random, rows)


def _log_lines(random: Random):
    timestamps = [
        "2025-03-09 02:30:00,001",
        "2025-03-09 03:00:00,000",
        "2024-02-29 23:59:59,999",
    ] * 4
    timestamps += [
        "2025-02-29 00:00:00,000",
        "2025-01-01 25:00:00,000",
        "1969-12-31 23:59:59,500",
    ]
    texts = [text for text in TEXTS if text is not None and "\n" not in text]

    def random_log_line() -> str:
        if random.random() < 0.3:
            return random.choice(texts)
        size = random.choice([0, 1 << 20, 5 << 20, 10**12])
        elapsed = random.choice([0, 7, 900])
        report = (
            f"partition complete: file=a partitions=1 b partitions=2 totalBytes={size}"
        )
        run_messages = [
            f"SFTP CSV {report} totalLines=3 elapsed={elapsed}ms{suffix}"
            for suffix in ("", "", " ")
        ]
        message = random.choice(
            [*texts, *run_messages, f"SFTP JSON {report} totalItems=3 elapsed=5ms"]
        )
        thread = random.choice(["", "[a]: [b]"])
        event = random.choice(["", "e1", "E1", "x; event: y"])
        prefix = f"{random.choice(LEVELS):5} {random.choice(timestamps)} [{thread}]"
        return f"{prefix} [processor: {random.choice(['', 'p/1'])}; event: {event}] a.b: {message}"

    file_names = [
        "a.log",
        "a-1.log",
        "a-01.log",
        "a-2.log",
        "a-10.log",
        "a-1-2.log",
        "a-.log",
        "A.LOG",
    ]
    file_names += [
        "a-1234567890.log",
        "-1.log",
        ".log",
        "7.log",
        "a.log.1",
        'é"1.log',
        "a-+1.log",
    ]
    for node_id, name in [(2, "a.log"), *((1, name) for name in file_names)]:
        for pos in _random_positions(random, random.choice([0, 8, 8, 130])):
            yield node_id, name, pos, random_log_line(), random.choice(
                [None, _random_timestamp(random)]
            )


def _log_entries(random: Random):
    stack_traces = [None] * 5 + [
        "",
        "\nx",
        " A\t: b",
        "A\r\n at",
        "Caused by: B",
        "A: timeout\nCaused by: ",
    ]
    stack_traces += [
        "A\nCaused by: B: x\nCaused by: C\r\n\tCaused by: D",
        "A Caused by: E\ncaused by: F",
    ]
    rows = []
    for entry_id in random.sample(range(-99, 999), 500):
        text_fields = *random.choices(TEXTS, k=3), random.choice(stack_traces)
        epoch_ms = _random_epoch_ms(random) if entry_id % 50 else -1
        rows.append(
            (
                entry_id,
                random.choice([1] * 5 + [2, 3, 9]),
                epoch_ms,
                random.choice(LEVELS),
                *text_fields,
            )
        )
    return _with_duplicates(random, rows)


def _random_value(random: Random, data_type: pa.DataType):
    """Generate a random ``data_type`` value, with nulls, empty lists and duplicate names at any nesting level."""
    if random.random() < 0.1:
        return None
    if pa.types.is_struct(data_type):
        return {field.name: _random_value(random, field.type) for field in data_type}
    if pa.types.is_map(data_type):
        keys = random.sample(["BLOCKED", "blocked", "NEW"], random.choice([0, 2, 3, 3]))
        return [(key, _random_value(random, data_type.item_type)) for key in keys]
    if pa.types.is_list(data_type):
        return [
            _random_value(random, data_type.value_type)
            for _ in range(random.randrange(4))
        ]
    if pa.types.is_string(data_type):
        return random.choice(["young", "old"])
    return random.choice(
        [-1.0, 0.0, 0.1, 1.0, 1.5]
        if pa.types.is_floating(data_type)
        else [-1, 0, 5, 6, 900]
    )


def _metric_snapshots(random: Random):
    section_types = _arrow_schema("metric_snapshots").types[3:]
    rows = [
        (
            n,
            node_id,
            _random_epoch_ms(random),
            *(_random_value(random, data_type) for data_type in section_types),
        )
        for n, node_id in enumerate([1] * 200 + [2] * 40 + [3] * 4 + [4])
    ]
    return _with_duplicates(random, rows)


def _metric_polls(random: Random):
    polls = [
        (endpoint, body)
        for endpoint in ("all", "cpu", "threads", "ALL")
        for body in POLL_BODIES
    ]
    return _with_duplicates(
        random,
        [(n, n % 3, _random_timestamp(random), *poll) for n, poll in enumerate(polls)],
    )


def _thread_samples(random: Random):
    for dump_index, n_threads in enumerate([1, 1, 2, 5, 10, 30, 30]):
        for thread_id in range(n_threads):
            lock_owner_id = random.choice(
                [None, thread_id, 99, *[thread_id + 1] * 6, random.randrange(n_threads)]
            )
            yield dump_index % 2, dump_index // 2, thread_id, None, random.choice(
                [None, "NEW", "new"]
            ), lock_owner_id


def _contacts(random: Random):
    codepoint_ranges = (0x20, 0x80), (0x3000, 0x3100), (0xFF00, 0xFFF0)
    alphabet = "".join(
        chr(codepoint) for bounds in codepoint_ranges for codepoint in range(*bounds)
    )
    for n in range(120):
        phone = random.choice(
            [None, "", " \u3000", "x", *[f"{n // 2}", f"\u3000{n // 2} "] * 4]
        )
        email = random.choice(
            [None, "x", "É", "é", *(f"{c}{(n + 1) // 2}" for c in "aAａＡ" * 2)]
        )
        company = random.choice(
            [
                None,
                "",
                " ",
                "\u3000",
                "ｶﾞｽ",
                "ガス",
                "ガｽ",
                "がす",
                "カ゛ス",
                "ab",
                "Ａb",
            ]
        )
        note = {
            0: alphabet,
            1: "ﾞ".join(alphabet),
            2: "ﾟ".join(alphabet),
            3: "ﾊﾟﾞﾊﾞﾟ$0ガ\\",
        }.get(n)
        yield n, random.choice(TEXTS), company, "".join(
            random.choices(alphabet, k=9)
        ), phone, email, note


def _orders(random: Random):
    for order_key in _random_positions(random, 150):
        order_date = random.choice(
            [None, datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59)]
        )
        yield order_key, random.choice([None, -1]), random.choice(
            TEXTS
        ), order_date, random.choice(CSV_LINES) * 4


def _documents(random: Random):
    for doc_id in _random_positions(random, 150):
        text = random.choice([*TEXTS, "é" * 40_000])
        yield doc_id, text, random.choice(TEXTS), random.choice([None, None, "", "a"])


def generate_rows_by_table(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table.

    Each key is the generator's function name without leading underscores. ``write_tables`` requires
    keys from ``SCHEMAS``, which don't have the ``generate_`` prefix.
    """
    random = Random(seed)
    generators = [
        _csv_lines,
        _json_blocks,
        _uploads,
        _partition_requests,
        _concat_requests,
    ]
    generators += [
        _transfer_calls,
        _log_lines,
        _log_entries,
        _metric_snapshots,
        _metric_polls,
    ]
    generators += [_thread_samples, _contacts, _orders, _documents]
    tables = {
        generate.__name__.lstrip("_"): list(generate(random)) for generate in generators
    }
    return {name: random.sample(rows, len(rows)) for name, rows in tables.items()}


def _arrow_schema(table_name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = _arrow_schema(table_name)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
