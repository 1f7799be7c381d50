"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """
    _key block component_id host ids kept label length n_tokens n_words rejected row score shard spans start
    text_key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "two words",
    "\n\n\t \r\n",
    "it's they'RE  we'll 'd ''s  'll",
    "trailing spaces   ",
    "a  b   c \n d\n\ne   f   g　 h \n i\x85 j\x1c k\x1f  l",
    "<|endoftext|> x<|endoftext|>y  <|endoftext|>\n<|endoftext",
    "12345 3.14, 1,000; ²½ ٣ x1y2 e.g., a.b:c;d",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 é İstanbul ǅ ÀÉ×÷ß Привет, мир.",
    "nul\x00byte \x00\x00 � ﻿",
    "#*$%&|<> a|b\nsame line\nsame line\n \n \nsame line\r\nsame line",
    "a" * 3000,
    "=" * 700 + " " * 700 + "\n" * 300,
    "again and " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ka to mi re su lo an ër ven dé qui sho pa tion".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return rows for ``EDGE_CASE_TEXTS`` and ``extra_texts``, plus a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    duplicate = (-5, generate_prose(-5, 70))
    return [
        *rows,
        duplicate,
        duplicate,
        (-5, generate_prose(6000, 80)),
        (None, generate_prose(7000, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    docs_df = spark.createDataFrame(table).withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    )
    return docs_df.repartition(3)


def read_stored_rows(tables_dir: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def min_id_in_component(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
