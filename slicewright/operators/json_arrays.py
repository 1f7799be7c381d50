"""Split JSON array files of any size into their top-level elements in parallel.

Whitespace outside strings is removed. Elements are otherwise preserved, including key order,
number formatting and escapes. After any BOM and whitespace, a file must begin with a well-formed
array; trailing content is ignored. Counting and planning support any element size or nesting
depth, but a job fails if it needs the text of an element too large for a Spark row.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.functions.text import split_lines
from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    extend_schema,
    group_batches,
    get_data_buffer,
    rechunk_bytes,
)
from slicewright.operators.json_boundaries import (
    EMPTY_SUMMARY,
    ScanCursor,
    combine,
    parse_boundary_element,
    scan_piece,
    stream_boundary_element,
    summarize,
)
from slicewright.operators.lookup import lookup
from slicewright.operators.pieces import ContentReader, inline_content
from slicewright.operators.sequences import SEGMENT_COL, Fold, Sequences
from slicewright.scratch import materialize
from slicewright.session import get_segment_bytes
from slicewright.status import INVALID_PARAMETER, IO_OPERATION_FAILED, OK
from slicewright.storage import TaskFiles

_RUN_SCHEMA = "first_item bigint, sizes array<bigint>, malformed boolean"
_SCAN_RESULT_SCHEMA = f"""{_RUN_SCHEMA}, opens boolean, stray boolean, end bigint,
    edges array<struct<item_no bigint, offset bigint, raw binary>>"""


@dataclass(frozen=True)
class JsonArrays:
    """Scanned JSON array files. ``pieces`` holds the results per piece, one row for a small file."""

    pieces: Sequences

    @classmethod
    def scan(
        cls,
        blocks: Sequences,
        read_content: ContentReader = inline_content,
        *,
        with_text: bool = True,
    ) -> Self:
        """Scan files represented as ordered rows, using ``read_content`` to read their bytes.

        If ``with_text`` is false, only element sizes are kept, which is enough to count elements
        and plan partitions.
        """
        keys = list(blocks.keys)
        segment_keys = blocks.segment_keys
        files = TaskFiles.of(blocks.rows.sparkSession)
        piece_bytes = (
            get_segment_bytes(blocks.rows.sparkSession)
            if blocks.segmented
            else sys.maxsize
        )
        text_field = ", text string" if with_text else ""
        schema = extend_schema(
            blocks.rows.select(segment_keys), _SCAN_RESULT_SCHEMA + text_field
        )

        def read_pieces(batches: Batches) -> Iterator[bytes]:
            return rechunk_bytes(read_content(batches, files), piece_bytes)

        def split_segment(batches: Batches, state: np.ndarray) -> Iterator[dict]:
            first_batch = next(batches)
            cursor = ScanCursor(*state[0].tolist())
            key_values = {name: first_batch[name][0].as_py() for name in segment_keys}
            for text in read_pieces(chain([first_batch], batches)):
                result, cursor = scan_piece(text, cursor)
                yield {**key_values, **result}

        def split_whole_files(batches: Batches) -> Batches:
            rows = (
                iter([batch[n : n + 1]]) for batch in batches for n in range(len(batch))
            )
            return rows_to_batches(
                (
                    result
                    for row in rows
                    for result in split_segment(row, EMPTY_SUMMARY)
                ),
                schema,
            )

        if not blocks.order:
            return cls(
                Sequences(blocks.rows.mapInArrow(split_whole_files, schema), keys)
            )
        columns = tuple(blocks.rows.drop(*segment_keys, *blocks.order).columns)
        fold = Fold(
            columns,
            EMPTY_SUMMARY,
            lambda batches: summarize(read_pieces(batches)),
            combine,
        )
        pieces = blocks.scan(
            fold, lambda *args: rows_to_batches(split_segment(*args), schema), schema
        )
        if not blocks.segmented:
            return cls(Sequences(pieces, keys))

        pieces = materialize(pieces)
        boundary_elements = materialize(
            _merge_boundary_elements(pieces, keys, _RUN_SCHEMA + text_field)
        )
        combined = pieces.unionByName(boundary_elements, allowMissingColumns=True)
        return cls(Sequences(combined, keys, ["first_item"], blocks.n_segments))

    @classmethod
    def from_blocks(
        cls,
        blocks: DataFrame,
        keys: Sequence[str],
        position_col: str,
        *,
        with_text: bool = True,
    ) -> Self:
        """Scan files stored in a table as one ``block`` per row, ordered by ``position_col``."""
        df = blocks.select(*keys, position_col, F.col("block").alias("content"))
        sequences = Sequences.of(
            df, keys, [position_col], n_bytes=F.octet_length("content")
        )
        return cls.scan(sequences, with_text=with_text)

    def outcomes(self) -> DataFrame:
        """Return one row per file with ``status``, ``reason`` and, if valid, ``n_items`` and ``n_bytes``.

        ``n_bytes`` counts from the first byte of the file through the closing bracket.
        """
        df, keys = self.pieces.rows, self.pieces.keys
        results = df.withColumn(
            "n_items", F.zeroifnull(F.array_size("sizes")).cast("long")
        )
        if self.pieces.order:
            flags = [
                F.max(name).alias(name)
                for name in ("opens", "stray", "malformed", "end")
            ]
            results = results.groupBy(*keys).agg(
                F.sum("n_items").alias("n_items"), *flags
            )
        is_valid = scan_status() == OK
        return results.select(
            *keys,
            scan_status().alias("status"),
            _failure_reason().alias("reason"),
            F.when(is_valid, F.col("n_items")).alias("n_items"),
            F.when(is_valid, F.col("end")).alias("n_bytes"),
        )

    def rejected(self) -> DataFrame:
        """Return the non-array and malformed files, with ``status`` and ``reason``."""
        return self.outcomes().where(F.col("status") != OK).drop("n_items", "n_bytes")

    def runs(self) -> Sequences:
        """Return the elements of valid files as runs, with ``first_item`` and ``file_items``.

        An element's size includes one byte for the preceding comma or bracket.
        """
        pieces, keys = self.pieces, self.pieces.keys
        df = pieces.rows.where(F.col("sizes").isNotNull())
        if pieces.order:
            valid_files = self.outcomes().where(F.col("status") == OK)
            valid_files = valid_files.select(
                *keys, F.col("n_items").alias("file_items")
            )
            df = lookup(df, valid_files, keys, how="inner")
        else:
            df = df.where(scan_status() == OK).withColumn("file_items", F.size("sizes"))
        return pieces.with_rows(df.drop("malformed", "opens", "stray", "end", "edges"))

    def elements(self) -> DataFrame:
        """Explode valid files into one row per element: a zero-based ``item_no`` and the ``element`` text."""
        runs = self.runs()
        df = runs.rows.select(
            "*", F.posexplode(split_lines(F.col("text"))).alias("n", "element")
        )
        return df.select(
            *runs.keys, (F.col("first_item") + F.col("n")).alias("item_no"), "element"
        )

    def stored(self) -> Self:
        """Materialize the scan so that multiple results need only one pass over the files."""
        if self.pieces.segmented:
            return self
        return type(self)(self.pieces.with_rows(materialize(self.pieces.rows)))


def _is_not_array() -> Column:
    return F.col("stray").eqNullSafe(True) | F.col("opens").isNull()


def _failure_reason() -> Column:
    return (
        F.when(_is_not_array(), "the file doesn't begin with an array")
        .when(F.col("malformed"), "an element is malformed")
        .when(F.col("end").isNull(), "the array is never closed")
    )


def scan_status() -> Column:
    """Derive a file's status from its aggregated scan results."""
    is_valid = _failure_reason().isNull()
    return (
        F.when(is_valid, OK)
        .when(_is_not_array(), INVALID_PARAMETER)
        .otherwise(IO_OPERATION_FAILED)
    )


def _merge_boundary_elements(
    pieces: DataFrame, keys: list[str], fields: str
) -> DataFrame:
    """Reassemble the few elements that span piece boundaries, for files whose array is closed."""
    piece_bytes = get_segment_bytes(pieces.sparkSession)
    element_keys = [*keys, "item_no"]
    schema = extend_schema(pieces.select(*keys, SEGMENT_COL), fields)

    def reassemble_elements(batches: Batches) -> Iterator[dict]:
        for (*file_key, item_no), fragments in group_batches(batches, element_keys):
            key_values = dict(zip(keys, file_key))
            chunks = rechunk_bytes(
                _iter_bytes_tracking_segment(fragments, key_values), piece_bytes
            )
            first, second = next(chunks), next(chunks, None)
            if second is None:
                result = parse_boundary_element(first, item_no)
            else:
                result = stream_boundary_element(
                    chain([first, second], chunks), item_no, "text" in schema.names
                )
            yield {**result, **key_values}

    closed_arrays = pieces.where(F.col("end").isNotNull()).select(keys)
    fragments = lookup(
        pieces.select(*keys, SEGMENT_COL, F.inline("edges")),
        closed_arrays,
        keys,
        how="inner",
    )
    sorted_fragments = fragments.repartition(*element_keys).sortWithinPartitions(
        *element_keys, "offset"
    )
    return sorted_fragments.mapInArrow(
        lambda batches: rows_to_batches(reassemble_elements(batches), schema), schema
    )


def _iter_bytes_tracking_segment(
    fragments: Batches, key_values: dict
) -> Iterator[bytes]:
    """Yield an element's bytes, updating ``key_values`` to assign it to the segment it ends in."""
    for batch in fragments:
        key_values[SEGMENT_COL] = batch[SEGMENT_COL][-1].as_py()
        yield get_data_buffer(batch["raw"])
