"""Counting, chunking and base64 helpers for binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.text import count_char, replaced


def byte_count(content: Column | str) -> Column:
    return F.octet_length(content).cast("long")


def lf_count(content: Column) -> Column:
    """Count LF bytes without decoding. An unterminated last line isn't counted."""
    return count_char(content.cast("string"), "\n")


def sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)


def split_into_chunks(content: Column, chunk_bytes: int) -> Column:
    """Split content into fixed-size chunks; the last may be shorter. Empty content yields one empty chunk."""

    def build_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, chunk_bytes))

    # Bind the content to a lambda variable so it is read once per row instead of once per chunk.
    return F.transform(F.array(content), build_chunks)[0]


def to_base64(content: Column | str) -> Column:
    """Encode as standard base64, with padding and without line breaks."""
    return replaced(F.base64(content), ("\r\n", ""))


def is_base64(text: Column) -> Column:
    """Check for standard base64 with no whitespace, a valid length, and correct or omitted padding."""
    remainder = F.octet_length(text) % 4
    has_valid_length = F.when(text.endswith("="), remainder == 0).otherwise(
        remainder != 1
    )
    return (
        text.isNotNull() & has_valid_length & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    )
