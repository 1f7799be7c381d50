"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string, and empty input produces empty output.
- Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
- Extra columns are never read accidentally, regardless of their names. Reports omit them, and
  filters pass them through unchanged.

Nothing else in the library depends on this package.
"""
