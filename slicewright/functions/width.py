"""Conversion between half-width and full-width Japanese text.

Covers the space, ASCII letters, digits and symbols, katakana and Japanese punctuation. The
lookup tables are derived from Unicode's compatibility mappings.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.text import replaced

# ASCII symbols that are never converted, because Japanese encodings disagree on their full-width forms.
_EXCLUDED_CHARS = "\"'\\~"
_FULLWIDTH_OFFSET = 0xFEE0
_VOICE_MARKS = "ﾞﾟ"
_LAST_VOICED_KATAKANA = "ヴ"

FULLWIDTH_MAP = {
    " ": "\u3000",
    **{
        chr(c): chr(c + _FULLWIDTH_OFFSET)
        for c in range(0x21, 0x7F)
        if chr(c) not in _EXCLUDED_CHARS
    },
    **{chr(c): unicodedata.normalize("NFKC", chr(c)) for c in range(0xFF61, 0xFF9E)},
    "ﾞ": "゛",
    "ﾟ": "゜",
}

VOICED_FULLWIDTH_MAP = {
    pair: wide
    for pair in (chr(c) + mark for c in range(0xFF66, 0xFF9E) for mark in _VOICE_MARKS)
    if len(wide := unicodedata.normalize("NFKC", pair)) == 1
    and wide <= _LAST_VOICED_KATAKANA
}

_NARROW = "".join(FULLWIDTH_MAP)
_WIDE = "".join(FULLWIDTH_MAP.values())


def fullwidth(text: Column) -> Column:
    """Convert to full-width, composing a kana and its voice mark where possible: ｶﾞ becomes ガ."""
    has_marks = text.contains("ﾞ") | text.contains("ﾟ")
    composed = F.when(
        has_marks, replaced(text, *VOICED_FULLWIDTH_MAP.items())
    ).otherwise(text)
    return F.translate(composed, _NARROW, _WIDE)


def halfwidth(text: Column) -> Column:
    """Convert to half-width, decomposing a voiced kana into its base and mark: ガ becomes ｶﾞ."""
    with_marks = text
    for mark in _VOICE_MARKS:
        voiced = "".join(
            wide for pair, wide in VOICED_FULLWIDTH_MAP.items() if pair.endswith(mark)
        )
        # The range check rejects most characters quickly; a plain character list is scanned linearly.
        with_marks = F.regexp_replace(
            with_marks, f"[{min(voiced)}-{max(voiced)}&&[{voiced}]]", f"$0{mark}"
        )
    bases = "".join(base for base, _ in VOICED_FULLWIDTH_MAP)
    converted = F.translate(
        with_marks, _WIDE + "".join(VOICED_FULLWIDTH_MAP.values()), _NARROW + bases
    )
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(converted)
