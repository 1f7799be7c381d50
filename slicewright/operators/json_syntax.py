"""Streaming validation of JSON values too large for memory or too deeply nested for a recursive parser."""

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import chain

# String contents and unquoted scalars, as defined by RFC 8259.
STRING_PART_PATTERN = r'[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}'
SCALAR_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"

_TOKEN = re.compile(
    rf'[ \t\r\n]*([\[\]{{}},:"]|(?:{SCALAR_PATTERN})(?=[ \t\r\n,\]}}]))'
)
_IN_STRING = re.compile(rf'("|(?:{STRING_PART_PATTERN})++)')
_PARTIAL_TOKEN = re.compile(r"[-+.\w\\]*")

# A parser state lists the first characters of the allowed next tokens. "0" represents any unquoted scalar.
_VALUE, _KEY = '[{"0', '"'
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def compacted(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Validate and minify a single JSON value chunk by chunk, removing whitespace outside strings.

    Raises ``ValueError`` on the first syntax error. Invalid UTF-8 is replaced with U+FFFD.
    """
    bracket_stack = []
    expected = _VALUE
    in_string = False
    remainder = ""
    for chunk in codecs.iterdecode(chain(chunks, [b"\n"]), "utf-8", "replace"):
        text, pos, tokens = remainder + chunk, 0, []
        while token_match := (_IN_STRING if in_string else _TOKEN).match(text, pos):
            token, pos = token_match[1], token_match.end()
            tokens.append(token)
            if not in_string:
                expected = _next_parser_state(
                    token if token in '[]{},:"' else "0", expected, bracket_stack
                )
            in_string ^= token == '"'
        remainder = text[pos:] if in_string else text[pos:].lstrip(" \t\r\n")
        if not _PARTIAL_TOKEN.fullmatch(remainder):
            raise ValueError(f"unexpected {remainder[:20]!r}")
        yield "".join(tokens).encode()
    if expected or remainder:
        raise ValueError("the text isn't one whole value")


def _next_parser_state(token_type: str, expected: str, bracket_stack: list[str]) -> str:
    """Return the token types allowed next, and update the pending closing brackets in ``bracket_stack``."""
    if token_type not in expected:
        raise ValueError(f"unexpected {token_type!r}")
    if token_type in _CLOSING_BRACKETS:
        bracket_stack.append(_CLOSING_BRACKETS[token_type])
        return (_KEY if token_type == "{" else _VALUE) + bracket_stack[-1]
    if token_type in ",:":
        return _KEY if (token_type, bracket_stack[-1]) == (",", "}") else _VALUE
    if token_type in "]}":
        bracket_stack.pop()
    elif "0" not in expected:
        return ":"
    return f",{bracket_stack[-1]}" if bracket_stack else ""
