"""Decode HTML5 character references using built-in Spark string functions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# References produced by standard HTML escaping. "&amp;" must come last to avoid double decoding.
COMMON_REFERENCES = {
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}

NAMED_REFERENCES = {
    f"&{name}": value for name, value in html5.items() if name.endswith(";")
}
LEGACY_REFERENCES = {
    f"&{name}": value for name, value in html5.items() if not name.endswith(";")
}

# Windows-1252 characters for code points 128 to 159; unassigned code points map to themselves.
WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(128, 160)
)

REPLACEMENT_CHARACTER = "\ufffd"
MAX_CODE_POINT = 0x10FFFF

NUMERIC_PATTERN = "^&#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
NAMED_PATTERN = "^&[A-Za-z0-9]+;"
LEGACY_PATTERN = "^(?:{})".format(
    "|".join(sorted(LEGACY_REFERENCES, key=len, reverse=True))
)
_RARE_REFERENCE_PATTERN = "&(?!{})[A-Za-z#]".format(
    "|".join(reference[1:] for reference in COMMON_REFERENCES)
)


def unescape_html(text: Column) -> Column:
    """Decode each character reference once, left to right, preserving unknown names and nulls.

    Nearly all texts contain only the five common references and take a fast path of literal replacements. The rest
    are split before each ampersand, and each segment is decoded against the full HTML5 entity table.
    """
    fast_path = text
    for reference, character in COMMON_REFERENCES.items():
        fast_path = F.replace(fast_path, F.lit(reference), F.lit(character))
    slow_path = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_reference), ""
    )
    return (
        F.when(~text.contains("&"), text)
        .when(text.rlike(_RARE_REFERENCE_PATTERN), slow_path)
        .otherwise(fast_path)
    )


def _decode_leading_reference(piece: Column) -> Column:
    """Decode the character reference at the start of `piece`, if any."""

    def strip_prefix(pattern: str) -> Column:
        return F.regexp_replace(piece, pattern, "")

    def decode_named(pattern: str, references: Mapping[str, str]) -> Column:
        entity_map = F.from_json(F.lit(json.dumps(references)), "map<string,string>")
        return F.concat(
            F.try_element_at(entity_map, F.regexp_extract(piece, pattern, 0)),
            strip_prefix(pattern),
        )

    return F.coalesce(
        F.when(
            piece.rlike(NUMERIC_PATTERN),
            F.concat(
                _code_point_to_char(_parse_code_point(piece)),
                strip_prefix(NUMERIC_PATTERN),
            ),
        ),
        F.when(
            piece.rlike(NAMED_PATTERN), decode_named(NAMED_PATTERN, NAMED_REFERENCES)
        ),
        decode_named(LEGACY_PATTERN, LEGACY_REFERENCES),
        piece,
    )


def _parse_code_point(piece: Column) -> Column:
    """Parse a numeric reference, reading at most eight significant digits since that already exceeds Unicode."""
    hex_digits = F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,8})", 1)
    decimal_digits = F.regexp_extract(piece, "^&#0*([0-9]{1,8})", 1)
    return (
        F.when(decimal_digits != "", decimal_digits)
        .otherwise(F.conv(hex_digits, 16, 10))
        .cast("long")
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_invalid = (
        (code_point == 0)
        | code_point.between(0xD800, 0xDFFF)
        | (code_point > MAX_CODE_POINT)
    )
    is_control = (
        code_point.between(1, 8) | code_point.between(14, 31) | code_point.isin(11, 127)
    )
    is_noncharacter = code_point.between(0xFDD0, 0xFDEF) | (
        code_point.bitwiseAND(0xFFFE) == 0xFFFE
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve an actual U+FEFF.
    utf32 = F.unhex(F.format_string("0000FEFF%08X", code_point))
    return (
        F.when(is_invalid, REPLACEMENT_CHARACTER)
        .when(is_control | is_noncharacter, "")
        .when(
            code_point.between(128, 159),
            F.lit(WINDOWS_1252).substr((code_point - 127).cast("int"), F.lit(1)),
        )
        .otherwise(F.decode(utf32, "UTF-32"))
    )
