"""Clean comment text and extract words, links, hashtags and mentions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.entities import unescape_html

# Character classes: whitespace is Unicode White_Space plus the four ASCII separators; names exclude
# combining marks.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_NAME_PATTERN = r"[\p{L}\p{N}_]+"

# Cleaning patterns, in the order they are applied.
TAG_PATTERN = r"<[^>]++>"
LINK_PATTERN = rf"(?i)(?:http|www[^\n])[^{_WHITESPACE_CHARS}]+"
MENTION_OR_HASHTAG_PATTERN = rf"[@#]{_NAME_PATTERN}"
IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{_WHITESPACE_CHARS}](?:[{_WHITESPACE_CHARS}]+|(?<! ))"
)

# Cheap prechecks for skipping a step: "http" and "www" suffixes in any case, and text with no special whitespace.
_LINK_MARKERS = ("tp", "tP", "Tp", "TP", "ww", "wW", "Ww", "WW")
_PRINTABLE_ASCII_PATTERN = r"^[ -~]*\z"

# A URL is a lowercase scheme followed by "!", a lowercase letter, or any character from "$" through "_".
URL_PATTERN = r"https?://[!$-_a-z]"
HOST_PATTERN = r"(?i)https?://([a-z0-9.-]+)"
WORD_PATTERN = r"[\p{L}\p{N}]+"


def lowercase(text: Column) -> Column:
    """Apply full Unicode lowercasing. The UNICODE collation keeps `lower` from depending on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, unlike `initcap`, which capitalizes every word."""
    first_char = F.upper(F.collate(F.left(text, F.lit(1)), "UNICODE")).cast("string")
    return F.concat(first_char, lowercase(F.substr(text, F.lit(2))))


def html_to_text(html: Column) -> Column:
    """Decode HTML character references and replace each tag with a space."""
    return _apply_steps(unescape_html(html), _strip_tags)


def clean_text(html: Column) -> Column:
    """Return lowercase plain text for scoring, without tags, links, mentions or hashtags. Null becomes ''."""
    decoded = unescape_html(F.coalesce(html, F.lit("")))
    return lowercase(
        F.trim(
            _apply_steps(
                decoded,
                _strip_tags,
                _strip_links,
                _strip_mentions_and_hashtags,
                _collapse_whitespace,
            )
        )
    )


def _apply_steps(text: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in order, using a single-element array so each intermediate result is evaluated only once."""
    return reduce(F.transform, steps, F.array(text))[0]


def _strip_tags(text: Column) -> Column:
    """Replace tags with spaces. Skip text after the last ">", where each "<" (as in "<3<3<3") would scan to the end."""
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    return F.when(
        text.contains("<"), F.concat(F.regexp_replace(head, TAG_PATTERN, " "), tail)
    ).otherwise(text)


def _strip_links(text: Column) -> Column:
    return _replace_if(_contains_any(text, _LINK_MARKERS), text, LINK_PATTERN, "")


def _strip_mentions_and_hashtags(text: Column) -> Column:
    return _replace_if(_contains_any(text, "@#"), text, MENTION_OR_HASHTAG_PATTERN, "")


def _collapse_whitespace(text: Column) -> Column:
    return _replace_if(
        text.contains("  ") | ~text.rlike(_PRINTABLE_ASCII_PATTERN),
        text,
        IRREGULAR_WHITESPACE_PATTERN,
        " ",
    )


def _replace_if(
    may_match: Column, text: Column, pattern: str, replacement: str
) -> Column:
    """Replace `pattern` only where `may_match` is true. Most texts have no match, and the precheck is much faster."""
    return F.when(may_match, F.regexp_replace(text, pattern, replacement)).otherwise(
        text
    )


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, [text.contains(substring) for substring in substrings])


def has_url(html: Column) -> Column:
    """Check whether the raw text contains a URL, including inside tags. Never returns null."""
    return F.coalesce(html.contains("://") & html.rlike(URL_PATTERN), F.lit(False))


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null yields an empty array."""
    return F.regexp_extract_all(
        lowercase(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def hashtags(html: Column) -> Column:
    """Extract distinct lowercase hashtags from the visible text, so "&#39;" is ignored. Null if there is no "#"."""
    tags = F.regexp_extract_all(html_to_text(html), F.lit(f"#({_NAME_PATTERN})"), 1)
    return F.when(
        html.contains("#") | html.contains("&num;"),
        F.array_distinct(F.transform(tags, lowercase)),
    )


def mentions(html: Column) -> Column:
    """Extract distinct mentioned names from the raw text, preserving case. Null if there is no "@"."""
    return F.when(
        html.contains("@"),
        F.array_distinct(F.regexp_extract_all(html, F.lit(f"@({_NAME_PATTERN})"), 1)),
    )


def linked_hosts(html: Column) -> Column:
    """Extract distinct lowercase hosts from raw text, minus trailing dots and leading "www.". Null without "://"."""

    def normalize_host(host: Column) -> Column:
        return F.regexp_replace(F.rtrim(lowercase(host), F.lit(".")), r"^www\.", "")

    hosts = F.when(
        html.contains("://"), F.regexp_extract_all(html, F.lit(HOST_PATTERN), 1)
    )
    return F.array_remove(F.array_distinct(F.transform(hosts, normalize_host)), "")


def script_kind(text: Column) -> Column:
    """Classify text by the Unicode script of its letters: 'latin', 'other', 'mixed' or 'no_letters'."""
    has_latin = text.rlike(r"[\p{L}&&\p{IsLatin}]")
    has_non_latin = text.rlike(r"[\p{L}&&\P{IsLatin}]")
    non_latin_label = F.when(has_latin, "mixed").otherwise("other")
    return (
        F.when(has_non_latin, non_latin_label)
        .when(has_latin, "latin")
        .otherwise("no_letters")
    )


def has_author() -> Column:
    """Return a filter for comments whose author is neither null nor empty."""
    return F.col("author") != ""


def author_or_null() -> Column:
    """Return the author name, or null if it is empty."""
    return F.when(has_author(), F.col("author"))
