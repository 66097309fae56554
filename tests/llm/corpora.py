"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    *(
        "key",
        "row",
        "copy",
        "hash",
        "salt",
        "content",
        "kept",
        "keep_id",
        "size",
        "target",
        "position",
        "lines",
    ),
    *(
        "site",
        "item",
        "group",
        "node",
        "digest",
        "tokens",
        "start",
        "length",
        "offset",
        "bundle",
        "n_words",
    ),
    *("score", "spans", "column_0", "_salt", "_hash", "_slice", "a.b `c`"),
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def edited(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Return the text with the words at the given positions replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("crawl"), F.lit(7)).alias("notes")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " one ",
    "1234 5678 ... !!",
    "It's 5 o'clock,  isn't it?\n\n\nI'LL see: 3.14, a.b.c",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>.\n<|endoftext|>",
    "no\xa0 break \N{EM SPACE} em\N{IDEOGRAPHIC SPACE} wide\x85 next\x1f unit\x1c \x00 nul",
    "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} ǅ ß 日本語のテキスト。 한국어 👩\N{ZERO WIDTH JOINER}👧 🙂, done",
    "x" * 20_000,
    "again " * 3_000,
    "\n" * 500,
    "same line\nsame line\n\n\n same line\nsame line\r\nsame line",
    generate_prose(1, 60_000),
]

# Covers nulls in every column, a duplicate row, one ID with two texts, and the min and max 64-bit IDs.
EDGE_CASE_ROWS = [
    *[
        (doc_id, text, "en", f"site{doc_id % 3}", None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (100, generate_prose(2, 80), "de", None, 1),
    (100, generate_prose(2, 80), "de", None, 1),
    (100, generate_prose(3, 80), None, "site0", 2),
    (None, generate_prose(3, 80), "de", "", 3),
    (None, generate_prose(4, 80), None, None, None),
    (None, edited(generate_prose(4, 80), [79]), "de", "Site1", 4),
    (None, None, None, None, None),
    (-(2**63), generate_prose(5, 70) + "\n" + generate_prose(2, 40), "en", "site1", 5),
    (2**63 - 1, generate_prose(5, 70).upper(), "en", "é", 6),
]
