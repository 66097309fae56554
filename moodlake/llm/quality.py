"""Line-level quality filtering: remove failing lines, then reject documents that lose too much content.

Filtering by line retains good articles whose menus and footers would cause them to fail document-level
rules. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    map_texts,
    concat_ranges,
    segment_sums,
)
from moodlake.llm.documents import column, doc_id, text_or_empty
from moodlake.llm.words import Words

LINE_RULES = ("unpunctuated", "symbols", "capitals", "navigation", "boilerplate")

_SYMBOLS = b"#*$%&|<>"
# Punctuation that ends a sentence or introduces a list in Latin, Armenian, Arabic, Indic, Ethiopic and East Asian text.
_SENTENCE_END_PATTERN = "[.!?:…։؟۔।።。！？：]"
# Scripts that are normally written without sentence-ending punctuation.
_UNPUNCTUATED_SCRIPT_PATTERN = r"[\p{Thai}\p{Lao}]"
_MENU_SEPARATOR_PATTERN = r"\||\s[»›>•·/]\s"
# Common phrases in legal footers, consent banners and other page boilerplate.
_BOILERPLATE_PATTERN = (
    r"all rights reserved|copyright\s*(©|\(c\)|\d{4})|©\s*\d{4}|licensed under|released under .*licen[cs]e"
    r"|privacy policy|cookie policy|terms of (use|service)|(use|uses|use of|accept all) cookies"
    r"|enable javascript|javascript is (disabled|required)|skip to (main )?content|subscribe to our newsletter"
    r"|lorem ipsum"
)
_REPEAT_WINDOW = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    f"kept boolean, removed_chars long, failed_lines struct<{', '.join(f'{rule}: long' for rule in LINE_RULES)}>, "
    "text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering. A non-blank line fails the rule

    - `unpunctuated` if it has no sentence-ending punctuation,
    - `symbols` if it has over `max_line_symbols` symbols and exclamation marks, and these make up over
      `max_symbol_percent` of its characters,
    - `capitals` if it has over `max_capital_words` words and all its cased letters are uppercase,
    - `navigation` if it has at least two menu separators and at most `max_menu_item_words` words per separator,
    - `boilerplate` if it has a boilerplate phrase and at most `max_boilerplate_words` words.

    A document fails the base rules if it has fewer than `min_words` words, or over `max_repeat_percent` of them
    are in repeated trigrams. It is also rejected if failing lines contain over `max_loss_percent` of its
    characters. Character counts always exclude whitespace.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40
    max_line_symbols: int = 3
    max_symbol_percent: int = 12
    max_capital_words: int = 3
    max_menu_item_words: int = 5
    max_boilerplate_words: int = 25

    def assess(self, texts: pa.Array) -> list:
        """Compute the columns described in `assess_quality` for an array of texts."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        doc_offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
        words = Words(lines)
        char_counts = segment_sums(
            words.in_word & (words.data & 0xC0 != 0x80), words.byte_bounds
        )
        symbol_counts = _count_bytes(words, _SYMBOLS)
        failure_masks = self._line_failures(
            lines, words.counts, char_counts, symbol_counts + _count_bytes(words, b"!")
        )
        failed = np.any(failure_masks, axis=0)

        n_words, word_chars, removed_chars = (
            segment_sums(x, doc_offsets)
            for x in (words.counts, char_counts, char_counts * failed)
        )
        n_repeat_words = _count_repeated_words(words.codes, n_words)
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        valid_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(~failed)[doc_offsets].astype(np.int32),
            lines.filter(~failed),
        )
        return [
            n_words,
            word_chars,
            segment_sums(symbol_counts, doc_offsets),
            _count_duplicate_lines(lines, words.counts > 0, doc_offsets),
            n_repeat_words,
            base_failed,
            ~base_failed & (100 * removed_chars <= self.max_loss_percent * word_chars),
            removed_chars,
            pa.StructArray.from_arrays(
                [segment_sums(mask, doc_offsets) for mask in failure_masks], LINE_RULES
            ),
            pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
        ]

    def _line_failures(
        self,
        lines: pa.Array,
        n_words: np.ndarray,
        n_chars: np.ndarray,
        n_symbols: np.ndarray,
    ) -> list:
        """Return a boolean mask of failing lines for each rule in `LINE_RULES`."""
        n_separators = pc.count_substring_regex(
            lines, _MENU_SEPARATOR_PATTERN
        ).to_numpy()
        failure_masks = [
            ~_matches(lines, f"{_SENTENCE_END_PATTERN}|{_UNPUNCTUATED_SCRIPT_PATTERN}"),
            (n_symbols > self.max_line_symbols)
            & (100 * n_symbols > self.max_symbol_percent * n_chars),
            (n_words > self.max_capital_words)
            & pc.utf8_is_upper(lines).to_numpy(zero_copy_only=False),
            (n_separators >= 2) & (n_words <= self.max_menu_item_words * n_separators),
            (n_words <= self.max_boilerplate_words)
            & _matches(lines, f"(?i){_BOILERPLATE_PATTERN}"),
        ]
        return [mask & (n_words > 0) for mask in failure_masks]


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per input row, with `doc_id`, the `kept` flag, and `text` with failing lines removed.

    These metrics describe the original text: `n_words`; `word_chars`, the code points in words; `n_symbols`,
    occurrences of `#*$%&|<>`; `n_dup_lines`, non-blank lines that duplicate an earlier line; `n_repeat_words`, words
    in a trigram that repeats within the text; `base_failed`; `removed_chars`; and `failed_lines` per rule.
    Null or empty texts have counts of 0 and are rejected. Duplicate rows get identical results. Invalid
    UTF-8 bytes are read as replacement characters.
    """
    return _with_quality_metrics(docs.select(doc_id(), "text"), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned `text` and all other columns unchanged."""
    aliases = {
        name: f"column_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    aliased_df = docs.select(
        *[column(name).alias(alias) for name, alias in aliases.items()], "text"
    )
    valid_df = _with_quality_metrics(aliased_df, rules).filter("kept")
    return valid_df.select(
        [F.col(aliases.get(name, name)).alias(name) for name in docs.columns]
    )


def _with_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    return map_texts(
        df.withColumn("text", F.make_valid_utf8(text_or_empty())),
        rules.assess,
        _METRICS_SCHEMA,
    )


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    positions = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in target_bytes])
    )
    return np.diff(np.searchsorted(positions, words.byte_bounds))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of codes as a zero-based integer, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_duplicate_lines(
    lines: pa.Array, has_word: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    line_codes = _factorize_pairs(
        doc_indices, lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_codes, return_index=True)[1]] = False
    return segment_sums(is_duplicate & has_word, doc_offsets)


def _count_repeated_words(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    doc_offsets = lengths_to_offsets(n_words)
    n_windows = np.maximum(n_words - _REPEAT_WINDOW + 1, 0)
    window_starts = concat_ranges(doc_offsets[:-1], n_windows)
    window_codes = np.repeat(np.arange(len(n_words)), n_windows)
    for offset in range(_REPEAT_WINDOW):
        window_codes = _factorize_pairs(window_codes, codes[window_starts + offset])
    repeat_starts = window_starts[np.bincount(window_codes)[window_codes] > 1]
    return segment_sums(
        coverage_mask(len(codes), repeat_starts, repeat_starts + _REPEAT_WINDOW),
        doc_offsets,
    )
