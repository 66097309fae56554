"""Per-word language scoring and Viterbi decoding of the most likely language sequence for a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from moodlake.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Unicode blocks of each script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
_GRAM_BITS = 16
N_GRAMS = 1 << _GRAM_BITS
_LONGEST_GRAM = 4

_NON_LETTER = 255
# A language is a candidate for any script that accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the all-language background distribution, used to smooth n-grams unseen in a language.
_SMOOTHING = 0.01
# Cap on one word's penalty against a candidate, in nats, because names and loanwords occur in any language.
_MAX_PENALTY = 8.0
_EXCLUDED_SCORE = -100.0


@cache
def _build_script_table() -> np.ndarray:
    scripts = np.full(0x110000, N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[
        ~np.strings.isalpha(np.arange(len(scripts), dtype=np.uint32).view("U1"))
    ] = _NON_LETTER
    return scripts


class WordCodePoints:
    """Lowercased, space-padded words as a ragged array of code points. Non-letters are replaced with spaces."""

    def __init__(self, words: Sequence[bytes]):
        text = b" %b\n" % b"\n ".join(words) if len(words) else b""
        code_points = np.frombuffer(
            text.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        self.bounds = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        self.scripts = _build_script_table()[code_points]
        self.is_letter = self.scripts != _NON_LETTER
        self.letters = segment_sums(self.is_letter, self.bounds)
        self._points = np.where(self.is_letter, code_points, np.uint32(ord(" ")))

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash of the n-gram starting at each position, or `N_GRAMS` if invalid.

        A valid n-gram contains at least one letter and has spaces only at its ends.
        """
        size = len(self._points)
        multiplier = np.uint32(0x9E3779B1)
        code_points = np.pad(self._points, (0, _LONGEST_GRAM))
        is_letter = np.pad(self.is_letter, (0, _LONGEST_GRAM))
        hashes = np.zeros(size, np.uint32)
        has_letter = np.zeros(size, bool)
        is_contiguous = np.ones(size, bool)
        for offset in range(_LONGEST_GRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[offset : offset + size]
            ) * multiplier
            has_letter |= is_letter[offset : offset + size]
            yield np.where(
                has_letter & is_contiguous,
                hashes >> (32 - _GRAM_BITS),
                np.uint32(N_GRAMS),
            )
            if offset:
                is_contiguous &= is_letter[offset : offset + size]

    def tally(self, word_counts: np.ndarray) -> np.ndarray:
        """Return n-gram counts followed by per-script letter counts, weighted by `word_counts`."""
        weights = np.repeat(word_counts, np.diff(self.bounds))
        ngram_counts = sum(
            np.bincount(hashes, weights, N_GRAMS + 1) for hashes in self.grams()
        )
        return np.append(
            ngram_counts[:N_GRAMS],
            np.bincount(self.scripts, weights, N_SCRIPTS)[:N_SCRIPTS],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes over hashed character n-grams. Both arrays have one row per language."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    writes_script: np.ndarray

    @classmethod
    def from_tallies(
        cls, languages: Sequence[str], feature_counts: np.ndarray
    ) -> LanguageModel:
        """Build a model from one `WordCodePoints.tally` row per language, dropping languages with no letters."""
        seen = feature_counts.any(axis=1)
        ngram_freqs, script_freqs = (
            counts / counts.sum(axis=1, keepdims=True)
            for counts in np.hsplit(feature_counts[seen], [N_GRAMS])
        )
        background = (ngram_freqs.sum(axis=0) + 1 / N_GRAMS) / (len(ngram_freqs) + 1)
        log_likelihoods = np.pad(
            np.log(ngram_freqs + _SMOOTHING * background), [(0, 0), (0, 1)]
        ).astype(np.float32)
        names = tuple(language for language, is_seen in zip(languages, seen) if is_seen)
        return cls(names, log_likelihoods, script_freqs >= _MIN_SCRIPT_SHARE)

    def score(self, words: WordCodePoints) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language (0 for the best) and the most letters of it any one language covers.

        A word's candidates are the languages whose scripts cover the most of its letters. A word with no letters,
        or no covered letters, scores 0 for every language and so inherits the language of its neighbours.
        """
        word_starts = words.bounds[:-1]
        ngram_hashes = [hashes.astype(np.intp) for hashes in words.grams()]
        script_masks = np.pad(
            self.writes_script, [(0, 0), (0, _NON_LETTER + 1 - N_SCRIPTS)]
        )
        unique_masks, mask_indices = np.unique(
            script_masks, axis=0, return_inverse=True
        )
        coverage = np.array(
            [segment_sums(mask[words.scripts], words.bounds) for mask in unique_masks]
        )[mask_indices]
        known_letters = coverage.max(axis=0)
        is_candidate = (coverage == known_letters) & (known_letters > 0)

        scores = np.full(coverage.shape, -np.inf, np.float32)
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            total = np.add.reduceat(
                sum(
                    self.log_likelihoods[language].take(hashes)
                    for hashes in ngram_hashes
                ),
                word_starts,
            )
            # N-grams of different lengths overlap, so average over the lengths to avoid double-counting evidence.
            scores[language] = np.where(
                is_candidate[language], total / _LONGEST_GRAM, -np.inf
            )
        scores[:, known_letters == 0] = 0
        relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_PENALTY)
        return (
            np.where(np.isinf(scores), np.float32(_EXCLUDED_SCORE), relative_scores),
            known_letters,
        )


def viterbi(
    scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language on the best path through its text, where a language switch costs `penalty`.

    The texts are a ragged array of `codes`, which index the columns of `scores`. All texts are decoded in
    lockstep, sorted longest first, so that the active texts at any step form a prefix.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_bounds = lengths_to_offsets(n_active).tolist()
    word_indices = bounds[order][
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    steps = list(zip(step_bounds, step_bounds[1:], n_active.tolist()))

    # Score of the best path ending at each word and language, relative to the best path ending at that word.
    path_scores = scores.take(codes[word_indices], axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop, size in steps:
        step_scores = path_scores[:, start:stop]
        step_scores += prev_scores[:, :size]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    path = path_scores.argmax(axis=0)
    keeps_language = path_scores > -penalty
    positions = np.arange(len(word_indices))
    next_languages = path[:0]
    for start, stop, _ in reversed(steps):
        current = slice(start, start + len(next_languages))
        np.copyto(
            path[current],
            next_languages,
            where=keeps_language[next_languages, positions[current]],
        )
        next_languages = path[start:stop]
    languages = np.empty_like(path)
    languages[word_indices] = path
    return languages
