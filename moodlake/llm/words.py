"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from moodlake.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    from_bytes,
    concat_ranges,
    mix64,
    to_bytes,
)

# The base of the rolling hash. It is odd, so it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed from 0 across the batch. Text `i` spans words `bounds[i]:bounds[i + 1]`.

    `data` holds the concatenated bytes of the texts. `starts` and `stops` are the byte offsets of each word, and
    `byte_bounds` those of each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_bytes(texts)
        self.in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return from_bytes(
            self.data[self.in_word], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The distinct words, as bytes."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def hashes(
        self, ngram_starts: np.ndarray, ngram_size: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each of `ngram_starts`. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[ngram_starts + ngram_size] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hash_strings(self.vocabulary)[self.codes] * powers, out=prefix_sums[1:]
        )
        return prefix_sums, inverse_powers
