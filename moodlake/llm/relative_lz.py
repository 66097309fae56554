"""Greedy relative Lempel-Ziv parsing of word sequences against one reference block.

A factor is a span of words that also occurs elsewhere in the block (Kuruppu, Puglisi and Zobel, "Relative
Lempel-Ziv compression of genomes for large-scale storage and retrieval", 2010). Only factors at least one
window long are needed here, so the block is indexed by window and shorter factors are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from moodlake.llm.arrays import lengths_to_offsets, changes, concat_ranges
from moodlake.llm.words import Words


class ReferenceBlock:
    """Concatenated passages, with an index mapping each window to a `source`: another position with the same hash."""

    def __init__(self, passages: pa.Array, window: int):
        self.words = Words(passages)
        self._window = window
        window_starts = self.words.windows(window)
        hashes = self.words.hashes(window_starts, window)
        order = np.argsort(hashes, kind="stable")
        self._places = window_starts[order]
        self._hashes = hashes[order]

        duplicate_indices = np.flatnonzero(~changes(self._hashes))
        self._source = np.full(len(self.words), -1)
        self._source[self._places[duplicate_indices - 1]] = self._places[
            duplicate_indices
        ]
        self._source[self._places[duplicate_indices]] = self._places[
            duplicate_indices - 1
        ]

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and length of each long factor, parsing all passages at once, one factor per step.

        A factor starts at the next window that has a source and extends while the words match. A window
        that crosses the factor's end may have its own source, and plain greedy parsing would split that match.
        Parsing therefore resumes at the first such window rather than after the factor.
        """
        seeds = np.append(np.flatnonzero(self._source >= 0), len(self.words))
        cursors = self.words.bounds[:-1]
        ends = self.words.bounds[1:]
        factor_batches = [np.zeros((2, 0), np.int64)]
        while True:
            cursors = seeds[np.searchsorted(seeds, cursors)]
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
            if not len(cursors):
                return tuple(np.concatenate(factor_batches, axis=1))
            lengths = self._match_lengths(cursors, ends)
            factor_batches.append(
                np.stack([cursors, lengths])[:, lengths >= self._window]
            )
            cursors = cursors + np.maximum(lengths - self._window + 1, 1)

    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct window's first position, its hash, and whether it is unique within the block."""
        is_first = changes(self._hashes)
        return (
            self._places[is_first],
            self._hashes[is_first],
            self._source[self._places[is_first]] < 0,
        )

    def _match_lengths(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sources = self._source[cursors]
        limits = np.minimum(
            ends - cursors, self.words.bounds[self.words.owners[sources] + 1] - sources
        )
        is_match = (
            self.words.codes[concat_ranges(cursors, limits)]
            == self.words.codes[concat_ranges(sources, limits)]
        )
        offsets = lengths_to_offsets(limits)[:-1]
        mismatches = np.append(np.flatnonzero(~is_match), len(is_match))
        return np.minimum(
            mismatches[np.searchsorted(mismatches, offsets)] - offsets, limits
        )
