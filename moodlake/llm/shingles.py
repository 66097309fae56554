"""Word shingle sets, with MinHash and bitmap signatures for pruning dissimilar pairs without comparing full sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moodlake.llm.arrays import lengths_to_offsets, changes, concat_ranges, mix64
from moodlake.llm.words import Words

MINWISE_TOKENS = 128
BITMAP_BITS = 4096

# Multiplying by an odd number permutes the odd 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


class ShingleSets:
    """The sorted 64-bit `hashes` of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words forms a single shingle. A text without words has no shingles.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = words.hashes(
            concat_ranges(words.bounds[:-1], counts),
            np.repeat(np.minimum(words.counts, width), counts),
        )
        sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
        self._sets = [shingles[changes(shingles)] for shingles in sorted_hashes]
        self.hashes = np.concatenate(self._sets)
        self.sizes = np.fromiter(map(len, self._sets), np.int64, len(texts))
        self.bounds = lengths_to_offsets(self.sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [xxhash.xxh3_128_digest(shingles) for shingles in self._sets]

    def minwise_tokens(self) -> np.ndarray:
        """Return MinHash signatures. Two sets match at a position with probability equal to their Jaccard index."""
        signatures = np.zeros((MINWISE_TOKENS, len(self.sizes)), np.int32)
        odd_hashes = self.hashes.astype(np.uint32) | 1
        nonempty = np.flatnonzero(self.sizes)
        starts = self.bounds[nonempty]
        permuted = np.empty_like(odd_hashes)
        for row, multiplier in zip(signatures, _PERMUTATIONS):
            row[nonempty] = (
                np.minimum.reduceat(
                    np.multiply(odd_hashes, multiplier, out=permuted), starts
                )
                >> 1
            )
        return np.ascontiguousarray(signatures.T)

    def bitmaps(self) -> np.ndarray:
        """Return packed bitmaps in which each shingle flips one bit. Their Hamming distance is a lower bound on
        the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        bit_indices = np.repeat(np.arange(len(self.sizes)) * BITMAP_BITS, self.sizes)
        bitmap_bytes = np.zeros(len(self.sizes) * BITMAP_BITS // 8, np.uint8)
        bit_indices += (self.hashes % BITMAP_BITS).view(np.int64)
        np.bitwise_xor.at(
            bitmap_bytes, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
        )
        return bitmap_bytes.reshape(len(self.sizes), -1)
