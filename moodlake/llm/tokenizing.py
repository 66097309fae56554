"""Tokenization with a per-worker cache of encoded pre-tokens.

A BPE tokenizer first splits text into words and runs of punctuation, and never merges across those boundaries.
These pre-tokens repeat heavily in a corpus, so a cache lookup is many times faster than re-encoding them. The token
ids always come from the underlying library, `tokenizers` or `sentencepiece`.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from moodlake.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    from_bytes,
    concat_ranges,
    slice_by_weight,
    to_bytes,
)
from moodlake.llm.vocabularies import PROBE_TEXT, load_vocabulary
from moodlake.sources.shipping import ship_file

# Larger batches have a higher proportion of duplicate pre-tokens.
TOKEN_BATCH_BYTES = 1 << 20

# The two cache arrays total 64 MB per worker.
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23

_BYTES_PER_CALL = 1 << 13

_tokenizer_cache: dict[str, CachedTokenizer] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded batch of pre-tokens.

    `spellings` holds the distinct pre-tokens and `hashes` their hashes. The texts are a ragged array of `codes`,
    which index into `spellings`, with offsets in `bounds`.
    """

    spellings: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class CachedTokenizer:
    """A tokenizer with a fixed-size cache that is cleared when full. Does not add special tokens."""

    def __init__(
        self, path: str, slots: int = _CACHE_SLOTS, capacity: int = _CACHE_IDS
    ):
        self._vocabulary = load_vocabulary(path)
        self.vocabulary_size = self._vocabulary.size
        self._slots = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids = np.empty(capacity, np.uint32)
        self._used = 0

        self.cuts_texts = self._vocabulary.allows_cuts
        if self.encode(pa.array([PROBE_TEXT]))[
            0
        ].tolist() != self._vocabulary.encode_text(PROBE_TEXT):
            self.cuts_texts = False

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of token ids, appending `eos_id` to each text if given."""
        pre_tokens = self.pre_tokenize(texts)
        starts, lengths = self.look_up(pre_tokens.spellings, pre_tokens.hashes)
        cached_ids = self._ids[concat_ranges(starts, lengths)]
        starts = lengths_to_offsets(lengths)[pre_tokens.codes]
        lengths = lengths[pre_tokens.codes]
        ids = cached_ids[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)[pre_tokens.bounds]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        prefix = self._vocabulary.prefix
        data, byte_offsets = to_bytes(
            pc.binary_replace_slice(texts, 0, 0, prefix) if prefix else texts
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            is_boundary[1:-1] = self._vocabulary.safe_cuts(data)
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_bytes(data, boundaries).dictionary_encode()
        uniques = encoded.dictionary.to_numpy(zero_copy_only=False)
        return PreTokens(
            uniques,
            hash_strings(uniques),
            encoded.indices.to_numpy(),
            boundaries.searchsorted(byte_offsets),
        )

    def look_up(
        self, pre_tokens: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each distinct pre-token, encoding any cache misses.

        The result is only valid until the next call.
        """
        if self._used >= len(self._ids) * 7 // 8:
            self._slots.fill(0)
            self._used = 0
        slot_indices = (hashes % len(self._slots)).astype(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != hashes)
        sizes = np.fromiter(map(len, pre_tokens[misses]), np.int64, len(misses))
        for chunk in slice_by_weight(sizes, _BYTES_PER_CALL):
            entries["start"][misses[chunk]], entries["length"][misses[chunk]] = (
                self._learn(pre_tokens[misses[chunk]])
            )
        entries["hash"] = hashes
        self._slots.put(slot_indices[misses], entries.take(misses))
        return entries["start"].astype(np.int64), entries["length"].astype(np.int64)

    def _learn(self, pre_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self._vocabulary.encode_pre_tokens(
            [token.decode(errors="replace") for token in pre_tokens]
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used + self._used // 8)
        self._ids[start : self._used] = ids
        return start + lengths_to_offsets(lengths)[:-1], lengths


@dataclass(frozen=True)
class SharedTokenizer:
    """A handle to a `tokenizers` JSON file or SentencePiece model distributed to the executors."""

    file_name: str

    @classmethod
    def distribute(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Distribute a tokenizer file to the executors. `path` is a local path or a URI that Spark can read."""
        return cls(
            ship_file(
                spark, path if "://" in path else f"file://{os.path.abspath(path)}"
            )
        )

    def on_worker(self) -> CachedTokenizer:
        """Return this worker's tokenizer, whose cache is reused across tasks."""
        return _load_tokenizer(SparkFiles.get(self.file_name))


def _load_tokenizer(path: str) -> CachedTokenizer:
    """Return the tokenizer for `path`. Each worker caches one tokenizer and evicts it before loading another."""
    if path not in _tokenizer_cache:
        _tokenizer_cache.clear()
        _tokenizer_cache[path] = CachedTokenizer(path)
    return _tokenizer_cache[path]
