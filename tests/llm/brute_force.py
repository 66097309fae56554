"""Brute-force reference implementations that compute each operator's expected output from in-memory rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodlake.llm.tokenizing import tokenizer_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def piece_model(name: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    if name.endswith(".model"):
        return piece_model(name).encode(text or "")
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _windows(tokens: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def find_repeated_positions(texts: list[str | None], ngram_size: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs at least twice across all texts."""
    ngrams_by_doc = [_windows(words(text), ngram_size) for text in texts]
    ngram_counts = Counter(
        ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams
    )
    return [
        {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(ngram_size)
        }
        for doc_ngrams in ngrams_by_doc
    ]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(_windows(tokens, min(5, len(tokens)))) if tokens else set()


def find_near_duplicate_groups(texts: list[str | None]) -> list[set[int]]:
    """Return, for each text, the indices in its connected component of near-duplicates (Jaccard similarity >= 0.75)."""
    shingle_sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_index, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_index)
    groups = [{doc_index} for doc_index in range(len(texts))]
    for i, j in {
        pair
        for doc_indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_indices, 2)
    }:
        if j not in groups[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            merged = groups[i] | groups[j]
            for doc_index in merged:
                groups[doc_index] = merged
    return groups


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_word_count = len(find_repeated_positions([text], 3)[0])
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 50 or 100 * repeated_word_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        is_low_quality,
    )


def compute_mix_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float]
) -> dict[str | None, float]:
    """Allocate the total word count by weight, iteratively capping sources at 3x their size and redistributing the excess."""
    capped: dict[str | None, float] = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (sum(sizes.values()) - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if rate * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= newly_capped
