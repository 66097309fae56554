"""A common interface over the tokenizer libraries for finding safe split points and encoding pre-tokens."""

from __future__ import annotations

from itertools import chain
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodlake.llm.words import is_space

# Splitting is disabled unless this text encodes to the same ids with and without pre-tokenization.
PROBE_TEXT = "It's 12.5%,  isn't it?!\n\n\tÉté: ΟΔΟΣ \xa0 日本語。 e\N{COMBINING ACUTE ACCENT}.  x\x1f y... <a>; U.S. end \r\n"

_TRAILING_PUNCTUATION = b".,;:!?"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# The symbol SentencePiece uses to represent a space.
_METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(Protocol):
    """A tokenizer with `size` token ids that adds no special tokens. `prefix` is prepended to texts before splitting."""

    size: int
    prefix: str
    allows_cuts: bool

    def encode_text(self, text: str) -> list[int]:
        """Encode a whole text with the underlying library."""

    def encode_pre_tokens(self, pre_tokens: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the number of ids per pre-token."""

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions between bytes that are pre-token boundaries in any context.

        The underlying library handles any further splitting.
        """


def load_vocabulary(path: str) -> Vocabulary:
    """Load a `tokenizers` JSON file or a SentencePiece model.

    The format is detected from the content because files shipped to executors lose their extension.
    """
    with open(path, "rb") as file:
        is_json = file.read(64).lstrip().startswith(b"{")
    return JsonVocabulary(path) if is_json else SentencePieceVocabulary(path)


class JsonVocabulary:
    """A `tokenizers` adapter that splits before whitespace runs and between an ASCII letter and trailing punctuation."""

    prefix = ""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_bytes = "".join(token.content for token in added_tokens).encode()
        self._marks = [
            mark for mark in _TRAILING_PUNCTUATION if mark not in added_bytes
        ]
        self.allows_cuts = added_bytes.split() in ([], [added_bytes]) and not any(
            token.rstrip for token in added_tokens
        )

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pre_tokens(self, pre_tokens: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pre_tokens)
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        space_mask = is_space(data)
        lowercased = data[:-1] | 0x20
        is_boundary = space_mask[1:] & (data[:-1] > 0x20)
        non_ascii = np.flatnonzero(is_boundary[1:] & (data[1:-1] >= 0x80)) + 1
        is_boundary[non_ascii] = ~np.isin(
            data[non_ascii - 1].astype(np.int32) << 8 | data[non_ascii],
            _MULTIBYTE_SPACE_SUFFIXES,
        )
        after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        for mark in self._marks:
            is_boundary |= after_letter & (data[1:] == mark)
        return is_boundary


class SentencePieceVocabulary:
    """A SentencePiece adapter that splits before each single space.

    Splitting is disabled if the model's normalizer alters the input or any piece spans multiple words.

    SentencePiece prepends a space to its input. Prefixing every text with a space makes all pre-tokens start with
    one, which is stripped before they are passed to the library.
    """

    prefix = " "

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self.size = len(self._model)
        spans_words = any(
            _METASPACE in self._model.id_to_piece(piece_id).lstrip(_METASPACE)
            for piece_id in range(self.size)
        )
        self.allows_cuts = not spans_words and self._model.normalize(
            PROBE_TEXT
        ) == f" {PROBE_TEXT}".replace(" ", _METASPACE)

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode_pre_tokens(self, pre_tokens: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._model.encode(
            [pre_token[1:] for pre_token in pre_tokens], num_threads=1
        )
        return list(chain.from_iterable(encoded)), np.fromiter(
            map(len, encoded), np.int64, len(encoded)
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = (
            (data[1:] == 0x20)
            & (data[:-1] > 0x20)
            & (data[:-1] != _METASPACE.encode()[-1])
        )
        return is_boundary & np.append(data[2:] > 0x20, False)
