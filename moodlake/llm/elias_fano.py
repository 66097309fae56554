"""Elias-Fano coding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

The low bits of all values are stored side by side. For the rest, value number `i` sets bit `high + i` of a bit
vector, so that finding the `i`-th set bit gives it back (Vigna, "Quasi-succinct indices", 2013). The position of
every 256th set bit is sampled, which leaves that search a few dozen bytes to scan on average.
"""

from __future__ import annotations

import struct

import numpy as np

# Value count and number of low bits per value. The header is followed by samples, low bits and high bits, in order.
_HEADER = struct.Struct("<II")
_SAMPLE = np.dtype("<u4")
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2 ** 30 unsigned 64-bit values."""
    values = np.ascontiguousarray(values, "<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Only a non-decreasing sequence can be encoded.")
    if not len(values):
        return _HEADER.pack(0, 0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    set_bits = (values >> width).astype(np.int64) + np.arange(len(values))
    high = np.zeros(set_bits[-1] + 1, bool)
    high[set_bits] = True
    sections = [
        set_bits[::_SAMPLE_INTERVAL].astype(_SAMPLE),
        *(np.packbits(bits, bitorder="little") for bits in (low, high)),
    ]
    return _HEADER.pack(len(values), width) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Provides random access to an encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._width = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, _SAMPLE, -(-self._count // _SAMPLE_INTERVAL), _HEADER.size
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._samples.nbytes
        )
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `[start, stop)`, clamping `stop` to the sequence length."""
        stop = min(stop, self._count)
        if start >= stop:
            return np.zeros(0, np.uint64)
        start_sample = start // _SAMPLE_INTERVAL
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        begin = int(self._samples[start_sample])
        end = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._high)
        )
        set_bits = (
            begin
            + np.flatnonzero(_unpack_bits(self._high, begin, end))[
                start % _SAMPLE_INTERVAL :
            ][: stop - start]
        )
        low = np.zeros((stop - start, 64), np.uint8)
        low[:, : self._width] = _unpack_bits(
            self._low, start * self._width, stop * self._width
        ).reshape(len(low), -1)
        high = (set_bits - np.arange(start, stop)).astype(np.uint64)
        return high << self._width | np.packbits(low, bitorder="little").view("<u8")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")[
        begin % 8 :
    ][: end - begin]
