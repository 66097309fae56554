"""NumPy and Arrow helpers for batches of texts. Ragged arrays are represented as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodlake.sources.shipping import ship_library

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans. Rows may be empty."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.int64)
    return totals


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of values that differ from the previous value. The first element is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. A heavier item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string array to flat bytes and row offsets. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per row from ragged arrays that share the same `offsets`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks with at most `max_bytes` of `text` each. A longer text gets its own chunk."""
    return (
        batch[row_slice]
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`, which `func` computes from an array of texts, row for row.

    Texts of similar length are batched together, which suits vectorized functions that process them in lockstep.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    field_names = schema.fieldNames()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            order = np.argsort(lengths, kind="stable")
            for row_slice in slice_by_weight(lengths[order], batch_bytes):
                chunk = batch.take(order[row_slice])
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *func(chunk["text"])],
                    field_names,
                )

    ship_library(df.sparkSession)
    return df.mapInArrow(map_batches, schema)
