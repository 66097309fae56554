"""Packing documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are placed longest
first, each into the open sequence with the tightest fit (Ding et al., "Fewer truncations improve language
modeling", 2024). The algorithm is sequential, so chunks are randomly assigned to fixed-size shards that are packed
independently. A few thousand chunks per shard are enough for near-optimal packing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    to_struct_lists,
    map_texts,
    concat_ranges,
)
from moodlake.llm.documents import doc_id, text_or_empty
from moodlake.llm.tokenizing import TOKEN_BATCH_BYTES, SharedTokenizer
from moodlake.llm.workspace import Workspace, store
from moodlake.operators.ordered import number_rows
from moodlake.sources.shipping import ship_library

_TOKEN_ID_DTYPE = np.dtype("<u4")


class CapacityTree:
    """A segment tree over remaining capacities from 0 to `capacity`, used to find the best-fit open sequence.

    Each node stores the maximum remaining capacity of any sequence in its subtree, or 0 if there is none. Each leaf
    lists the sequences with that remaining capacity.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, remaining: int) -> None:
        self._sequences.setdefault(remaining, []).append(sequence_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._first_leaf
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set_leaf(remaining, 0)
        return sequence_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and offset for each length. Equal lengths are placed in input order."""
    tree, n_sequences = CapacityTree(capacity), 0
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {capacity}."
            )
        sequence_id, remaining = tree.take_tightest(length) or (n_sequences, capacity)
        n_sequences += sequence_id == n_sequences
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequence_id,
            capacity - remaining,
        )
        if remaining > length:
            tree.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and return one row per chunk: `doc_id`, `start`, `length`, `doc_tokens` and `ids`.

    `end_id` is appended to every document, so a null or empty text yields a single one-token chunk. Duplicate rows
    are treated as separate documents. `ids` holds little-endian unsigned 32-bit integers.
    """
    tokenizer = SharedTokenizer.distribute(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(texts: pa.Array) -> list:
        ids, bounds = tokenizer.on_worker().encode(texts, end_id)
        doc_tokens = np.diff(bounds)
        chunk_counts = -(-doc_tokens // capacity)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        lengths = np.minimum(np.repeat(doc_tokens, chunk_counts) - starts, capacity)
        chunk_bytes = from_bytes(
            ids.astype(_TOKEN_ID_DTYPE, copy=False),
            lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
        ).cast(pa.binary())
        return [
            doc_tokens,
            to_struct_lists(
                lengths_to_offsets(chunk_counts),
                start=starts,
                length=lengths,
                ids=chunk_bytes,
            ),
        ]

    schema = (
        "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
    )
    chunked_docs = map_texts(
        docs.select(doc_id(), text_or_empty()),
        tokenize_and_chunk,
        schema,
        TOKEN_BATCH_BYTES,
    )
    return chunked_docs.select("doc_id", "doc_tokens", F.inline("pieces"))


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_size: int = 16_384
) -> DataFrame:
    """Add or overwrite the `sequence_id` and `offset` columns on chunks with `doc_id`, `start` and `length`.

    Chunks within a sequence are contiguous from offset 0. Sequence ids are not consecutive. Packing uses only the
    lengths; other columns, such as the token ids, are stored once and joined back to the result.
    """
    shuffle_key = F.xxhash64("doc_id", "start", "length").alias("lot")
    keyed_chunks = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), "length", shuffle_key
    )
    keyed_chunks = store(
        keyed_chunks.withColumn("piece_no", F.monotonically_increasing_id())
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        sequence_ids, offsets = best_fit_decreasing(
            shard["length"].to_numpy(), capacity
        )
        base_id = key[0].as_py() * shard_size
        return pa.table(
            {
                "piece_no": shard["piece_no"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    ship_library(chunks.sparkSession)
    with Workspace(chunks.sparkSession) as workspace:
        numbered = number_rows(
            keyed_chunks.drop("piece"), "turn", ["lot", "piece_no"], workspace
        )
        shards = numbered.withColumn(
            "shard", F.expr(f"(turn - 1) div {shard_size:d}")
        ).groupBy("shard")
        assignments = store(
            shards.applyInArrow(
                pack_shard, "piece_no long, sequence_id long, offset long"
            )
        )
    return keyed_chunks.join(assignments, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: `sequence_id`, `n_tokens`, `ids` and chunk `offsets`.

    The ids are padded to `capacity` unless the token count is a power of two, which is already a valid batch shape.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    target_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * _TOKEN_ID_DTYPE.itemsize
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        target_bytes.cast("int"),
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
