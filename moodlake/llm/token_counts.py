"""Exact token counting with a two-tier lookup that avoids shuffling pre-tokens.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, which avoids repeating the same
cache warm-up on every worker. Misses fall back to the second tier, the worker-local cache, and then to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import map_texts, split_batch, segment_sums
from moodlake.llm.documents import doc_id, text_or_empty
from moodlake.llm.tokenizing import TOKEN_BATCH_BYTES, SharedTokenizer
from moodlake.sources.shipping import ship_library

# A few very large texts would dominate the sample while adding little to the frequency estimates.
_MAX_SAMPLED_BYTES = 1 << 15


@dataclass(frozen=True)
class TokenLengthTable:
    """A direct-mapped hash table with nine bytes per slot: a pre-token's 64-bit hash and its token count."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, lengths: np.ndarray, slots: int
    ) -> TokenLengthTable:
        """Build a table, keeping the first entry on a slot collision."""
        slot_indices, first_indices = np.unique(hashes % slots, return_index=True)
        table = cls(np.zeros(slots, np.uint64), np.zeros(slots, np.uint8))
        table.hashes[slot_indices], table.lengths[slot_indices] = (
            hashes[first_indices],
            lengths[first_indices],
        )
        return table

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each pre-token hash, or -1 if it is not in the table."""
        slot_indices = hashes % len(self.hashes)
        return np.where(
            self.hashes[slot_indices] == hashes,
            self.lengths[slot_indices].astype(np.int64),
            -1,
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sample_size: int = 5_000,
    table_slots: int = 1 << 19,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row. Both counts are 0 for null or empty text.

    Token counts match the tokenizer library's output for the full text, without added special tokens. The lookup table
    has `table_slots` slots and is built from at most `sample_size` documents. Both settings affect only performance.
    """
    spark = docs.sparkSession
    texts = docs.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty(),
    )
    tokenizer = SharedTokenizer.distribute(spark, tokenizer_file)
    broadcast_table = spark.sparkContext.broadcast(
        _build_length_table(texts, tokenizer, sample_size, table_slots)
    )

    def count_batch_tokens(batch: pa.Array) -> list[np.ndarray]:
        cache = tokenizer.on_worker()
        pre_tokens = cache.pre_tokenize(batch)
        lengths = broadcast_table.value.look_up(pre_tokens.hashes)
        is_miss = lengths < 0
        _, lengths[is_miss] = cache.look_up(
            pre_tokens.spellings[is_miss], pre_tokens.hashes[is_miss]
        )
        return [segment_sums(lengths[pre_tokens.codes], pre_tokens.bounds)]

    return map_texts(texts, count_batch_tokens, "n_tokens long", TOKEN_BATCH_BYTES)


def _build_length_table(
    texts: DataFrame, tokenizer: SharedTokenizer, sample_size: int, slots: int
) -> TokenLengthTable:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, partial_counts = tokenizer.on_worker(), []
        for batch in batches:
            for sub_batch in split_batch(batch, TOKEN_BATCH_BYTES):
                pre_tokens = cache.pre_tokenize(sub_batch["text"])
                _, lengths = cache.look_up(pre_tokens.spellings, pre_tokens.hashes)
                columns = {
                    "hash": pre_tokens.hashes.view(np.int64),
                    "length": lengths,
                    "uses": np.bincount(pre_tokens.codes),
                }
                partial_counts.append(pa.table(columns))
        if partial_counts:
            yield from pa.concat_tables(partial_counts).group_by(
                ["hash", "length"]
            ).aggregate([("uses", "sum")]).to_batches()

    ship_library(texts.sparkSession)
    sample = texts.select("text").sample(
        min(1.0, sample_size / max(texts.count(), 1)), seed=0
    )
    sample = sample.filter(F.octet_length("text") <= _MAX_SAMPLED_BYTES).limit(
        sample_size
    )
    counts = sample.mapInArrow(
        count_pre_tokens, "hash long, length long, uses_sum long"
    ).filter(F.col("length") <= 0xFF)
    top_entries = counts.orderBy(F.desc("uses_sum")).limit(slots).toArrow()
    return TokenLengthTable.of(
        top_entries["hash"].to_numpy().view(np.uint64),
        top_entries["length"].to_numpy(),
        slots,
    )
