"""Substring deduplication using relative Lempel-Ziv parsing, with the corpus as its own reference.

Parsing every document against every block of the corpus would be quadratic. Instead, the reference is partitioned
by content, and a document is compared only with blocks that can yield a long factor. No matches are lost:

1. Assign each window an anchor (minimizer), its n-gram with the smallest hash. Equal windows have equal anchors.
   Consecutive windows with the same anchor form a passage, so a document splits into a few overlapping passages.
2. Count the anchors. A passage with a unique anchor has no duplicate windows, so its words are never shuffled.
3. Group the remaining passages by anchor into reference blocks, and parse each against its block.
4. Salt skewed anchors across several blocks, and merge their indexes to find cross-block factors.
5. Join the factors back to their documents as the spans to remove.

Documents are stored in compressed bundles to reduce shuffle size when joining them with spans. A word is addressed
by its bundle and its offset within it, so document ids do not need to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    lengths_to_offsets,
    changes,
    coverage_mask,
    from_bytes,
    to_struct_lists,
    split_batch,
    segment_sums,
)
from moodlake.llm.documents import doc_id, text_or_empty
from moodlake.llm.relative_lz import ReferenceBlock
from moodlake.llm.words import Words
from moodlake.llm.workspace import Workspace, store
from moodlake.operators.joins import lookup_join
from moodlake.sources.shipping import ship_library

_BUNDLE_BYTES = 1 << 19
# Periodic text has the same anchor throughout. Cap the passage length to bound the number of parsing steps.
_MAX_PASSAGE_WINDOWS = 512
_LOCATION_KEY = ["bundle", "start"]
_PASSAGE_SCHEMA = "anchor long, bundle long, start long, length long, occurrences long"
_PARSED_SCHEMA = "bundle long, start long, length long, anchor long, window_hash long, is_alone boolean"
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, block_passages: int = 1024
) -> DataFrame:
    """Return one row per input row: `doc_id`, the remaining `text`, `n_words`, `n_removed` and the removed `spans`.

    A word is removed, with its trailing whitespace, if it is in a sequence of `window` words that also occurs elsewhere
    in any row. All occurrences are removed, including the first, so duplicate rows of at least that length become
    empty. Spans use zero-based word offsets. Empty and shorter texts are unchanged; null becomes an empty string.
    Anchors with over `block_passages` passages are salted across several blocks, which does not change the result.
    """
    ship_library(docs.sparkSession)
    bundles = docs.select(doc_id(), text_or_empty()).mapInArrow(
        _serialize_bundles, "rows binary"
    )
    bundles = store(bundles.withColumn("bundle", F.monotonically_increasing_id()))

    with Workspace(docs.sparkSession) as workspace:
        passages = workspace.materialize(
            bundles.mapInArrow(partial(_split_passages, window), _PASSAGE_SCHEMA)
        )
        anchor_counts = passages.groupBy("anchor").agg(
            F.sum("occurrences").alias("total"), F.count("*").alias("passages")
        )
        n_blocks = F.ceil(F.col("passages") / block_passages).alias("blocks")
        repeated_anchors = workspace.materialize(
            anchor_counts.filter(F.col("total") > 1).select("anchor", n_blocks)
        )

        block_id = F.xxhash64(
            "anchor", F.pmod(F.xxhash64(*_LOCATION_KEY), F.col("blocks"))
        ).alias("block")
        skewed_anchor = F.when(F.col("blocks") > 1, F.col("anchor")).alias("anchor")
        candidates = lookup_join(
            passages, repeated_anchors, ["anchor"], _LOCATION_KEY, "inner"
        ).select(block_id, skewed_anchor, *_LOCATION_KEY, "length")
        schema = "block long, anchor long, bundle long, start long, text binary"
        passage_texts = _map_bundles(
            bundles, workspace.materialize(candidates), _attach_passage_text, schema
        )
        partitioned = passage_texts.repartition("block").sortWithinPartitions("block")
        parsed = workspace.materialize(
            partitioned.mapInArrow(partial(_parse_blocks, window), _PARSED_SCHEMA)
        )

        factors = parsed.filter(F.col("window_hash").isNull())
        spans = store(
            factors.unionByName(_find_cross_block_factors(parsed, workspace)).select(
                *_LOCATION_KEY, "length"
            )
        )
    return _map_bundles(bundles, spans, _remove_spans, _CLEANED_SCHEMA)


def _find_cross_block_factors(parsed: DataFrame, workspace: Workspace) -> DataFrame:
    """Return windows that are unique within their own block but also appear in another block's index."""
    join_keys = ["anchor", "window_hash"]
    index_entries = parsed.filter(F.col("window_hash").isNotNull())
    duplicate_keys = workspace.materialize(
        index_entries.groupBy(join_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(join_keys)
    )
    return lookup_join(
        index_entries.filter("is_alone"),
        duplicate_keys,
        join_keys,
        _LOCATION_KEY,
        "left_semi",
    )


def _map_bundles(
    bundles: DataFrame,
    spans: DataFrame,
    func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup bundles and spans by bundle id, and apply `func` to each bundle's documents and spans."""

    def process_bundle(bundle: pa.Table, bundle_spans: pa.Table) -> pa.Table:
        return func(_deserialize_bundle(bundle["rows"][0]), bundle_spans)

    return (
        bundles.groupBy("bundle")
        .cogroup(spans.groupBy("bundle"))
        .applyInArrow(process_bundle, schema)
    )


def _serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for sub_batch in split_batch(batch, _BUNDLE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, sub_batch.schema, options=write_options
            ) as writer:
                writer.write_batch(sub_batch)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_bundle(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _split_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, bundle_id in zip(batch["rows"], batch["bundle"].to_pylist()):
            words = Words(_deserialize_bundle(payload)["text"])
            starts = words.windows(window)
            if not len(starts):
                continue
            anchor_positions, anchors = _select_anchors(words, starts, window)
            is_passage_start = (
                changes(anchors)
                | changes(words.owners[starts])
                | (starts % _MAX_PASSAGE_WINDOWS == 0)
            )
            offsets = np.append(np.flatnonzero(is_passage_start), len(starts))
            yield pa.record_batch(
                {
                    "anchor": anchors[is_passage_start].view(np.int64),
                    "bundle": np.full(len(offsets) - 1, bundle_id),
                    "start": starts[is_passage_start],
                    "length": np.diff(offsets) + window - 1,
                    "occurrences": segment_sums(changes(anchor_positions), offsets),
                }
            )


def _select_anchors(
    words: Words, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's anchor: the leftmost minimum-hash n-gram a third of its length."""
    ngram_size = max(window // 3, 1)
    positions = np.arange(len(words) - ngram_size + 1)
    hashes = words.hashes(positions, ngram_size)
    rolling_min = hashes >> 32 << 32 | positions.view(np.uint64)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchor_positions = (rolling_min[starts] & 0xFFFFFFFF).view(np.int64)
    return anchor_positions, hashes[anchor_positions]


def _attach_passage_text(documents: pa.RecordBatch, passages: pa.Table) -> pa.Table:
    words = Words(documents["text"])
    starts = passages["start"].to_numpy()
    byte_ends = words.stops[starts + passages["length"].to_numpy() - 1]
    texts = pa.array(
        _extract_excerpts(words, words.starts[starts], byte_ends), pa.binary()
    )
    return passages.drop_columns("length").append_column("text", texts)


def _extract_excerpts(
    words: Words, byte_starts: np.ndarray, byte_ends: np.ndarray
) -> list[bytes]:
    data = words.data.tobytes()
    return [
        data[start:end] for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by block so that no block spans batches. Small blocks are parsed together."""
    pending = []
    for batch in batches:
        for sub_batch in split_batch(batch):
            combined = pa.concat_batches([*pending, sub_batch])
            last_block_start = np.flatnonzero(changes(combined["block"].to_numpy()))[-1]
            pending = [combined[last_block_start:]]
            if last_block_start:
                yield combined[:last_block_start]
    yield from pending


def _parse_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the factors of all passages, plus block index entries (non-null `window_hash`) for skewed anchors."""
    for passages in _rebatch_by_block(batches):
        block = ReferenceBlock(passages["text"], window)
        starts, lengths = block.factors()
        nulls = pa.nulls(len(starts), pa.int64())
        yield _to_bundle_spans(
            passages, block.words, starts, lengths, nulls, nulls.cast(pa.bool_())
        )

        starts, hashes, is_unique = block.index()
        is_skewed = (
            passages["anchor"]
            .is_valid()
            .to_numpy(zero_copy_only=False)[block.words.owners[starts]]
        )
        starts = starts[is_skewed]
        hashes = hashes[is_skewed].view(np.int64)
        is_unique = is_unique[is_skewed]
        yield _to_bundle_spans(
            passages,
            block.words,
            starts,
            np.full(len(starts), window),
            hashes,
            is_unique,
        )


def _to_bundle_spans(
    passages: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    *index_cols: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Convert block-relative spans to word offsets in their source bundles."""
    passage_indices = words.owners[starts]
    bundle_starts = (
        passages["start"].to_numpy()[passage_indices]
        + starts
        - words.bounds[passage_indices]
    )
    columns = [
        passages["bundle"].take(passage_indices),
        bundle_starts,
        lengths,
        passages["anchor"].take(passage_indices),
        *index_cols,
    ]
    return pa.record_batch(
        columns, ["bundle", "start", "length", "anchor", "window_hash", "is_alone"]
    )


def _remove_spans(documents: pa.RecordBatch, spans: pa.Table) -> pa.Table:
    words = Words(documents["text"])
    starts = spans["start"].to_numpy()
    is_removed = coverage_mask(len(words), starts, starts + spans["length"].to_numpy())

    run_offsets = np.append(
        np.flatnonzero(changes(is_removed) | changes(words.owners)), len(words)
    )
    is_span = is_removed[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_span]
    span_ends = run_offsets[1:][is_span]
    doc_indices = words.owners[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.byte_bounds[doc_indices + 1],
    )
    byte_starts = words.starts[span_starts]
    doc_offsets = np.searchsorted(span_starts, words.bounds)
    remaining_bytes = b"".join(
        _extract_excerpts(
            words, np.append(0, byte_ends), np.append(byte_starts, len(words.data))
        )
    )
    texts = from_bytes(
        remaining_bytes,
        words.byte_bounds - lengths_to_offsets(byte_ends - byte_starts)[doc_offsets],
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": texts.cast("binary").view("string"),
            "n_words": words.counts,
            "n_removed": segment_sums(span_ends - span_starts, doc_offsets),
            "spans": to_struct_lists(
                doc_offsets,
                start=span_starts - words.bounds[doc_indices],
                length=span_ends - span_starts,
            ),
        }
    )
