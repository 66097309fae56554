"""Read and write token ids as binary files that can be memory-mapped for training.

A corpus is a folder of shards and a Parquet table, `manifest`, that lists them in order. Each shard contains

1. its documents' token ids, concatenated from byte 0 as little-endian unsigned 16-bit or 32-bit integers,
2. the document boundaries, Elias-Fano encoded in about 12 bits each instead of 64,
3. the document ids, relative to the first id and encoded in the same way,
4. a fixed-size footer that locates these three sections.

Each task attempt writes shards under unique file names, and Spark commits the manifest. Orphaned files from a
lost executor are therefore never read, and a corpus without a manifest is never treated as complete.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm import elias_fano
from moodlake.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    slice_by_weight,
    split_batch,
)
from moodlake.llm.documents import doc_id, text_or_empty
from moodlake.llm.tokenizing import TOKEN_BATCH_BYTES, CachedTokenizer, SharedTokenizer
from moodlake.llm.workspace import Workspace, store
from moodlake.operators.ordered import SlicedWindow
from moodlake.session import get_shuffle_partitions
from moodlake.sources.files import Location
from moodlake.sources.shipping import ship_library

_MAGIC = b"TOKENS01"
# Fields: byte offsets of the boundary and document id sections, first document id, bytes per token, and magic bytes.
_FOOTER = struct.Struct("<QQqQ8s")
_MAX_SHARD_DOCUMENTS = 1 << 18
_TOKENS_PER_READ = 1 << 20


class TokenShard:
    """Random-access reader for the documents in an open shard. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        boundaries_offset, doc_ids_offset, self._first_doc_id, bytes_per_token, _ = (
            _FOOTER.unpack(footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._boundaries = elias_fano.EliasFano(
            file.read_at(doc_ids_offset - boundaries_offset, boundaries_offset)
        )
        self._doc_ids = elias_fano.EliasFano(
            file.read_at(footer_offset - doc_ids_offset, doc_ids_offset)
        )

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offset of each document in `[start, stop)`, followed by the end offset of the last."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        non_null_ids = (
            self._doc_ids.select(start, stop).view(np.int64) + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(stop - start - len(non_null_ids), pa.int64()),
            ]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in `[start, stop)`."""
        start_byte, end_byte = (
            int(self.offsets(i, i)[0]) * self._id_type.itemsize for i in (start, stop)
        )
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._id_type
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each row's ids and `end_id`, by ascending `doc_id`, to a new corpus in a folder that all executors reach.

    A null or empty text is `end_id` alone. Rows with a null id come last, and rows with equal ids go by a hash
    of their texts. A shard is closed once it has `shard_tokens` tokens; no document is split between two.
    Returns the manifest: `file`, `first_token`, `n_tokens` and `n_documents`.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus.")
    shard_folder = _resolve_shard_folder(spark, folder)
    tokenizer = SharedTokenizer.distribute(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = shard_folder
        partition_id = TaskContext.get().partitionId()
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in split_batch(batch, TOKEN_BATCH_BYTES)
        )
        for shard_index, first_batch in zip(count(), sub_batches):
            filename = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}") as file:
                stats = _write_shard(
                    file,
                    chain([first_batch], sub_batches),
                    tokenizer.on_worker(),
                    end_id,
                    shard_tokens,
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "number": shard_index,
                        "file": filename,
                        **stats,
                    }
                ]
            )

    # Salt with the source partition id to spread out exact duplicates, whose relative order does not matter.
    salted_df = docs.select(
        doc_id(), text_or_empty(), F.spark_partition_id().alias("origin")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    ship_library(spark)
    with Workspace(spark) as workspace:
        schema = "task long, number long, file string, n_tokens long, n_documents long"
        window = SlicedWindow([], ["task", "number"])
        shards = window.cut(
            workspace.materialize(sorted_df.mapInArrow(write_partition, schema)),
            workspace,
        )
        shard_offsets = window.running_sum(shards, "end", F.col("n_tokens"))
        first_token = (F.col("end") - F.col("n_tokens")).alias("first_token")
        return store(
            shard_offsets.select("file", first_token, "n_tokens", "n_documents"),
            f"{folder}/manifest",
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    shard_folder = _resolve_shard_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = shard_folder
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_shard(TokenShard(file), entry["first_token"])

    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").repartitionByRange(
        get_shuffle_partitions(spark), "first_token"
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_shard_folder(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return the shard folder's Arrow filesystem and path. Arrow uses the `s3` scheme where Hadoop uses `s3a`."""
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", Location(spark, f"{folder}/shards").uri())
    )


def _write_shard(
    file: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    tokenizer: CachedTokenizer,
    end_id: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write batches until the shard is full or the input ends, and return its token and document counts."""
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size - 1, end_id) <= 0xFFFF else "<u4"
    )
    lengths, doc_ids, n_documents = [], [], 0
    for batch in batches:
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        file.write(token_ids.astype(token_dtype))
        lengths.append(np.diff(offsets))
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        n_documents += len(batch)
        if (
            file.tell() >= shard_tokens * token_dtype.itemsize
            or n_documents >= _MAX_SHARD_DOCUMENTS
        ):
            break

    non_null_ids = np.concatenate(doc_ids)
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    boundaries_offset = file.tell()
    file.write(elias_fano.encode(lengths_to_offsets(np.concatenate(lengths))))
    doc_ids_offset = file.tell()
    file.write(elias_fano.encode((non_null_ids - first_doc_id).view(np.uint64)))
    file.write(
        _FOOTER.pack(
            boundaries_offset,
            doc_ids_offset,
            first_doc_id,
            token_dtype.itemsize,
            _MAGIC,
        )
    )
    return {
        "n_tokens": boundaries_offset // token_dtype.itemsize,
        "n_documents": n_documents,
    }


def _read_shard(shard: TokenShard, first_token: int) -> Iterator[pa.RecordBatch]:
    for doc_slice in slice_by_weight(
        np.diff(shard.offsets(0, len(shard))), _TOKENS_PER_READ
    ):
        offsets = shard.offsets(doc_slice.start, doc_slice.stop)
        token_ids = from_bytes(
            shard.tokens(doc_slice.start, doc_slice.stop).astype("<u4"),
            4 * (offsets - offsets[0]),
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(doc_slice.start, doc_slice.stop),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids.cast(pa.binary()),
            }
        )
