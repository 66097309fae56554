"""Queries that run the corpus operators with production settings on the `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.documents import collapse_whitespace, read_documents
from moodlake.llm.exact_dedup import find_exact_duplicates
from moodlake.llm.language_id import fit_language_model, identify_languages
from moodlake.llm.line_dedup import remove_boilerplate_lines
from moodlake.llm.mixing import plan_mix
from moodlake.llm.near_dedup import find_near_duplicates
from moodlake.llm.packing import chunk_documents, pack_chunks
from moodlake.llm.quality import assess_quality
from moodlake.llm.substring_dedup import remove_repeated_spans
from moodlake.llm.token_counts import count_tokens
from moodlake.llm.token_files import read_token_files, write_token_files
from moodlake.llm.tokenizing import tokenizer_path
from moodlake.sources.scratch import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
REPEAT_WINDOW = 35
SEQUENCE_LENGTH = 2048
PACKED_END_ID = 1
FILE_END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return a digest of each document's remaining words."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir), REPEAT_WINDOW)
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the position of each chunk."""
    chunks = _pieces(read_documents(spark, data_dir))
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunk_metadata, SEQUENCE_LENGTH)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Pack the given documents and return each chunk with its token `ids` and their checksum."""
    packed = pack_chunks(_pieces(docs), SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _pieces(docs: DataFrame) -> DataFrame:
    return chunk_documents(
        docs, tokenizer_path(WORD_TOKENIZER), PACKED_END_ID, SEQUENCE_LENGTH
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through binary token files and return each document's offset and checksum."""
    folder = new_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        folder,
        tokenizer_path(BYTE_TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out of training to evaluate accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 75 percent of their five-word shingles and select one to retain per cluster."""
    return find_near_duplicates(read_documents(spark, data_dir))


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-quality lines and flag whether each document passes the quality rules."""
    return assess_quality(read_documents(spark, data_dir))


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    return remove_boilerplate_lines(read_documents(spark, data_dir))
