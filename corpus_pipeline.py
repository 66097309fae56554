"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. See the operators' docstrings for how nulls, empty texts and duplicate rows are
handled; every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.documents import read_documents
from moodlake.llm.exact_dedup import drop_exact_duplicates
from moodlake.llm.mixing import mix_documents
from moodlake.llm.near_dedup import drop_near_duplicates
from moodlake.llm.quality import clean_documents
from moodlake.llm.queries import SOURCE_WEIGHTS, packed_tokens
from moodlake.llm.workspace import Workspace, store
from moodlake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have no text, and remove failing lines from the rest."""
    cleaned_df = clean_documents(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero to three times and keeps its original id."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated documents, into sequences.

    Returns one row per chunk with its token `ids`. Use `assemble_sequences` to get one padded row per sequence.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in upstream_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input).write.parquet(options.output)
