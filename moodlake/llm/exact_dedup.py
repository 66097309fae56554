"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot affect the result.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. Range partitioning
with sampled boundaries co-locates duplicates, Spark's external sort makes them adjacent, and a window compares each
full text with the previous one to find where a run of duplicates ends. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodlake.llm.documents import (
    collapse_whitespace,
    row_key,
    join_documents_by_key,
    text_or_empty,
)
from moodlake.llm.workspace import store
from moodlake.operators.joins import HotKeys

# Spark collects sampled sort keys on the driver to choose range boundaries, so keys must be short. Each key is a
# prefix of the text followed by a hash of the full text, which separates texts that share a prefix.
_SPLITTER_BYTES = 16
_RUN_KEY = ["text_sha256", "salt", "run_head"]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each input row.

    Exactly one row per duplicate group is marked `kept`, even if rows are identical. It has the group's smallest ID,
    reported as `keep_id`. A null ID is chosen only if the group has no other. Null and empty texts are treated as
    equal, while whitespace-only text is normalised to a single space.
    """
    flagged = _verdicts(docs)
    return flagged.select(
        F.col("key.id.value").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns and the original text."""
    return join_documents_by_key(
        docs, _verdicts(docs).filter("kept").select("key")
    ).select("row.*")


def _verdicts(docs: DataFrame) -> DataFrame:
    runs = store(_assign_sorted_runs(docs))
    # Only the first row of each run in a salted group retains its text. There are at most eight such rows per
    # shuffle partition, which bounds the size of both the window and the broadcast.
    salted_run_heads = runs.filter(F.col("split_text").isNotNull())
    group_window = _unbounded_window(Window.partitionBy("split_text"))
    merged_runs = salted_run_heads.select(
        *_RUN_KEY,
        F.first("key").over(group_window).alias("group_head"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (F.first("salt").over(group_window) == F.col("salt")).alias("is_first_run"),
    )
    return runs.join(F.broadcast(merged_runs), _RUN_KEY, "left").select(
        "key",
        F.coalesce("group_head", "run_head")["id"]["value"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("opens_run") & F.coalesce("is_first_run", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _assign_sorted_runs(docs: DataFrame) -> DataFrame:
    """Assign each row to a run of identical texts. Groups too large for one task are salted into several runs."""
    texts = docs.select(
        row_key(docs),
        collapse_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    texts = texts.withColumns(
        {
            "opening": F.substring("content", 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    hot_keys = HotKeys.of(texts, ["hash"])
    salted = hot_keys.spread(texts, ["key", F.spark_partition_id()]).withColumnRenamed(
        hot_keys.salt, "salt"
    )

    partition_cols = ["opening", "hash", "salt"]
    run_window = Window.partitionBy(*partition_cols, "content")
    with_runs = salted.repartitionByRange(*partition_cols).withColumns(
        {
            "opens_run": F.row_number().over(run_window.orderBy("key", "salt")) == 1,
            "run_head": F.first("key").over(_unbounded_window(run_window)),
            "run_size": F.count("*").over(_unbounded_window(run_window)),
        }
    )
    split_text = F.when(F.col("opens_run") & (hot_keys.pieces() > 1), F.col("content"))
    derived_cols = {"text_sha256": F.sha2("content", 256), "split_text": split_text}
    return with_runs.withColumns(derived_cols).select(
        "key", *_RUN_KEY, "run_size", "opens_run", "split_text"
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.orderBy("key", "salt").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
