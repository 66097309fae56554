"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.operators.joins import lookup_join

# Words are separated by ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Computed keys must match the type of stored keys, including nullability, or a join would add a cast and a shuffle.
_KEY_TYPE = "struct<id: struct<is_null: boolean, value: long>, fingerprint: long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/documents.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def nulls_last(value: Column) -> Column:
    """Wrap `value` in a non-null struct that gives null-safe equality and sorts nulls last."""
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Build a row key that handles null or duplicate IDs. Keys sort by `id`, and identical rows share a key."""
    values = [column(name).cast("string") for name in docs.columns]
    fingerprint = F.xxhash64(*values, *[value.isNull() for value in values])
    return F.struct(nulls_last(doc_id()), fingerprint).cast(_KEY_TYPE).alias("key")


def distinct_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each distinct document as a `row` struct with its `key`. Joining on the key needs no further shuffle."""
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # Select the key last, or the optimizer would rewrite it for every subset of the columns selected after it.
    keyed = docs.select(F.struct("*").alias("row"), row_key(docs))
    return keyed.withColumn("copy", row_num).filter(F.col("copy") == 1).drop("copy")


def join_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each row of `keys` to its document as a `row` struct. `key` must be unique in `keys`."""
    return distinct_rows_with_key(docs).join(keys, "key")


def lookup_join_with_duplicates(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Run `lookup_join` on input that may contain exact duplicates, salting by partition ID to distinguish them."""
    return lookup_join(df, lookup, [key], [salt_by, F.spark_partition_id()], how)
