from pyspark.sql import functions as F

from moodlake.llm import exact_dedup
from moodlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.building import make_df
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpora import make_documents_df


def collect_dedup_results(docs):
    return collect_sorted_rows(find_exact_duplicates(docs).drop("text_sha256"))


def make_skewed_corpus(spark, doc_id=None):
    """Build a corpus where a third of the rows have the same text and all texts share a prefix."""
    row_id = F.col("id")
    text = F.concat(
        F.lit("An opening longer than any splitter. "),
        F.when(row_id % 3 == 1, 1).otherwise(row_id),
    )
    df = spark.range(30_000, numPartitions=24).select(
        row_id if doc_id is None else doc_id, text
    )
    return df.toDF("doc_id", "text")


def test_normalises_only_ascii_whitespace_runs(spark):
    docs = make_documents_df(
        spark, ["a b", "a \t\r\n b", "a\nb", " a b", "A b", "a\xa0b", None, "", "\n\n"]
    )
    assert [keep_id for _, keep_id, _, _ in collect_dedup_results(docs)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b"), (7, "c")]
    docs = make_df(spark, rows, "doc_id int, text string")
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        (None, "b"),
        (7, "a"),
        (7, "c"),
    ]
    assert collect_dedup_results(docs) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 7, 3, False),
        (7, 7, 1, True),
        (7, 7, 3, False),
        (7, 7, 3, True),
    ]


def test_skewed_group_is_sorted_across_partitions_but_remains_one_group(
    spark, many_partitions
):
    runs_df = exact_dedup._assign_sorted_runs(make_skewed_corpus(spark))
    assert (
        max(
            size
            for _, size in runs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 30_000 / 6
    )
    duplicates_df = find_exact_duplicates(make_skewed_corpus(spark)).filter(
        "group_size > 1"
    )
    assert collect_sorted_rows(
        duplicates_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (1, 10_000, False, 9_999),
        (1, 10_000, True, 1),
    ]


def test_keeps_one_copy_of_heavily_duplicated_row(spark, many_partitions):
    assert (
        find_exact_duplicates(make_skewed_corpus(spark, F.lit(5)))
        .filter("kept")
        .count()
        == 20_001
    )


def test_sorted_runs_use_one_range_shuffle_and_no_python_udfs(spark):
    plan = get_query_plan(exact_dedup._assign_sorted_runs(make_skewed_corpus(spark)))
    assert plan.count("Exchange rangepartitioning") == 1
    assert (
        "hashpartitioning" not in plan and "Python" not in plan and "Arrow" not in plan
    )
