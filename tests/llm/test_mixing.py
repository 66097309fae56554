from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlake.llm.mixing import mix_documents, plan_mix
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force


def make_corpus(spark, counts):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return make_df(spark, rows, "doc_id long, text string, source string")


def count_rows_by_source(df):
    return dict(df.groupBy("source").count().collect())


def test_redistributes_excess_over_epoch_cap_to_other_sources(spark):
    docs = make_corpus(spark, {"a": 100, "B": 485, "c": 5, None: 10})
    assert count_rows_by_source(mix_documents(docs, [1, 2, 3])) == {
        "B": 255,
        "a": 300,
        "c": 15,
        None: 30,
    }


def test_applies_named_weights_with_reduced_budget(spark):
    docs = make_corpus(spark, {"a": 100, "b": 100, "c": 100, None: 100})
    assert count_rows_by_source(
        mix_documents(docs, {"a": 3, None: 1, "z": 9}, budget=0.2)
    ) == {"a": 60, None: 20}


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = make_corpus(spark, {"a": 7, "b": 3})
    assert count_rows_by_source(mix_documents(docs, [1], budget=9, max_epochs=2)) == {
        "a": 14,
        "b": 6,
    }


def test_every_prefix_of_the_mix_has_the_target_proportions(spark, many_partitions):
    mixed_df = mix_documents(
        make_corpus(spark, {"a": 250, "b": 150}), {"a": 1, "b": 3}, position="at"
    )
    rows = mixed_df.orderBy("at").collect()
    assert [row.at for row in rows] == list(range(0, 4000, 10))
    for length in range(1, 401):
        assert abs(sum(row.source == "a" for row in rows[:length]) - length / 4) <= 1
    source_b_ids = [row.doc_id for row in rows if row.source == "b"]
    assert (
        sorted(source_b_ids[:150])
        == sorted(source_b_ids[150:])
        == list(range(250, 400))
    )
    assert source_b_ids[:150] not in (source_b_ids[150:], sorted(source_b_ids[:150]))


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, configure):
    docs = make_corpus(spark, {"a": 200, "b": 70})
    baseline = collect_sorted_rows(plan_mix(docs, [1, 2]))
    assert baseline != collect_sorted_rows(plan_mix(docs, [1, 2], seed=1))
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert baseline == collect_sorted_rows(
        plan_mix(docs.repartition(5).withColumn("other", F.lit(1)), [1, 2])
    )


def test_targets_match_brute_force_with_many_capped_sources(spark, many_partitions):
    counts = {f"s{i:03d}": 1 + i % 4 + 900 * (i == 7) for i in range(120)}
    weights = {source: 1 + i % 3 for i, source in enumerate(counts)}
    docs = make_corpus(spark, counts)
    targets = dict(
        plan_mix(docs, [1, 2, 3])
        .join(docs, "doc_id")
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        brute_force.compute_mix_targets(
            {name: 10 * n for name, n in counts.items()}, weights
        )
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, many_partitions):
    rows = [(max(i, 3000), "word " * 10, "a") for i in range(6000)]
    mixed_df = mix_documents(
        make_df(spark, rows, "doc_id long, text string, source string"), [1]
    )
    assignments = mixed_df.select("doc_id", F.spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for doc_id, partition_id in assignments if doc_id == 3000
    )
    assert (
        len(assignments) == 6000
        and partition_counts.total() == 3001
        and max(partition_counts.values()) < 1000
    )


def test_corpus_without_words_produces_empty_mix(spark):
    docs = make_df(
        spark,
        [(1, None, "a"), (2, " ", None)],
        "doc_id long, text string, source string",
    )
    assert collect_sorted_rows(plan_mix(docs, [1])) == [
        (1, 0, 0, 0.0, 0, []),
        (2, 0, 0, 0.0, 0, []),
    ]
