"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from moodlake.operators.joins import (
    lookup_join,
    many_to_many_join,
    null_safe_join,
    null_safe_anti_join,
    star_join,
)
from moodlake.operators.sizes import fits_broadcast
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows


def make_skewed_df(spark, num_rows, id_column):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(num_rows).select(key.alias("key"), row_id.alias(id_column))


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def many_partitions(configure, without_broadcast):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, without_broadcast, how):
    skewed_df = make_skewed_df(spark, 20_000, "id")
    lookup_df = spark.range(600).select((F.col("id") % 500).alias("key"), -F.col("id"))
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_hot_and_null_keys(spark, many_partitions):
    skewed_df = make_skewed_df(spark, 200_000, "id")
    lookup_df = spark.range(1000).toDF("key")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(lookup_join(skewed_df, lookup_df, ["key"], ["id"]))
        < 3 / 32
    )


def test_star_join_distributes_hot_keys_in_every_join_column(spark, many_partitions):
    skewed_df = make_skewed_df(spark, 200_000, "id").withColumn(
        "other", F.least(F.col("id") % 2000, F.lit(999))
    )
    lookups = {
        join_key: spark.range(1000).selectExpr(
            f"id AS {join_key}", f"-id AS of_{join_key}"
        )
        for join_key in ("key", "other")
    }
    for ordered_lookups in (lookups, dict(reversed(lookups.items()))):
        joined_df = star_join(skewed_df, ordered_lookups, ["id"])
        assert get_max_partition_fraction(joined_df) < 4 / 32
        assert (
            joined_df.filter("of_key <=> -key AND of_other = -other").count() == 200_000
        )


def test_lookup_join_broadcasts_only_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    small_df = spark.range(1000).toDF("key")
    large_df = spark.range(2000).toDF("key")
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "Exchange hashpartitioning" not in get_query_plan(
        lookup_join(make_skewed_df(spark, 9000, "id"), small_df, ["key"], ["id"])
    )
    assert "SortMergeJoin" in get_query_plan(
        lookup_join(make_skewed_df(spark, 9000, "id"), large_df, ["key"], ["id"])
    )


@pytest.mark.parametrize("sizes", [(3000, 60), (60, 3000)])
def test_many_to_many_join_balances_output_partitions(spark, many_partitions, sizes):
    left_df = make_skewed_df(spark, sizes[0], "left_id")
    right_df = make_skewed_df(spark, sizes[1], "right_id")
    joined_df = many_to_many_join(left_df, right_df, ["key"], ["left_id"], ["right_id"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 4 / 32


def test_high_fanout_join_of_broadcastable_inputs_avoids_skew(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    left_df, right_df = (
        spark.range(2000, numPartitions=1).select(
            F.lit(7).alias("key"), F.col("id").alias(id_column)
        )
        for id_column in "ab"
    )
    assert fits_broadcast(left_df) and fits_broadcast(right_df)
    joined_df = many_to_many_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert joined_df.count() == 4_000_000
    assert get_max_partition_fraction(joined_df) < 4 / 32


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    right_df = make_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
    assert collect_sorted_rows(null_safe_anti_join(left_df, right_df, ["key"])) == [
        ("",)
    ]
