"""Check sliced windows, ranking and percentiles against native Spark windows and Python sorting."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodlake.operators.ordered import (
    SLICE_COLUMN,
    SlicedWindow,
    descending_ranks,
    number_rows,
)
from moodlake.operators.quantiles import exact_percentiles
from moodlake.operators.ranking import weighted_mode, top_n_per_group, max_row_per_group
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture
def events(spark, configure):
    """Return skewed rows in which key 0 and the null key each span several of the 16 slices."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = F.col("id")
    group_key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 7)
    return spark.range(2000).select(
        group_key.alias("key"),
        row_id.alias("at"),
        F.when(row_id % 700 == 300, row_id).alias("rare"),
    )


def test_sliced_windows_match_native_windows(events):
    window = SlicedWindow(["key"], ["at"])
    order_col = F.col("at")
    sliced_df = window.cut(events)
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE_COLUMN).count().collect()) < 250
    )

    native_window = Window.partitionBy("key").orderBy("at")
    for actual_df, expected_expr in [
        (window.row_number(sliced_df, "result"), F.row_number()),
        (window.running_sum(sliced_df, "result", order_col), F.sum(order_col)),
        (window.lag(sliced_df, "result", order_col), F.lag(order_col)),
        (window.lead(sliced_df, "result", order_col), F.lead(order_col)),
        (
            window.last_known(sliced_df, "result", F.col("rare")),
            F.last("rare", ignorenulls=True),
        ),
    ]:
        assert_same_rows(
            actual_df.drop(SLICE_COLUMN),
            events.withColumn("result", expected_expr.over(native_window)),
        )


def test_global_row_numbers_have_no_gaps(events):
    numbered_df = number_rows(events, "place", ["key", "at"]).select(
        "key", "at", "place"
    )
    assert [
        row_number for _, _, row_number in collect_sorted_rows(numbered_df)
    ] == list(range(1, 2001))


def test_ties_share_a_rank(events):
    values_df = events.select((F.col("at") % 40 / 8).alias("value"))
    expected_df = values_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    ).distinct()
    assert_same_rows(descending_ranks(values_df, "rank", "value"), expected_df)


def test_max_row_per_group_is_consistent_with_and_without_aggregates(spark):
    rows = [
        (1, None, "z"),
        (1, 0.5, None),
        (1, 0.5, "a"),
        (2, math.nan, "a"),
        (2, math.inf, "b"),
        (None, None, None),
    ]
    scores_df = make_df(spark, rows, "key int, score double, label string")
    max_rows_df = max_row_per_group(scores_df, ["key"], ["score", "label"])
    with_counts_df = max_row_per_group(
        scores_df, ["key"], ["score", "label"], F.count("*").alias("rows")
    )
    assert collect_sorted_rows(with_counts_df.drop("score")) == [
        (None, None, 1),
        (1, "a", 3),
        (2, "a", 2),
    ]
    assert_same_rows(max_rows_df, with_counts_df.drop("rows"))


def test_top_n_per_group_applies_partial_limit_before_shuffle(events):
    top_df = top_n_per_group(events, ["key"], [F.desc("at")], 2)
    assert collect_sorted_rows(top_df.filter("key = 0").select("place", "at")) == [
        (1, 1998),
        (2, 1996),
    ]
    assert "Partial" in get_query_plan(top_df).partition("Exchange")[2]


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = make_df(
        spark, [(None, 9), ("b", 3), ("a", 3), ("A", 2)], "value string, count long"
    )
    assert collect_sorted_rows(
        counts_df.agg(weighted_mode(F.col("value"), F.col("count")))
    ) == [("a",)]


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "one": [5],
        "tied": [7] * 50 + [-7] * 50,
        "wide": [int(rng.gauss(0, 10 ** rng.randrange(7))) for _ in range(3001)],
    }
    histogram = [
        (name, value, count)
        for name, values in groups.items()
        for value, count in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    histogram_df = make_df(spark, histogram, "name string, value long, count long")
    assert collect_sorted_rows(
        exact_percentiles(histogram_df, ["name"], "value", percentiles)
    ) == [
        (
            name,
            *[
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for name, values in groups.items()
    ]
