"""Exact integer percentiles that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.numbers import floor_div

# Each band is a bucket of 2^12 consecutive values.
_BAND_BITS = 12


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles and any additional `sums` for each group.

    `histogram` has one row per group and value, with its `count`. Rows with a null key or value are ignored.
    Per-band counts locate the band containing each target rank, and only those bands are scanned value by value.
    """
    sums = sums or {}
    banded = histogram.withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    # The join below infers this filter on one side. Applying it to both lets them reuse the histogram's shuffle.
    banded = banded.filter(
        reduce(and_, [F.col(name).isNotNull() for name in (*keys, value_col, "_band")])
    )
    group_window = Window.partitionBy(*keys)
    bands = (
        banded.groupBy(*keys, "_band")
        .agg(
            F.sum("count").alias("_band_size"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
        .withColumns(
            {
                "_size": F.sum("_band_size").over(group_window),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .withColumn(
            "_before",
            F.sum("_band_size").over(group_window.orderBy("_band"))
            - F.col("_band_size"),
        )
    )

    def contains_percentile(percent: int, size_col: str) -> Column:
        rank = floor_div(F.col("_size") * percent + 99, 100)
        return rank.between(F.col("_before") + 1, F.col("_before") + F.col(size_col))

    target_bands = bands.filter(
        reduce(
            or_,
            [
                contains_percentile(percent, "_band_size")
                for percent in percents.values()
            ],
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_aggs = [
        F.min(F.when(contains_percentile(percent, "count"), F.col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        banded.join(target_bands, [*keys, "_band"])
        .withColumn(
            "_before",
            F.col("_before") + F.sum("count").over(band_window) - F.col("count"),
        )
        .groupBy(*keys, *sums)
        .agg(*percentile_aggs)
    )
