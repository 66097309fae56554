"""Per-group ranking operators: max row, top N and weighted mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys and `order_by` columns of each group's max row (nulls lowest), plus any `aggregates`.

    Both code paths reduce each group map-side before the shuffle, regardless of how many duplicates it has. The
    sort-based path is faster but cannot compute aggregates.
    """
    if not aggregates:
        return top_n_per_group(
            df.select(*keys, *order_by), keys, [F.desc(name) for name in order_by], 1
        ).drop("place")
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *aggregates
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    For `n` up to 1,000, Spark pushes the filter down as a group limit before the shuffle, so a large group
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def weighted_mode(value: Column, count: Column) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    candidate = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]
