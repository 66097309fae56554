"""Surrogate key generation and validation of key and column width constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.schemas import TableSpec

# Existing keys are aggregated into 1,024 blocks to find an unused range for new keys.
_KEY_LIMIT = 2**63
_BLOCK_BITS = 53


def with_surrogate_key(
    df: DataFrame, key_col: str, *order_by: Column | str, first: int = 0
) -> DataFrame:
    """Add a unique, non-consecutive key from `first` upwards, increasing in `order_by` order if given.

    Keys are generated per task and may change if a task is retried. Apply this as the last step before writing,
    and only reference the written keys from other tables.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.withColumn(key_col, F.monotonically_increasing_id() + first)


def fill_missing_keys(df: DataFrame, key_col: str, existing: DataFrame) -> DataFrame:
    """Replace null keys with surrogate keys not used in `existing`. See `with_surrogate_key` for caveats."""
    with_candidate_keys = with_surrogate_key(
        df, "_unused", first=next_free_key(existing, key_col)
    )
    return with_candidate_keys.withColumn(key_col, F.coalesce(key_col, "_unused")).drop(
        "_unused"
    )


def next_free_key(df: DataFrame, key_col: str) -> int:
    """Return the start of the largest unused key range: the maximum key plus 1, unless that is near the limit."""
    blocks = (
        df.filter(F.col(key_col) >= 0)
        .groupBy(F.shiftright(key_col, _BLOCK_BITS))
        .agg(F.min(key_col), F.max(key_col))
    )
    used_ranges = sorted(blocks.collect())
    gap_starts = [0, *(high + 1 for _, _, high in used_ranges)]
    gap_ends = [*(low for _, low, _ in used_ranges), _KEY_LIMIT]
    return max(zip(gap_starts, gap_ends), key=lambda gap: gap[1] - gap[0])[0]


def has_null_key(spec: TableSpec) -> Column:
    return reduce(or_, [F.col(name).isNull() for name in spec.key])


def exceeds_column_width(spec: TableSpec) -> Column:
    """Return whether any value exceeds its column's declared width. The result is never null."""
    too_long = [F.length(name) > width for name, width in spec.widths.items()]
    return F.coalesce(reduce(or_, too_long, F.lit(False)), F.lit(False))


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a single-row summary of null keys, duplicate keys and column width violations."""
    key_counts = df.groupBy(*spec.key).agg(
        F.count("*").alias("held"), F.count_if(exceeds_column_width(spec)).alias("long")
    )
    row_count = F.col("held")
    is_null_key = has_null_key(spec)

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return key_counts.agg(
        F.lit(spec.name).alias("table_name"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(F.when(is_null_key, row_count)).alias("null_key_rows"),
        F.count_if(~is_null_key & (row_count > 1)).alias("repeated_keys"),
        sum_or_zero(F.when(~is_null_key, row_count - 1)).alias("surplus_rows"),
        sum_or_zero(F.col("long")).alias("too_long_rows"),
    )
