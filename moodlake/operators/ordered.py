"""Window functions that scale to groups of any size, up to a whole table.

A standard window sorts each group in a single task. Here the rows are first range-partitioned into evenly sized
slices, so a large group spans many slices. Each slice is processed independently, and only one summary row per
slice is carried over to the group's next slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.joins import null_safe_join
from moodlake.sources.scratch import ScratchSpace, materialize

SLICE_COLUMN = "_slice"


class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by `order_by`, which must be unique within each group.

    Call `cut` first and pass its result to the other methods. The result may be filtered or given extra columns.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._rows = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
        self._slices = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        self._rows_so_far = self._rows.rowsBetween(Window.unboundedPreceding, 0)
        self._earlier_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)

    def cut(self, df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
        """Range-partition `df` into numbered slices and materialize it, since each scan would resample the bounds."""
        sliced = df.repartitionByRange(*self._keys, *self._order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        return scratch.materialize(sliced) if scratch else materialize(sliced)

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of `value` up to and including each row."""
        return self._scan(
            df.withColumn(output_col, F.sum(value).over(self._rows_so_far)),
            output_col,
            summaries=self._summarize(df, F.sum(value)),
            carry=F.sum("_summary").over(self._earlier_slices),
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(df, output_col, F.lit(1))

    def last_known(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null `value` up to and including each row (forward fill)."""
        return self._scan(
            df.withColumn(
                output_col, F.last(value, ignorenulls=True).over(self._rows_so_far)
            ),
            output_col,
            summaries=self._summarize(
                df, F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
            ),
            carry=F.last("_summary", ignorenulls=True).over(self._earlier_slices),
            combine=F.coalesce,
        )

    def lag(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's `value`, which must not be null; a group's first row gets null."""
        return self._scan(
            df.withColumn(output_col, F.lag(value).over(self._rows)),
            output_col,
            summaries=self._summarize(df, F.max_by(value, F.struct(*self._order))),
            carry=F.lag("_summary").over(self._slices),
            combine=F.coalesce,
        )

    def lead(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's `value`, which must not be null; a group's last row gets null."""
        return self._scan(
            df.withColumn(output_col, F.lead(value).over(self._rows)),
            output_col,
            summaries=self._summarize(df, F.min_by(value, F.struct(*self._order))),
            carry=F.lead("_summary").over(self._slices),
            combine=F.coalesce,
        )

    def _summarize(self, df: DataFrame, aggregate: Column) -> DataFrame:
        return df.groupBy(*self._keys, SLICE_COLUMN).agg(aggregate.alias("_summary"))

    def _scan(
        self,
        partial_results: DataFrame,
        output_col: str,
        summaries: DataFrame,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        # Only groups that cross a slice boundary have a carry-over value, and at most one group crosses each
        # boundary, so the broadcast has fewer rows than there are slices.
        carry_over = summaries.select(
            *self._keys, SLICE_COLUMN, carry.alias("_carried")
        ).filter(F.col("_carried").isNotNull())
        joined = null_safe_join(
            partial_results, F.broadcast(carry_over), [*self._keys, SLICE_COLUMN]
        )
        return joined.withColumn(
            output_col, combine(F.col(output_col), F.col("_carried"))
        ).drop("_carried")


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers across the whole table, sorted by `order_by`, which must be unique."""
    window = SlicedWindow([], order_by)
    return window.row_number(window.cut(df, scratch), output_col).drop(SLICE_COLUMN)


def descending_ranks(df: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Return each distinct number in `value_col` with its rank: 1 plus the count of rows with a greater value."""
    window = SlicedWindow([], ["_negated"])
    value_counts = window.cut(
        df.groupBy(value_col).count().withColumn("_negated", -F.col(value_col))
    )
    cumulative_counts = window.running_sum(value_counts, "_at_least", F.col("count"))
    return cumulative_counts.select(
        value_col, (F.col("_at_least") - F.col("count") + 1).alias(output_col)
    )
