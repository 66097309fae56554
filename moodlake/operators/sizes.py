"""DataFrame size estimates from plan statistics. No job is triggered; a table's estimate is its total file size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the `sizeInBytes` shown by `explain("cost")`, for which PySpark has no public API."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold, so that Spark broadcasts it automatically."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
