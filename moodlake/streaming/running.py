"""Helpers for starting checkpointed streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodlake.sources.scratch import ScratchSpace
from moodlake.sources.tables import create_empty_df


def create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to, and resumes from, `checkpoint_dir`.

    `every` is the trigger interval, such as "1 minute". If it is None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch of new rows and a batch label that is stable across replays.

    The batch is first materialized in the shared directory. It can then be reused without rereading the source,
    and Spark has the size statistics to decide whether to broadcast it in joins with the stored tables.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so add the query ID, which is stored in the checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ScratchSpace(spark) as scratch:
            process_batch(scratch.materialize(batch_df), f"{query_id}-{batch_id}")

    return (
        create_stream_writer(stream, checkpoint_dir, every)
        .foreachBatch(materialize_and_process)
        .start()
    )


def for_each_update(
    aggregates: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with the aggregate rows updated by each micro-batch. It must read them exactly once.

    Even a small update has one partition per state store, so the rows are rebalanced first.
    """
    spark = aggregates.sparkSession

    def rebalance_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Rebalancing needs AQE, which is disabled in the stream's session. The union moves the rows to the caller's session.
        process_batch(
            create_empty_df(spark, batch_df.schema.toNullable())
            .union(batch_df)
            .hint("rebalance")
        )

    return (
        create_stream_writer(aggregates, checkpoint_dir, every)
        .outputMode("update")
        .foreachBatch(rebalance_and_process)
        .start()
    )


def get_bounds(df: DataFrame, lower: Column, upper: Column) -> tuple[Column, Column]:
    """Return the minimum of `lower` and the maximum of `upper` as literals that a scan can use for data skipping."""
    min_value, max_value = df.agg(F.min(lower), F.max(upper)).first()
    return F.lit(min_value).cast("long"), F.lit(max_value).cast("long")


def get_time_bounds(
    df: DataFrame, timestamp_col: str, before: int = 0, after: int = 0
) -> tuple[Column, Column]:
    """Apply `get_bounds` to a timestamp column, widening the range by `before` and `after` microseconds."""
    min_micros, max_micros = get_bounds(
        df, F.unix_micros(timestamp_col) - before, F.unix_micros(timestamp_col) + after
    )
    return F.timestamp_micros(min_micros), F.timestamp_micros(max_micros)
