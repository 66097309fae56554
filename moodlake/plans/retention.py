"""Data retention: purge comments not fetched within the retention period, and recompute the affected aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import run_timestamp
from moodlake.operators.joins import null_safe_join
from moodlake.plans.daily import DAY_KEY, add_date_and_text_length, daily_measure_aggs
from moodlake.plans.dimensions import author_total_aggs
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.plans.warehouse import Warehouse
from moodlake.session import run_concurrently
from moodlake.sources.stored import DELETED, StoredTable


def get_purge_targets(warehouse: Warehouse) -> list[StoredTable]:
    return [warehouse.silver, *warehouse.star().tables(), warehouse.daily]


def purge_comments(
    warehouse: Warehouse, cut_off: datetime, run_time: datetime | None = None
) -> JobReport:
    """Delete the comments last fetched before `cut_off` from Silver, the star schema and the daily table.

    Only affected rows are written, and surrogate keys are preserved. All changes are derived from Silver, which is
    updated last, so an interrupted purge is safe to rerun. Bronze and superseded folders are not modified.
    """
    silver = warehouse.silver.read()
    star = warehouse.star()
    comments = add_date_and_text_length(silver).withColumn(
        "expired", (F.col("fetched_at") < cut_off).eqNullSafe(True)
    )
    comments = comments.withColumnsRenamed(
        {"published_at": "time_value", "author": "author_name"}
    )
    expired = silver.filter(F.col("fetched_at") < cut_off).select(
        "comment_id", F.lit(True).alias(DELETED)
    )
    if expired.isEmpty():
        return log_job_report("purge", comments_deleted=0)

    daily_changes = _recompute_affected_groups(
        comments, DAY_KEY, daily_measure_aggs()
    ).withColumn("created_at", run_timestamp(run_time))
    author_changes = _recompute_affected_groups(
        comments, ["author_name"], author_total_aggs()
    )
    time_deletes, video_deletes = (
        _recompute_affected_groups(comments, [name], []).filter(DELETED)
        for name in ("time_value", "video_id")
    )
    # Delete facts before their dimension rows, so that readers never see a dangling foreign key.
    _merge_changes(star.facts, expired, ["comment_id"])
    run_concurrently(
        warehouse.spark,
        [
            lambda: _merge_changes(warehouse.daily, daily_changes, DAY_KEY),
            lambda: _merge_changes(star.authors, author_changes, ["author_name"]),
            lambda: _merge_changes(star.times, time_deletes, ["time_value"]),
            lambda: _merge_changes(star.videos, video_deletes, ["video_id"]),
        ],
    )
    write_result = warehouse.silver.merge(
        silver.limit(0).unionByName(expired, allowMissingColumns=True)
    )
    return log_job_report(
        "purge",
        *[table.spec.name for table in get_purge_targets(warehouse)],
        comments_deleted=write_result.count,
    )


def _recompute_affected_groups(
    comments: DataFrame, group_cols: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Re-aggregate groups with expired comments over their remaining ones, or mark them deleted if none remain."""
    totals_by_expiry = comments.groupBy(*group_cols, "expired").agg(
        F.count("*").alias("_size"), *aggs
    )
    retained_aggs = [
        F.max(F.when(~F.col("expired"), F.col(name))).alias(name)
        for name in totals_by_expiry.columns[len(group_cols) + 2 :]
    ]
    expiry_flags = [
        F.bool_or("expired").alias("lost"),
        F.bool_and("expired").alias(DELETED),
    ]
    return (
        totals_by_expiry.groupBy(*group_cols)
        .agg(*expiry_flags, *retained_aggs)
        .filter("lost")
        .drop("lost")
    )


def _merge_changes(
    table: StoredTable, changes: DataFrame, join_keys: Sequence[str]
) -> None:
    """Merge changes into the matching stored rows. Deletes are written as tombstones containing only the key."""
    if table.exists():
        stored = table.read()
        matched = null_safe_join(
            stored.select(*dict.fromkeys([*table.spec.key, *join_keys])),
            changes,
            join_keys,
            "inner",
        )
        updates = stored.limit(0).unionByName(matched, allowMissingColumns=True)
        value_cols = [name for name in table.spec.columns if name not in table.spec.key]
        table.merge(
            updates.withColumns(
                {name: F.when(~F.col(DELETED), F.col(name)) for name in value_cols}
            )
        )


def summarize_purge(
    tables: Sequence[StoredTable], earlier: Sequence[DataFrame]
) -> DataFrame:
    """Compare each table with its earlier snapshot by row count and, where the table has them, comment totals."""
    return reduce(DataFrame.union, map(_summarize_table_changes, tables, earlier))


def _summarize_table_changes(table: StoredTable, earlier: DataFrame) -> DataFrame:
    key_cols = list(table.spec.key)
    has_totals = "total_comments" in table.spec.columns
    if has_totals:
        before, after = (
            df.select(*key_cols, "total_comments")
            for df in (earlier, table.read_or_empty())
        )
        comparison = before.toDF(*key_cols, "before").join(
            after.toDF(*key_cols, "after"), key_cols, "left"
        )
    else:
        before, after = (df.select(F.lit(1)) for df in (earlier, table.read_or_empty()))
        comparison = before.toDF("before").unionByName(
            after.toDF("after"), allowMissingColumns=True
        )
    return comparison.agg(
        F.lit(table.spec.name).alias("table_name"),
        F.count("before").alias("rows_before"),
        (F.count("before") - F.count("after")).alias("rows_deleted"),
        F.count("after").alias("rows_after"),
        F.when(F.lit(has_totals), F.count_if(F.col("after") != F.col("before"))).alias(
            "rows_corrected"
        ),
        F.when(F.lit(has_totals), F.zeroifnull(F.sum("after"))).alias("comments_after"),
    )
