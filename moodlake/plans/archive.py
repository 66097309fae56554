"""Bronze archive: deduplicated fetch records, partitioned by fetch date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import parse_iso_timestamp, utc_date
from moodlake.operators.joins import HotKeys, null_safe_join
from moodlake.operators.ranking import top_n_per_group
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.sources.messages import RECORD_FIELDS
from moodlake.sources.stored import StoredTable

# Range bounds are sampled, so partition sizes vary. Targeting half an input split keeps each below a full split.
_RANGES_PER_SPLIT = 2


def archive_bronze(bronze: DataFrame, archive: StoredTable) -> JobReport:
    """Overwrite the archive, keeping the earliest of any rows that differ only in `processed_at`.

    Building Silver from the archive or from Bronze gives the same result. High-volume dates span multiple files.
    """
    ingested = _deduplicate_hot_keys(
        bronze.select(*RECORD_FIELDS, "processed_at")
    ).select("*", _fetch_date())
    # A single shuffle co-locates duplicates and gives each task a contiguous date range to write. The hash lets a
    # hot comment_id span partitions. It only affects partitioning: deduplication compares all record fields.
    partition_keys = ["fetch_date", "comment_id", F.xxhash64(*RECORD_FIELDS)]
    other_fields = [name for name in RECORD_FIELDS if name != "comment_id"]
    partitioned = ingested.repartitionByRange(
        max(1, _RANGES_PER_SPLIT * bronze.rdd.getNumPartitions()), *partition_keys
    )
    deduplicated = top_n_per_group(
        partitioned,
        [*partition_keys, *other_fields],
        [F.asc_nulls_last("processed_at")],
        1,
    ).drop("place")
    written = archive.replace(deduplicated)
    return log_job_report("archive", archive.spec.name, records_written=written.count)


def summarize_archive_by_date(bronze: DataFrame, archive: DataFrame) -> DataFrame:
    """Summarize the archive per `fetch_date` (including null), with the number of Bronze duplicates removed."""
    bronze_counts = bronze.groupBy(_fetch_date()).count()
    archive_stats = archive.groupBy("fetch_date").agg(
        F.count("*").alias("records"),
        F.count_distinct("comment_id").alias("comments"),
        F.min("processed_at").alias("first_landed"),
        F.max("processed_at").alias("last_landed"),
    )
    duplicates_removed = (F.col("count") - F.col("records")).alias("copies_removed")
    summary = null_safe_join(archive_stats, bronze_counts, ["fetch_date"])
    return summary.select(
        "fetch_date",
        "records",
        "comments",
        duplicates_removed,
        "first_landed",
        "last_landed",
    )


def _deduplicate_hot_keys(df: DataFrame) -> DataFrame:
    """Deduplicate only the hot keys, whose duplicates range partitioning cannot split and would cause skew."""
    hot_keys = HotKeys.of(df, ["comment_id", "fetched_at"])
    if hot_keys.is_empty():
        return df
    is_hot = hot_keys.pieces() > 1
    deduplicated = (
        df.filter(is_hot)
        .groupBy(RECORD_FIELDS)
        .agg(F.min("processed_at").alias("processed_at"))
    )
    return df.filter(~is_hot).unionByName(deduplicated)


def _fetch_date() -> Column:
    return utc_date(parse_iso_timestamp(F.col("fetched_at"))).alias("fetch_date")
