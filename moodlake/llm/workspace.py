"""Intermediate tables for jobs that shuffle a large part of the corpus at each step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from moodlake.sources.scratch import ScratchSpace, new_result_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to `path` as Parquet and return a DataFrame that reads it back.

    `path` defaults to a location in the shared directory that is kept until the application ends.

    Shuffle files are not needed after the write, so Spark is configured to delete them immediately instead of at
    the next garbage collection. Peak disk usage is then that of the largest step rather than all steps combined.
    """
    spark = df.sparkSession
    path = path or new_result_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Workspace(ScratchSpace):
    """Scratch space for temporary tables written by `store`, scoped to a `with` block."""

    def materialize(self, df: DataFrame) -> DataFrame:
        return store(df, f"{self._folder}/{uuid.uuid4().hex}")
