"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives Spark accurate
size statistics, which a plan containing joins does not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodlake.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs on a single machine."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/moodlake/{purpose}-{uuid.uuid4().hex}"


def new_result_path(spark: SparkSession) -> str:
    """Return an output path in a new directory that is deleted when the application exits."""
    result_dir = spark._jvm.org.apache.hadoop.fs.Path(new_folder(spark, "result"))
    file_system = result_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(result_dir)
    file_system.deleteOnExit(result_dir)
    return f"{result_dir}/rows"


def materialize_to_parquet(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet to avoid recomputation. The files are kept until the application exits."""
    return materialize_to_parquet(rows, new_result_path(rows.sparkSession))


class ScratchSpace:
    """Context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )

    def materialize(self, rows: DataFrame) -> DataFrame:
        return materialize_to_parquet(
            rows, f"{self._folder}/{uuid.uuid4().hex}", self._spark
        )
