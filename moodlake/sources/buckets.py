"""Read and write Parquet directories bucketed by a key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an external table just
long enough to write or open it. Dropping an external table does not delete its files. Paths are fully qualified
because the catalog would resolve relative paths against its warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodlake.sources.files import Location


def write_buckets(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int, **options: str
) -> None:
    """Write bucketed Parquet. Partition `rows` by `key` first, since each task writes one file per bucket it holds."""
    path = Location(rows.sparkSession, path).full_path()
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        rows.write.bucketBy(buckets, *key).saveAsTable(
            table_name, "parquet", path=path, **options
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a directory written by `write_buckets`. The key and bucket count must match those used to write it."""
    path = Location(spark, path).full_path()
    bucketing = f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucketing} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"moodlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
