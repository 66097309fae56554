from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.building import make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_clashing_columns


@dataclass(frozen=True)
class Corpus:
    """A documents table and the data directory that contains it."""

    folder: str
    table: pa.Table

    def __getitem__(self, column: str) -> list:
        return self.table[column].to_pylist()


@pytest.fixture(scope="session", params=["ordinary", "odd", "empty"])
def corpus(
    request,
    spark: SparkSession,
    sample_tables,
    tmp_path_factory: pytest.TempPathFactory,
) -> Corpus:
    data_dir = sample_tables("sf0.01")
    if request.param != "ordinary":
        data_dir = str(tmp_path_factory.mktemp("corpus"))
        docs = with_clashing_columns(
            make_df(
                spark, EDGE_CASE_ROWS if request.param == "odd" else [], DOCUMENT_SCHEMA
            )
        )
        docs.repartition(3).write.parquet(f"{data_dir}/documents.parquet")
    return Corpus(data_dir, pq.read_table(f"{data_dir}/documents.parquet"))


@pytest.fixture
def many_partitions(configure, without_broadcast) -> None:
    """Make small tables execute like large ones, with many shuffle partitions and no AQE partition coalescing."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
