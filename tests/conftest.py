from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moodlake.plans.warehouse import Warehouse
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.session import build_session
from tests.building import make_tiny_model
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, which finish faster with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", "local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config values for the duration of a test."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def without_broadcast(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_tables() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as 'sf0.01', to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def scorer(spark: SparkSession) -> WordWeightScorer:
    return WordWeightScorer(make_tiny_model(spark))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
