"""Tests for stored tables and intermediate results, with a focus on failure recovery and idempotency."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from moodlake.operators.counting import observe_counts
from moodlake.schemas import INT, STRING, TableSpec, struct_of
from moodlake.sources import scratch, stored
from moodlake.sources.stored import DELETED, StoredTable
from tests.building import make_df
from tests.comparing import get_query_plan, collect_sorted_rows

SCHEMA = struct_of(key=STRING, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, SCHEMA.toDDL()).coalesce(2)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path, TableSpec("pairs", SCHEMA, key=("key",)))


@pytest.fixture
def bucketed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MIN_BUCKET_BYTES", 0)
    return StoredTable(
        spark,
        tmp_path / "ann's tables",
        TableSpec("pairs", SCHEMA, key=("key",), bucketed=True),
    )


def test_table_is_created_only_if_missing(table, pairs):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty().schema == SCHEMA
    assert table.create() and collect_sorted_rows(table.read()) == []
    table.append(pairs(("a", 1)))
    assert not table.create() and collect_sorted_rows(table.read()) == [("a", 1)]


def test_create_writes_parquet_schema_without_running_spark_job(spark, warehouse):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    assert (
        all(table.create() for table in warehouse.tables())
        and set(get_job_ids()) <= initial_job_ids
    )
    for table in warehouse.tables():
        assert (
            spark.read.parquet(f"{table.path}/00000001-replace").schema
            == table.spec.schema
        )


def test_read_applies_latest_change_per_key(table, pairs):
    table.replace(
        pairs((None, 1), ("kept", 1), ("changed", 1), ("removed", 1), ("back", 1))
    )
    table.merge(pairs((None, 2), ("changed", 2), ("new", 2)))
    table.merge(
        pairs(("removed", None), ("back", None)).withColumn(DELETED, F.lit(True))
    )
    table.append(pairs(("back", 4)))
    table.merge(pairs(("changed", None)))
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("back", 4),
        ("changed", None),
        ("kept", 1),
        ("new", 2),
    ]


def test_sort_order_applies_to_replace_and_merge_but_not_append(spark, tmp_path, pairs):
    table = StoredTable(
        spark, tmp_path, TableSpec("pairs", SCHEMA, key=("key",), sorted_by="value")
    )
    for write, keys in [
        (table.replace, "abc"),
        (table.merge, "bcd"),
        (table.append, "efg"),
    ]:
        write(pairs(*zip(keys, [3, 1, 2])).coalesce(1))
    stored_values = [
        pq.read_table(path)["value"].to_pylist()
        for path in sorted(Path(table.path).iterdir())
    ]
    assert stored_values == [[1, 2, 3], [1, 2, 3], [3, 1, 2]]


def test_read_provides_snapshot_isolation(table, pairs):
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.merge])
def test_failed_write_leaves_table_intact_and_can_be_retried(table, pairs, write):
    table.replace(pairs(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        write(table, pairs(("a", 2)).withColumn("value", F.raise_error("stopped")))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    write(table, pairs(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_write_without_success_marker_is_ignored(table, pairs):
    table.replace(pairs(("a", 1)))
    no_marker_writer = pairs(("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000002-merge-batch")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(pairs(("a", 3)), label="batch")
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_labelled_write_is_idempotent(table, pairs):
    table.append(pairs(("a", 1)), label="batch")
    table.compact()
    retry_result = table.append(pairs(("b", 2)), label="batch")
    assert (
        collect_sorted_rows(retry_result.rows)
        == collect_sorted_rows(table.read())
        == [("a", 1)]
    )


def test_large_merges_trigger_compaction_sooner_than_small_merges(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AT_BYTES", 0)
    small_df = pairs(("0", 1))
    large_df = pairs(*[(str(i), i) for i in range(5000)])
    table.replace(large_df)
    for updates_df in (small_df, small_df, large_df):
        table.merge(updates_df)
    assert table.superseded() == []
    table.merge(small_df)
    assert len(table.superseded()) == 4 and table.read().count() == 5000


def test_directory_count_threshold_triggers_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AT_FOLDERS", 9)
    for value in range(10):
        table.merge(pairs(("latest", value), (str(value), value)))
    assert [Path(path).name for path in table.superseded()] == [
        f"{version:08d}-merge" for version in range(2, 10)
    ]
    assert collect_sorted_rows(table.read()) == [
        *((str(value), value) for value in range(10)),
        ("latest", 9),
    ]


def test_compaction_skips_large_directories_and_preserves_tombstones(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AT_FOLDERS", 5)
    base_df = table.replace(pairs(("gone", 0), ("kept", 0))).rows
    large_df = table.append(pairs(*[(f"large {i}", i) for i in range(20_000)])).rows
    table.merge(
        pairs(("gone", None), ("large 0", None)).withColumn(DELETED, F.lit(True))
    )
    for value in range(8):
        table.append(pairs((str(value), value)))
    assert {*base_df.inputFiles(), *large_df.inputFiles()} <= set(
        table.read().inputFiles()
    )
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 5
    assert table.read().count() == 1 + 19_999 + 8


def test_directory_listing_is_cached_within_batch(table, pairs, monkeypatch):
    table.replace(pairs(("a", 1)))
    calls, original_names = [], stored.Location.names
    monkeypatch.setattr(
        stored.Location,
        "names",
        lambda location: calls.append(location) or original_names(location),
    )
    with table.listed_once():
        table.merge(
            table.read_matching(pairs(("a", 0)).select("key")).withColumn(
                "value", F.lit(2)
            ),
            "batch",
        )
        assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert len(calls) == 1


def test_read_with_notes_uses_only_given_merge_before_and_after_compaction(
    table, pairs
):
    table.replace(pairs(("a", 1), ("b", 1)))
    table.merge(pairs(("a", 2)).withColumn("action", F.lit("updated")))
    latest_df = table.merge(pairs(("b", 2)).withColumn("action", F.lit("updated"))).rows
    for _ in range(2):
        assert collect_sorted_rows(table.read_with_notes(latest_df, action="kept")) == [
            ("a", 2, "kept"),
            ("b", 2, "updated"),
        ]
        table.compact()


@pytest.mark.parametrize("limit", [-1, 200, "10m"])
@pytest.mark.parametrize("layout", ["table", "bucketed"])
def test_read_matching_finds_rows_regardless_of_broadcast_threshold(
    request, spark, configure, pairs, layout, limit
):
    table = request.getfixturevalue(layout)
    table.replace(pairs(*[(str(i), i) for i in range(50)]))
    table.merge(pairs(("1", -1), ("7", -7)))
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    keys_df = spark.range(-1, 3).select(F.col("id").cast("string").alias("key"))
    assert collect_sorted_rows(table.read_matching(keys_df)) == [
        ("0", 0),
        ("1", -1),
        ("2", 2),
    ]
    assert collect_sorted_rows(table.read_matching(keys_df.limit(1))) == []


def test_bucketed_table_is_not_shuffled_when_joined_with_changes(
    spark, bucketed, pairs, without_broadcast
):
    result = bucketed.replace(pairs(*[(str(i), 1) for i in range(50)]))
    assert result.count == 50 and len(result.rows.inputFiles()) == 4
    assert (
        get_query_plan(bucketed.read_matching(pairs(("1", 1)).select("key"))).count(
            "Exchange"
        )
        == 1
    )
    bucketed.merge(pairs(("1", 2), ("new", 2)))
    assert get_query_plan(bucketed.read()).count("Exchange") == 1
    assert collect_sorted_rows(bucketed.read().groupBy("value").count()) == [
        (1, 49),
        (2, 2),
    ]
    assert spark.catalog.listTables() == []


def test_bucketed_table_supports_relative_path(spark, bucketed, pairs):
    relative_table = StoredTable(spark, os.path.relpath(bucketed.root), bucketed.spec)
    relative_table.replace(pairs(("a", 1)))
    assert (
        collect_sorted_rows(relative_table.read())
        == collect_sorted_rows(bucketed.read())
        == [("a", 1)]
    )


def test_scratch_space_deletes_only_its_own_files_on_exit(spark, pairs):
    def input_files_exist(df):
        return all(
            Path(path.removeprefix("file://")).exists() for path in df.inputFiles()
        )

    with scratch.ScratchSpace(spark) as scratch_space:
        temp_df = scratch_space.materialize(pairs(("a", 1)))
        retained_df = scratch.materialize(temp_df)
        assert input_files_exist(temp_df)
    assert input_files_exist(retained_df) and not input_files_exist(temp_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in [*retained_df.inputFiles(), *temp_df.inputFiles()]
    )


def test_application_exit_deletes_materialized_results_and_keeps_tables(tmp_path):
    script = f"""
from moodlake.session import build_session
from moodlake.sources.scratch import materialize, new_folder

spark = build_session(master="local[1]", settings={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
materialize(spark.range(3)).write.parquet(new_folder(spark, "table"))
"""
    # Capturing output makes subprocess.run block until the JVM has also exited.
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=repo_root,
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert [path.name.split("-")[0] for path in (tmp_path / "moodlake").iterdir()] == [
        "table"
    ]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_checkpoint_dir(spark)


def test_observed_counts_are_available_when_plan_branch_is_pruned(spark):
    observed_df, counts = observe_counts(
        spark.range(10), even=F.count_if(F.col("id") % 2 == 0)
    )
    assert observed_df.filter("id % 5 > 7").distinct().collect() == []
    assert (counts["rows"], counts["even"]) == (10, 5)
