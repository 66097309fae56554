import json

import pyarrow.parquet as pq
import pytest

from moodlake import schemas
from moodlake.cli import main
from moodlake.plans.silver import COMMENT_COLUMNS
from moodlake.sources.tables import table_path
from tests.building import make_message_log_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def call(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit code, and returns stdout and stderr combined."""

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_end_to_end_from_saved_responses_to_dashboard(
    spark, call, warehouse, sample_tables, tmp_path
):
    data_dir = sample_tables("sf0.001")
    log_args = ("--log-folder", tmp_path / "log")
    warehouse_args = ("--warehouse", warehouse.root)
    model_args = ("--word-weights", table_path(data_dir, schemas.EMOTION_MODEL))

    call("collect", *log_args, "--pages", table_path(data_dir, schemas.THREAD_PAGES))
    assert "total_messages" in call("peek", *log_args)
    assert "Run 1 completed." in call("run", *warehouse_args, *log_args, *model_args)
    assert json.loads(call("runs", *warehouse_args, "--id", 1))["status"] == "completed"
    assert "fact_sentiment" in call("audit", *warehouse_args)
    call("follow", *warehouse_args, *log_args, *model_args)
    assert "reason" in call("quarantine", *warehouse_args, *log_args)
    superseded_paths = tuple(call("compact", *warehouse_args).split())
    active_files = [
        path.removeprefix("file://")
        for table in warehouse.tables()
        for path in table.read().inputFiles()
    ]
    assert len(superseded_paths) >= 5 and not any(
        path.startswith(superseded_paths) for path in active_files
    )
    call("archive", *warehouse_args)
    call(
        "switch",
        *warehouse_args,
        "--name",
        "lexicon",
        "--lexicon",
        table_path(data_dir, schemas.EMOTION_LEXICON)
    )
    call("switch", *warehouse_args, "--name", "lexicon", "--undo")
    call("purge", *warehouse_args, "--before", "2026-01-01")
    assert "00000001" in call(
        "export", *warehouse_args, "--output", tmp_path / "export"
    )
    call("dashboard", *warehouse_args, "--output", tmp_path / "panels")
    counts = pq.read_table(tmp_path / "panels" / "emotion_distribution")[
        "comments"
    ].to_pylist()
    assert counts == sorted(counts, reverse=True)

    kpi_summary = spark.read.parquet(str(tmp_path / "panels" / "kpi_summary")).first()
    assert kpi_summary.total_comments == warehouse.silver.read().count() > 0


def test_batch_run_on_empty_log_preserves_streamed_rows(
    spark, call, warehouse, sample_tables, tmp_path
):
    data_dir = sample_tables("sf0.001")
    common_args = (
        "--warehouse",
        warehouse.root,
        "--word-weights",
        table_path(data_dir, schemas.EMOTION_MODEL),
    )
    call(
        "collect",
        "--log-folder",
        tmp_path / "log",
        "--pages",
        table_path(data_dir, schemas.THREAD_PAGES),
    )
    call("follow", *common_args, "--log-folder", tmp_path / "log")
    streamed_rows = collect_sorted_rows(warehouse.silver.read().select(COMMENT_COLUMNS))

    make_message_log_df(spark).write.parquet(str(tmp_path / "empty"))
    call("run", *common_args, "--log-folder", tmp_path / "empty")
    call("run", *common_args, "--steps", "silver")
    assert (
        streamed_rows
        and collect_sorted_rows(warehouse.silver.read().select(COMMENT_COLUMNS))
        == streamed_rows
    )


def test_usage_errors_and_run_failures_set_exit_code(call, warehouse):
    warehouse_args = ("--warehouse", warehouse.root)
    assert "Unknown steps: tin" in call(
        "run", *warehouse_args, "--steps", "setup,tin", status=2
    )
    assert "no run 1" in call("runs", *warehouse_args, "--id", 1, status=2)
    assert "No star is stored" in call("dashboard", *warehouse_args, status=2)
    assert "No table is stored" in call("audit", *warehouse_args, status=2)
    assert "Resume with --steps gold,daily" in call(
        "run", *warehouse_args, "--steps", "gold, daily", status=1
    )
    assert "failed" in call("runs", *warehouse_args)


def test_lists_and_runs_named_queries(call, sample_tables):
    assert "kpi_summary" in call("queries")
    assert "dominant_emotion" in call(
        "query", "kpi_summary", "--data", sample_tables("sf0.001")
    )
