"""Tests for pipeline step orchestration, the run log, and resuming after a failure."""

from pathlib import Path

import pytest

from moodlake.plans import sql
from moodlake.plans.medallion import (
    STEPS,
    InvalidRun,
    RunFailed,
    audit_tables,
    build_daily_overview,
    run_steps,
)
from moodlake.plans.runs import RunLog
from moodlake.plans.silver import load_silver
from moodlake.schemas import EMOTION_MODEL, TOPIC_MESSAGES
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.sources.tables import read_table
from tests.building import make_bronze_df, fetch, make_message_log_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.failing import failing_writes


@pytest.mark.parametrize(
    "steps", [["setup", "platinum"], ["bronze"], ["setup", "silver"]]
)
def test_invalid_run_is_rejected_before_any_write(warehouse, steps):
    with pytest.raises(InvalidRun):
        run_steps(warehouse, steps)
    assert not Path(warehouse.root).exists()


def test_setup_creates_only_missing_tables(spark, warehouse):
    run = run_steps(
        warehouse, ["bronze", "setup", "setup"], make_message_log_df(spark, fetch("a"))
    )
    assert run.log[1:] == ["setup: tables_created=6", "setup: tables_created=0"]
    assert [table.read().count() for table in warehouse.tables()] == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert all(table.read().schema == table.spec.schema for table in warehouse.tables())


def test_rerun_is_idempotent_and_logged_separately(spark, warehouse, scorer):
    messages_df = make_message_log_df(
        spark,
        fetch("a", text="great"),
        fetch("a", text="great"),
        fetch("b", text="awful"),
        None,
    )
    for _ in range(2):
        run_steps(warehouse, log=messages_df, scorer=scorer)
        overview_df = build_daily_overview(warehouse).select(
            "total_comments", "positive_count", "negative_count"
        )
        assert collect_sorted_rows(overview_df) == [(2, 1, 1)]

    second_run, first_run = RunLog(warehouse).latest().collect()
    assert (second_run.run_id, second_run.status, second_run.steps) == (
        2,
        "completed",
        list(STEPS),
    )
    assert first_run.start_time < first_run.end_time < second_run.start_time
    assert "bronze: messages_read=4, records_written=3" in second_run.log


def test_run_on_empty_message_log_completes_with_empty_tables(spark, warehouse, scorer):
    assert (
        run_steps(warehouse, log=make_message_log_df(spark), scorer=scorer).status
        == "completed"
    )
    assert (
        collect_sorted_rows(
            audit_tables(warehouse).select("row_count", "written_by_run")
        )
        == [(0, 1)] * 7
    )


def test_empty_bronze_does_not_truncate_silver(spark, warehouse, scorer):
    load_silver(make_bronze_df(spark, fetch("a")), warehouse.silver, scorer)
    run_steps(
        warehouse, ["setup", "bronze", "silver"], make_message_log_df(spark), scorer
    )
    assert warehouse.silver.read().count() == 1


def test_in_progress_run_appears_in_run_log(spark, warehouse, scorer):
    observed_runs = []

    class SpyScorer:
        def score(self, comments, text):
            observed_runs.extend(
                collect_sorted_rows(
                    RunLog(warehouse)
                    .read()
                    .select("status", "end_time", "tables_loaded")
                )
            )
            return scorer.score(comments, text)

    run_steps(
        warehouse,
        ["bronze", "silver"],
        make_message_log_df(spark, fetch("a")),
        SpyScorer(),
    )
    assert observed_runs == [("running", None, ["bronze_comments"])]


def test_failed_run_resumes_without_message_log_or_model(spark, warehouse, odd_tables):
    messages_df = read_table(spark, odd_tables, TOPIC_MESSAGES)
    model_df = read_table(spark, odd_tables, EMOTION_MODEL)
    with failing_writes("fact_sentiment"), pytest.raises(RunFailed) as exc_info:
        run_steps(warehouse, STEPS[1:], messages_df, WordWeightScorer(model_df))
    assert (
        exc_info.value.remaining_steps == ["gold", "daily"]
        and not warehouse.daily.exists()
    )

    run_steps(warehouse, exc_info.value.remaining_steps)

    resumed_run, failed_run = RunLog(warehouse).latest().collect()
    assert (failed_run.status, failed_run.log[-1], resumed_run.status) == (
        "failed",
        "gold failed: OSError: disk full",
        "completed",
    )
    run_id_by_table = dict(
        collect_sorted_rows(
            audit_tables(warehouse).select("table_name", "written_by_run")
        )
    )
    assert [run_id_by_table[table.spec.name] for table in warehouse.tables()] == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
    ]
    assert_matches_sql(build_daily_overview(warehouse), sql.MEDALLION_RUN, odd_tables)
