"""Orchestrate the pipeline from the message log to the reporting tables, recording each run in the run log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import utc_date
from moodlake.plans.bronze import load_bronze
from moodlake.plans.daily import (
    DAY_KEY,
    MEASURES,
    sentiment_count_aggs,
    upsert_daily_stats,
)
from moodlake.plans.dimensions import time_key_to_timestamp
from moodlake.plans.gold import load_gold
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.plans.runs import Run, RunLog
from moodlake.plans.silver import load_silver
from moodlake.plans.star import Star
from moodlake.plans.warehouse import Warehouse
from moodlake.scoring import Scorer
from moodlake.session import run_concurrently

STEPS = ("setup", "bronze", "silver", "gold", "daily")


class InvalidRun(ValueError):
    """Raised when the requested run cannot be started or found."""


class RunFailed(RuntimeError):
    """Raised when a step fails. Run `remaining_steps` to resume once the cause is fixed."""

    def __init__(self, run: Run, remaining_steps: list[str]):
        super().__init__(f"Run {run.run_id} failed in step {remaining_steps[0]}.")
        self.run = run
        self.remaining_steps = remaining_steps


def create_missing_tables(warehouse: Warehouse) -> JobReport:
    """Create any missing tables with their declared schemas."""
    created = run_concurrently(
        warehouse.spark, [table.create for table in warehouse.tables()]
    )
    return log_job_report("setup", tables_created=sum(created))


def rebuild_silver(warehouse: Warehouse, scorer: Scorer) -> JobReport:
    """Overwrite Silver from Bronze. Skip the load if Bronze is empty and Silver already exists."""
    bronze = warehouse.bronze.read()
    if bronze.isEmpty() and warehouse.silver.exists():
        return log_job_report(
            "silver", warehouse.silver.spec.name, bronze_rows=0, silver_rows=0
        )
    return load_silver(bronze, warehouse.silver, scorer)


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[str] | None = None,
    log: DataFrame | None = None,
    scorer: Scorer | None = None,
) -> Run:
    """Run the given steps (all by default), stopping at the first failure.

    Each step reads the tables written by upstream steps, in this run or a previous one. Only 'bronze' requires the
    message `log`, and only 'silver' requires the `scorer`.
    """
    jobs: dict[str, Callable[[], JobReport]] = {
        "setup": lambda: create_missing_tables(warehouse),
        "bronze": lambda: load_bronze(log, warehouse.bronze),
        "silver": lambda: rebuild_silver(warehouse, scorer),
        "gold": lambda: load_gold(warehouse.silver.read(), warehouse),
        "daily": lambda: upsert_daily_stats(warehouse.silver.read(), warehouse.daily),
    }
    run_log = RunLog(warehouse)
    run = run_log.new_run(_validate_steps(steps, log, scorer))
    for step_index, step in enumerate(run.steps):
        run_log.save(run)
        try:
            run.add(step, jobs[step]())
        except Exception as error:
            run.log.append(f"{step} failed: {type(error).__name__}: {error}")
            run.finish("failed")
            run_log.save(run)
            raise RunFailed(run, run.steps[step_index:]) from error
    run.finish("completed")
    run_log.save(run)
    return run


def _validate_steps(
    steps: Sequence[str] | None, log: DataFrame | None, scorer: Scorer | None
) -> list[str]:
    steps = list(steps or STEPS)
    unknown_steps = [step for step in steps if step not in STEPS]
    if unknown_steps:
        raise InvalidRun(
            f"Unknown steps: {', '.join(unknown_steps)}. Choose from {', '.join(STEPS)}."
        )
    if "bronze" in steps and log is None:
        raise InvalidRun("The bronze step needs a message log.")
    if "silver" in steps and scorer is None:
        raise InvalidRun("The silver step needs a model to score with.")
    return steps


def build_daily_overview(warehouse: Warehouse) -> DataFrame:
    """Join the daily table to sentiment counts. Facts are pre-aggregated, so only the counts are shuffled and joined."""
    star = Star.read(warehouse.star())
    sentiment_counts = (
        star.facts.groupBy(
            "video_sk",
            utc_date(time_key_to_timestamp(F.col("time_sk"))).alias("comment_date"),
        )
        .agg(*sentiment_count_aggs(F.col("sentiment_label")))
        .join(star.dimensions["video_sk"].select("video_sk", "video_id"), "video_sk")
        .drop("video_sk")
    )
    return (
        warehouse.daily.read()
        .select(*DAY_KEY, *MEASURES)
        .join(sentiment_counts, DAY_KEY, "left")
    )


def audit_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and the latest run that completed its load, with or without new input."""
    row_counts = [
        table.read().agg(
            F.lit(table.spec.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in warehouse.tables()
    ]
    latest_runs = (
        RunLog(warehouse)
        .read()
        .select("run_id", F.explode("tables_loaded").alias("table_name"))
        .groupBy("table_name")
        .agg(F.max("run_id").alias("written_by_run"))
    )
    return reduce(DataFrame.unionByName, row_counts).join(
        latest_runs, "table_name", "left"
    )
