"""Backfill historical predictions with a different model, with support for rollback.

Each step overwrites a whole table from its upstream table, so an interrupted switch can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import sentiment_columns
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.plans.warehouse import Warehouse
from moodlake.schemas import FACT_SENTIMENT, PREVIOUS_VERDICTS, SILVER
from moodlake.scoring import Scorer
from moodlake.sources.stored import StoredTable

_PREDICTION_COLUMNS = ["emotion_label", "emotion_score"]


def switch_model(warehouse: Warehouse, scorer: Scorer, switch_name: str) -> JobReport:
    """Rescore all of Silver and restate the facts, preserving their keys.

    The first run for each `switch_name` backs up the existing predictions for `rollback_model_switch`.
    """
    silver = warehouse.silver.read()
    backup_table = _prediction_backup_table(warehouse, switch_name)
    if not backup_table.exists():
        backup_table.replace(silver.select(PREVIOUS_VERDICTS.columns))
    return _restate(
        "model switch", warehouse, scorer.score(silver, F.col("text_cleaned"))
    )


def rollback_model_switch(warehouse: Warehouse, switch_name: str) -> JobReport:
    """Restore the predictions from before a switch. Comments ingested since then keep their current predictions."""
    backup = _prediction_backup_table(warehouse, switch_name).read()
    return _restate(
        "model switch undone",
        warehouse,
        _apply_updates(warehouse.silver.read(), backup, _PREDICTION_COLUMNS),
    )


def compare_predictions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the post-switch facts to their previous keys and labels, classifying each change in `outcome`."""
    renames = dict(
        sentiment_sk="previous_sk",
        emotion_label="previous_emotion",
        sentiment_label="previous_sentiment",
    )
    outcome = (
        F.when(F.col("previous_emotion").isNull(), "first_label")
        .when(
            F.col("sentiment_label") != F.col("previous_sentiment"), "sentiment_changed"
        )
        .when(F.col("emotion_label") != F.col("previous_emotion"), "emotion_changed")
        .otherwise("same_label")
    )
    joined = after.join(
        before.select("comment_id", *renames).withColumnsRenamed(renames),
        "comment_id",
        "left",
    )
    prediction_cols = [
        "emotion_label",
        "confidence",
        "sentiment_label",
        "sentiment_score",
    ]
    return joined.select(
        "comment_id",
        "sentiment_sk",
        *renames.values(),
        *prediction_cols,
        outcome.alias("outcome"),
    )


def _prediction_backup_table(warehouse: Warehouse, switch_name: str) -> StoredTable:
    return StoredTable(
        warehouse.spark, f"{warehouse.root}/switches/{switch_name}", PREVIOUS_VERDICTS
    )


def _restate(job: str, warehouse: Warehouse, scored: DataFrame) -> JobReport:
    silver = warehouse.silver.replace(
        scored.withColumns(sentiment_columns()).select(SILVER.columns)
    )
    facts = warehouse.star().facts
    if facts.exists():
        predictions = silver.rows.withColumnRenamed("emotion_score", "confidence")
        facts.replace(
            _apply_updates(
                facts.read(),
                predictions,
                ["emotion_label", "confidence", *sentiment_columns()],
            )
        )
    return log_job_report(job, SILVER.name, FACT_SENTIMENT.name, comments=silver.count)


def _apply_updates(df: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Overwrite `columns` with the values from `updates` for rows that match on `comment_id`."""
    update = F.col("_update")
    joined = df.join(
        updates.select("comment_id", F.struct(*columns).alias("_update")),
        "comment_id",
        "left",
    )
    values = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in columns
    }
    return joined.withColumns(values).drop("_update")
