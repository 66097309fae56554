"""Build the data for all dashboard panels from a single snapshot of the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import HOUR, period_index
from moodlake.plans.dimensions import time_key_to_timestamp
from moodlake.plans.star import Star
from moodlake.plans.warehouse import Warehouse
from moodlake.reports import panels
from moodlake.session import run_concurrently
from moodlake.sources.scratch import materialize

_KPI_COLUMNS = (
    "total_comments",
    "positive_count",
    "positive_pct",
    "dominant_emotion",
    "negative_count",
    "negative_pct",
)
_DETAIL_COLUMNS = ("text_cleaned", "like_count")


def build_dashboard_panels(
    warehouse: Warehouse, texts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return each panel's DataFrame by name. Facts are scanned twice: once for all aggregates, once for the top ten.

    Comment text comes from `texts`, defaulting to the Silver table. If neither is available, the text is null.
    """
    star = Star.read(warehouse.star())
    texts = warehouse.silver.read_or_empty() if texts is None else texts
    aggregates, top_comments = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(_preaggregate_facts(star.facts)),
            lambda: _get_top_confidence_details(star, texts),
        ],
    )
    by_prediction = aggregates.filter("by_verdict")
    return {
        "kpi_summary": panels.compute_kpis(by_prediction),
        "emotion_distribution": panels.compute_emotion_shares(by_prediction),
        "sentiment_by_hour": _aggregate_sentiment_by_hour(star, aggregates),
        "emotion_by_video": _aggregate_emotions_by_video(star, aggregates),
        "confidence_histogram": panels.compute_confidence_histogram(by_prediction),
        "confidence_stats": panels.compute_confidence_stats(by_prediction),
        "high_confidence": top_comments,
    }


def _hour_period() -> Column:
    return period_index(time_key_to_timestamp(F.col("time_sk")), HOUR).alias("period")


def _preaggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts over three grouping sets: prediction (`by_verdict`), (hour, sentiment) and (video, emotion)."""
    emotion = "emotion_label"
    sentiment = "sentiment_label"
    groupings = [
        [emotion, sentiment, "bin_no"],
        ["period", sentiment],
        ["video_sk", emotion],
    ]
    grouped = (
        panels.as_partial_aggregates(facts)
        .select("*", _hour_period())
        .groupingSets(groupings, *dict.fromkeys(sum(groupings, [])))
    )
    return grouped.agg(
        (F.grouping("bin_no") == 0).alias("by_verdict"), *panels.rollup_aggs()
    )


def _aggregate_sentiment_by_hour(star: Star, aggregates: DataFrame) -> DataFrame:
    """Count sentiment by hour, first reducing the time dimension (nearly as large as the facts) to hourly grain."""
    hours = star.dimensions["time_sk"].select(_hour_period(), "hour").distinct()
    return panels.count_hourly_sentiment(aggregates.join(hours, "period"))


def _aggregate_emotions_by_video(star: Star, aggregates: DataFrame) -> DataFrame:
    with_video = aggregates.filter(F.col("emotion_label").isNotNull()).join(
        star.dimensions["video_sk"], "video_sk"
    )
    return with_video.select("video_id", "emotion_label", "comments")


def _get_top_confidence_details(star: Star, texts: DataFrame) -> DataFrame:
    """Return the wide view of the top ten facts by confidence, pushing key filters down to the other table scans."""
    top_facts = panels.get_most_confident(star.facts).toArrow()

    def filter_and_broadcast(df: DataFrame, key: str) -> DataFrame:
        return F.broadcast(
            df.filter(F.col(key).isin(top_facts[key].drop_null().to_pylist()))
        )

    enriched = star.facts.sparkSession.createDataFrame(top_facts)
    for key, dimension in star.dimensions.items():
        enriched = enriched.join(filter_and_broadcast(dimension, key), key, "left")
    return Star(enriched, {}).wide_view(filter_and_broadcast(texts, "comment_id"))


def display_order(panel: str) -> Column:
    """Return the ascending sort key for a panel's rows: a struct of one number and two strings."""
    zero = F.lit(0)
    blank = F.lit("")
    emotion = F.col("emotion_label")
    sentiment = F.col("sentiment_label")
    number, name, series = {
        "kpi_summary": (zero, blank, blank),
        "emotion_distribution": (-F.col("comments"), emotion, blank),
        "sentiment_by_hour": (F.col("hour"), blank, sentiment),
        "emotion_by_video": (zero, F.col("video_id"), emotion),
        "confidence_histogram": (F.col("bin_no"), blank, sentiment),
        "confidence_stats": (zero, sentiment, blank),
        "high_confidence": (-F.col("confidence"), F.col("comment_id"), blank),
    }[panel]
    return F.struct(
        number.cast("double").alias("number"),
        name.alias("name"),
        series.alias("series"),
    )


def unpivot_panels(panel_dfs: dict[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one long-format table of `panel`, `item`, `series` and `amount` for charting tools."""
    return unpivot_panels_with_details(panel_dfs).select(
        "panel", "item", "series", "amount"
    )


def unpivot_panels_with_details(panel_dfs: dict[str, DataFrame]) -> DataFrame:
    """Like `unpivot_panels`, but add `display_order` and, for individual comments, `text_cleaned` and `like_count`."""
    no_series = F.lit("")
    kpis = {name: (no_series, F.col(name)) for name in _KPI_COLUMNS}
    kpis["dominant_emotion"] = (F.col("dominant_emotion"), F.lit(None))
    metrics = {
        "kpi_summary": [
            _metric_struct(F.lit(name), *fields) for name, fields in kpis.items()
        ],
        "emotion_distribution": [
            _metric_struct(F.col("emotion_label"), no_series, F.col("comments"))
        ],
        "sentiment_by_hour": [
            _metric_struct(F.col("hour"), F.col("sentiment_label"), F.col("comments"))
        ],
        "emotion_by_video": [
            _metric_struct(F.col("video_id"), F.col("emotion_label"), F.col("comments"))
        ],
        "confidence_histogram": [
            _metric_struct(F.col("bin_no"), F.col("sentiment_label"), F.col("comments"))
        ],
        "confidence_stats": [
            _metric_struct(
                F.col("sentiment_label"),
                F.lit(statistic),
                F.col(f"{statistic}_confidence"),
            )
            for statistic in ("mean", "min", "max")
        ],
        "high_confidence": [
            _metric_struct(
                F.col("comment_id"), F.col("sentiment_label"), F.col("confidence")
            )
        ],
    }
    unpivoted_dfs = [
        df.select(
            F.lit(panel).alias("panel"),
            display_order(panel).alias("row"),
            F.posexplode(F.array(metrics[panel])).alias("place", "figure"),
            *[
                F.col(name) if name in df.columns else F.lit(None).alias(name)
                for name in _DETAIL_COLUMNS
            ],
        )
        for panel, df in panel_dfs.items()
    ]
    sort_key = F.struct("row", "place").alias("display_order")
    return reduce(DataFrame.unionByName, unpivoted_dfs).select(
        "panel", "figure.*", *_DETAIL_COLUMNS, sort_key
    )


def _metric_struct(item: Column, series: Column, amount: Column) -> Column:
    return F.struct(
        item.cast("string").alias("item"),
        series.alias("series"),
        amount.cast("double").alias("amount"),
    )
