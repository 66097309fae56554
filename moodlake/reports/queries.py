"""Entry points that run each report against the tables in `data_dir`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from moodlake import schemas
from moodlake.operators.keys import count_violations
from moodlake.plans.gold import load_gold
from moodlake.plans.silver import get_latest_fetches
from moodlake.plans.warehouse import Warehouse
from moodlake.reports import (
    audience,
    catalog,
    content,
    ingestion,
    model_quality,
    panels,
    videos,
)
from moodlake.reports.cube import build_time_cube
from moodlake.reports.dashboard import (
    unpivot_panels,
    build_dashboard_panels,
    unpivot_panels_with_details,
)
from moodlake.reports.distributions import estimate_quantiles
from moodlake.reports.export import export_metrics, read_export
from moodlake.scoring.lexicon import LexiconScorer
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.sources.api_pages import explode_search_hits
from moodlake.sources.scratch import new_folder
from moodlake.sources.stored import StoredTable
from moodlake.sources.tables import read_table

CHECKED_TABLES = (
    schemas.FETCHED_COMMENTS,
    schemas.EMOTION_SCORES,
    schemas.SCORED_COMMENTS,
    schemas.DAILY_STATS,
    schemas.KNOWN_VIDEOS,
)


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.SCORED_COMMENTS)


def _read_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.as_partial_aggregates(
        panels.as_facts(_read_comments(spark, data_dir))
    )


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.FETCHED_COMMENTS)


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.SEARCH_PAGES)


# Dashboard


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the metrics for every dashboard panel, one row per metric.

    All panels read the same snapshot, so they stay consistent even during a concurrent load.
    """
    return unpivot_panels(_build_panels(spark, data_dir))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard panel as JSON Lines in display order, and read the files back.

    Each metric includes its `position` in its panel. The highest-confidence comments also include text and like count.
    """
    export_dir = new_folder(spark, "export")
    export_metrics(
        unpivot_panels_with_details(_build_panels(spark, data_dir)), export_dir
    )
    return read_export(spark, export_dir)


def _build_panels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse.in_shared_folder(spark)
    comments = _read_comments(spark, data_dir)
    load_gold(comments, warehouse)
    return build_dashboard_panels(warehouse, texts=comments)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs in one row: total, positive and negative comments, and the dominant emotion."""
    return panels.compute_kpis(_read_partial_aggregates(spark, data_dir))


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per emotion, with each one's share of scored comments. Misspelt labels get their own rows."""
    return panels.compute_emotion_shares(_read_partial_aggregates(spark, data_dir))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by UTC hour and sentiment across all dates, to show time-of-day patterns."""
    return panels.count_hourly_sentiment(_read_partial_aggregates(spark, data_dir))


def emotion_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by video and emotion, to compare audience reactions. Unscored comments are excluded."""
    return panels.video_emotions(_read_partial_aggregates(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per sentiment in 20 equal-width confidence bins, to show the model's confidence distribution."""
    return panels.compute_confidence_histogram(
        _read_partial_aggregates(spark, data_dir)
    )


def confidence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, minimum and maximum confidence per sentiment, to show where the model is least certain."""
    return panels.compute_confidence_stats(_read_partial_aggregates(spark, data_dir))


def high_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 predictions with confidence above 0.95, with their text, as high-confidence examples."""
    top_predictions = panels.get_most_confident(
        _read_partial_aggregates(spark, data_dir)
    )
    return top_predictions.select(
        "comment_id", "text_cleaned", "sentiment_label", "confidence", "like_count"
    )


def sentiment_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of comments, likes and authors by month, weekend, hour and sentiment, with every subtotal.

    Null marks a rolled-up dimension. Each subtotal is stored because distinct author counts are not additive.
    """
    return build_time_cube(_read_comments(spark, data_dir))


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like count and confidence quantiles per sentiment, since a few outliers dominate the mean."""
    return estimate_quantiles(_read_comments(spark, data_dir))


# Searches and the video catalog


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten search responses to one row per listed video, with its position and raw fields."""
    return explode_search_hits(_read_search_pages(spark, data_dir)).drop(
        "fetched_at", "has_snippet"
    )


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest title, channel and release time, which comment records do not include."""
    return catalog.get_latest_listings(_read_search_pages(spark, data_dir))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's title history. A title is valid from the first search that returned it to the next change."""
    return catalog.build_title_history(_read_search_pages(spark, data_dir))


def sentiment_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by the title in effect when each comment was posted, to show the impact of title changes."""
    return catalog.aggregate_sentiment_by_title(
        _read_comments(spark, data_dir), video_title_history(spark, data_dir)
    )


def channel_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per channel, with its most commented video. Videos not in the catalog count as 'Unknown'."""
    return catalog.aggregate_sentiment_by_channel(
        _read_comments(spark, data_dir), video_catalog(spark, data_dir)
    )


def search_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over the videos returned by each search phrase, to reveal selection bias."""
    return catalog.aggregate_sentiment_by_search_phrase(
        _read_comments(spark, data_dir), _read_search_pages(spark, data_dir)
    )


def sentiment_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comments and sentiment by days since the video's release, to compare early and late audiences."""
    return catalog.aggregate_sentiment_by_video_age(
        _read_comments(spark, data_dir), video_catalog(spark, data_dir)
    )


# Videos


def video_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos by net sentiment, with audience size and like-weighted sentiment.

    Videos with fewer than 10 comments are included but not ranked.
    """
    return videos.build_scorecard(_read_comments(spark, data_dir))


def video_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per video for charts, with 7-day rolling sentiment and a running total."""
    return videos.compute_sentiment_trend(_read_comments(spark, data_dir))


def negative_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a video's negative share is at least 25 percentage points above that of the preceding week.

    Days with fewer than three comments, or fewer than five in the preceding week, are not flagged.
    """
    return videos.detect_negative_surges(_read_comments(spark, data_dir))


def top_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most liked comments per video and sentiment, to quote alongside the video's metrics."""
    return videos.get_most_liked_comments(_read_comments(spark, data_dir))


# Audience


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly commenter retention, segmented by the sentiment of each author's first comment."""
    return audience.retention(_read_comments(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs with at least five shared commenters and a Jaccard similarity of at least 0.05.

    Such videos are not independent samples of opinion. The result is exact.
    """
    return audience.find_overlapping_videos(_read_comments(spark, data_dir))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into communities: the connected components formed by shared regular commenters.

    A regular commenter has at least three comments on a video. Each community is identified by its smallest video id.
    """
    return audience.find_video_communities(_read_comments(spark, data_dir))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commenters by PageRank over the mention graph, to find the authors that others respond to."""
    return audience.influence(get_latest_fetches(_bronze(spark, data_dir)))


def advertiser_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors who mostly post links across many videos, which distorts the sentiment metrics."""
    return audience.detect_advertisers(_read_comments(spark, data_dir))


def approx_video_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters per video, to distinguish a broad audience from a few very active authors."""
    return audience.estimate_audience_sizes(_read_comments(spark, data_dir))


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and use them to estimate distinct commenters over 1-, 7- and 28-day windows.

    Sketches are mergeable, so any date range can be estimated without rescanning the comments.
    """
    sketches = StoredTable(
        spark, new_folder(spark, "audience"), audience.DAILY_AUDIENCE
    )
    sketches.replace(audience.build_daily_sketches(_read_comments(spark, data_dir)))
    return audience.estimate_rolling_audience(sketches.read())


# Content


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach and sentiment per hashtag. Cleaning removes hashtags, so they are extracted from the raw text."""
    scores = read_table(spark, data_dir, schemas.EMOTION_SCORES)
    return content.aggregate_hashtags(
        get_latest_fetches(_bronze(spark, data_dir)), scores
    )


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links by host, with each host's top author. One author posting most links indicates advertising."""
    return content.aggregate_link_hosts(get_latest_fetches(_bronze(spark, data_dir)))


def edit_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often an edit changes a comment's sentiment, to show whether rescoring is worthwhile.

    As in Silver, only the first 512 words are scored, so an edit beyond that limit cannot change the sentiment.
    """
    scorer = WordWeightScorer(read_table(spark, data_dir, schemas.EMOTION_MODEL))
    return content.count_edit_sentiment_shifts(_bronze(spark, data_dir), scorer)


def emotion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most distinctive words per emotion, to help explain the model's predictions."""
    return content.find_distinctive_words(_read_comments(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a relative frequency of at least 0.1% within each sentiment, e.g. for a word cloud."""
    return content.find_frequent_words(_read_comments(spark, data_dir))


# Model quality


def model_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted emotions against human labels, with recall and precision."""
    return model_quality.compute_confusion_matrix(
        _read_comments(spark, data_dir),
        read_table(spark, data_dir, schemas.REVIEW_LABELS),
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model accuracy at and above each confidence level, to help choose a threshold."""
    return model_quality.compute_calibration(
        _read_comments(spark, data_dir),
        read_table(spark, data_dir, schemas.REVIEW_LABELS),
    )


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the external model and the two lightweight scorers, to see if they could replace it.

    The word-weight scorer uses only the first 512 words of a comment, as it does in Silver.
    """
    scorers = {
        "lexicon": LexiconScorer(read_table(spark, data_dir, schemas.EMOTION_LEXICON)),
        "word_weights": WordWeightScorer(
            read_table(spark, data_dir, schemas.EMOTION_MODEL)
        ),
    }
    reviews = read_table(spark, data_dir, schemas.REVIEW_LABELS)
    return model_quality.compute_scorer_accuracy(
        _read_comments(spark, data_dir), reviews, scorers
    )


def accuracy_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model's predictions and accuracy on comments in Latin, other and mixed scripts.

    Silver assumes every comment is English. This shows how much text cannot be English and how that affects accuracy.
    """
    reviews = read_table(spark, data_dir, schemas.REVIEW_LABELS)
    return model_quality.compute_accuracy_by_script(
        _read_comments(spark, data_dir), reviews
    )


def emotion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the emotion distribution. A spike suggests that the model or its input changed."""
    return model_quality.compute_weekly_drift(_read_comments(spark, data_dir))


def rescoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the comments that the external model must score or rescore, so that it can skip the rest.

    A comment is included if it is 'unscored', its prediction is 'invalid', or it was 'edited' after scoring.
    """
    return model_quality.find_rescoring_backlog(
        _bronze(spark, data_dir), read_table(spark, data_dir, schemas.EMOTION_SCORES)
    )


def verdict_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the external model's scoring latency per day, to show when sentiment metrics are complete.

    A day is complete once `waiting` is zero. Delays are null for days with no predictions.
    """
    return model_quality.compute_scoring_latency(
        _bronze(spark, data_dir), read_table(spark, data_dir, schemas.EMOTION_SCORES)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of predictions for human review.

    Takes up to 50 comments per emotion and confidence level (high or lower), so that rare cases are also reviewed.
    """
    return model_quality.draw_stratified_sample(_read_comments(spark, data_dir))


# Ingestion


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's first three messages and total message count, as a quick check that comments are arriving."""
    return ingestion.preview_messages(
        read_table(spark, data_dir, schemas.TOPIC_MESSAGES)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and duplicate messages per log shard, which indicate data loss and producer retries."""
    return ingestion.audit_shards(read_table(spark, data_dir, schemas.TOPIC_MESSAGES))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection status per video, including failed requests and videos whose comments were never requested.

    This shows what to collect next and which videos are silently missing from the metrics.
    """
    return ingestion.compute_collection_coverage(
        _read_search_pages(spark, data_dir),
        read_table(spark, data_dir, schemas.THREAD_PAGES),
    )


def thread_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the order of saved comment pages, identifying orphaned pages and those whose next page is missing.

    This shows where the collection of a video's comments is incomplete.
    """
    return ingestion.resolve_page_order(
        read_table(spark, data_dir, schemas.THREAD_PAGES)
    )


def fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fetch lag in seconds per publish date, to show how long late arrivals keep changing a day's metrics."""
    return ingestion.compute_fetch_lag(_read_comments(spark, data_dir))


def comment_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize like count changes and edits across each comment's fetches, which Silver's deduplication discards."""
    return ingestion.summarize_refetch_changes(_bronze(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's violations of the warehouse's key and column length constraints, as a pre-load check."""
    checks = [
        count_violations(read_table(spark, data_dir, spec), spec)
        for spec in CHECKED_TABLES
    ]
    return reduce(DataFrame.unionByName, checks)
