"""Check each report against hand-computed results on small inputs covering ties, nulls and boundary values."""

import math
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from moodlake.registry import all_queries
from moodlake.schemas import INPUT_TABLES
from tests.building import add_input_file, make_comment, fetch, utc, weights
from tests.comparing import collect_sorted_rows

_IDS = count(1000)
MODEL = [weights("great", joy=2.0), weights("awful", anger=2.0)]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes the named input tables, leaves the rest empty, and returns a query runner."""

    def run_query(name):
        rows = collect_sorted_rows(all_queries()[name](spark, str(tmp_path)))
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    def write_tables(**tables):
        for spec in INPUT_TABLES:
            add_input_file(tmp_path, spec, tables.get(spec.name, []))
        return run_query

    return write_tables


def some(num_comments, label="joy", at="2026-01-05 10:00", **fields):
    """Build ``num_comments`` comments with the same field values and unique IDs."""
    fields = {"emotion_label": label, "published_at": at and utc(at), **fields}
    return [make_comment(str(next(_IDS)), **fields) for _ in range(num_comments)]


def hit(video_id, title="T", channel="C", released=None):
    return {
        "id": {"video_id": video_id},
        "snippet": {"title": title, "channel_title": channel, "published_at": released},
    }


def make_search(search_id, day, *hits, phrase="cats"):
    return {
        "search_id": search_id,
        "search_text": phrase,
        "fetched_at": january_timestamp(day),
        "hits": list(hits),
    }


def make_prediction(comment_id, at, label="joy", score=0.5):
    return {
        "comment_id": comment_id,
        "emotion_label": label,
        "emotion_score": score,
        "scored_at": at,
    }


def make_reviews(**labels_by_comment):
    pairs = [
        (comment_id, label)
        for comment_id, labels in labels_by_comment.items()
        for label in labels.split()
    ]
    return [
        {"review_id": next(_IDS), "comment_id": comment_id, "emotion_label": label}
        for comment_id, label in pairs
    ]


def january_timestamp(day, time="00:00"):
    return utc(f"2026-01-{day:02d} {time}")


def test_dashboard_panels(given):
    run_query = given(
        scored_comments=[
            make_comment("a", emotion_score=1.0),
            make_comment("b", emotion_score=0.95, published_at=None),
            make_comment(
                "c", emotion_label="anger", emotion_score=math.nan, video_id=None
            ),
            make_comment(
                "d",
                emotion_label="anger",
                emotion_score=None,
                published_at=january_timestamp(5, "23:59:59"),
            ),
            make_comment("e", emotion_label="JOY", emotion_score=1.5),
            make_comment("f", emotion_label=None, emotion_score=0.0),
        ]
    )
    assert run_query("kpi_summary") == [
        (6, 2, Decimal("33.3"), 2, Decimal("33.3"), "Anger")
    ]
    assert run_query("emotion_distribution") == [
        ("JOY", 1, 0.2),
        ("anger", 2, 0.4),
        ("joy", 2, 0.4),
    ]
    expected_hourly = [
        (10, "negative", 1),
        (10, "neutral", 2),
        (10, "positive", 1),
        (23, "negative", 1),
    ]
    assert run_query("sentiment_by_hour") == expected_hourly
    assert run_query("emotion_by_video") == [
        ("v1", "JOY", 1),
        ("v1", "anger", 1),
        ("v1", "joy", 2),
    ]
    assert run_query("confidence_histogram") == [(0, "neutral", 1), (19, "positive", 2)]
    expected_stats = [
        ("negative", None, None, None),
        ("neutral", 0.75, 0.0, 1.5),
        ("positive", 0.975, 0.95, 1.0),
    ]
    assert run_query("confidence_stats") == expected_stats
    assert run_query("high_confidence") == [
        ("a", "fine", "positive", 1.0, 1),
        ("e", "fine", "neutral", 1.5, 1),
    ]


def test_sentiment_time_cube(given):
    sunday = "2026-01-04 23:59:59"
    monday = "2026-01-05 00:00"
    comments = [
        *some(2, at=sunday, like_count=2**31 - 1),
        *some(1, at=monday, like_count=None, author=None),
    ]
    cells = {
        row[:4]: row[4:]
        for row in given(scored_comments=comments + some(1, at=None))(
            "sentiment_time_cube"
        )
    }
    assert len(cells) == 4 + 12 * 2
    assert (
        cells[None, None, None, None]
        == cells[date(2026, 1, 1), None, None, "positive"]
        == (3, 2**32 - 2, 1)
    )
    assert (cells[None, True, 23, None], cells[None, False, None, None]) == (
        (2, 2**32 - 2, 1),
        (1, 0, 0),
    )


def test_flatten_videos_and_video_catalog(given):
    hit_without_snippet = {"id": {"video_id": "v1"}, "snippet": None}
    run_query = given(
        search_pages=[
            make_search(1, 3, hit("v1", "older id")),
            make_search(
                2,
                3,
                hit("v1", "earlier place"),
                None,
                hit("v1", None, "D", "2025-12-01T01:00:00+01:00"),
                hit_without_snippet,
            ),
            make_search(3, 1, hit("v1", "earlier day"), hit("V1", released="soon")),
            make_search(4, 9),
        ]
    )
    assert [row[:2] for row in run_query("flatten_videos")] == [
        (1, 1),
        (2, 1),
        (2, 3),
        (2, 4),
        (3, 1),
        (3, 2),
    ]
    assert run_query("video_catalog") == [
        ("V1", "T", "C", None, january_timestamp(1), january_timestamp(1), 1),
        (
            "v1",
            None,
            "D",
            utc("2025-12-01"),
            january_timestamp(1),
            january_timestamp(3),
            4,
        ),
    ]


def test_title_history_and_sentiment_by_title(given):
    titles = [(2, "A"), (3, "A"), (4, "loses the tie"), (4, "B"), (5, None), (6, "A")]
    run_query = given(
        search_pages=[
            make_search(search_id, day, hit("v1", title))
            for search_id, (day, title) in enumerate(titles)
        ],
        scored_comments=[
            *some(1, at="2026-01-01"),
            *some(2, "fear", "2026-01-04"),
            *some(1, at="2027-01-01"),
        ],
    )
    assert run_query("video_title_history") == [
        ("v1", 1, "A", january_timestamp(2), january_timestamp(4)),
        ("v1", 2, "B", january_timestamp(4), january_timestamp(6)),
        ("v1", 3, "A", january_timestamp(6), None),
    ]
    expected_by_title = [
        ("v1", 1, "A", 0, 0, 0, None),
        ("v1", 2, "B", 2, 0, 2, -1.0),
        ("v1", 3, "A", 1, 1, 0, 1.0),
    ]
    assert run_query("sentiment_by_title") == expected_by_title


def test_sentiment_by_channel_search_and_video_age(given):
    released = "2026-01-05T10:00:00Z"
    run_query = given(
        search_pages=[
            make_search(
                1,
                1,
                hit("v1", released=released),
                hit("v2", released=released),
                hit("v3", channel=None),
            ),
            make_search(2, 2, hit("v1", released=released), phrase=" Cats "),
            make_search(3, 2, phrase="dogs"),
        ],
        scored_comments=[
            *some(1, at="2026-01-05 09:59:59"),
            *some(1, at="2026-01-06 10:00"),
            *some(2, "anger", "2026-01-06 09:59:59", video_id="v2"),
            *some(1, None, video_id="v3"),
            *some(3, video_id=None),
        ],
    )
    assert run_query("channel_sentiment") == [
        ("C", 2, 4, 2, 2, 0.0, "v1"),
        ("Unknown", 1, 4, 3, 0, 0.75, "v3"),
    ]
    assert run_query("search_sentiment") == [
        ("cats", 2, 3, 5, 2, 2, 0.0),
        ("dogs", 1, 0, 0, 0, 0, None),
    ]
    expected_by_age = [
        (None, 1, 4, 3, 0, 0.75),
        (-1, 1, 1, 1, 0, 1.0),
        (0, 1, 2, 0, 2, -1.0),
        (1, 1, 1, 1, 0, 1.0),
    ]
    assert run_query("sentiment_by_video_age") == expected_by_age


def test_video_scorecard(given):
    tied = [*some(10, video_id="a"), *some(11, video_id="b", author=None)]
    mixed = [
        *some(9, video_id="c", like_count=-1),
        *some(1, "fear", video_id="c", like_count=26, author="bo"),
    ]
    unranked = [*some(9, video_id="d"), *some(1, video_id=None)]
    assert given(scored_comments=tied + mixed + unranked)("video_scorecard") == [
        ("a", 10, 10, 0, 1, 1.0, 1.0, 1),
        ("b", 11, 11, 0, 0, 1.0, 1.0, 1),
        ("c", 10, 9, 1, 2, 0.8, -0.5, 3),
        ("d", 9, 9, 0, 1, 1.0, 1.0, None),
    ]


def test_sentiment_trend_fills_date_gaps_and_uses_seven_day_window(given):
    comments = [
        *some(3, at="2026-01-01"),
        *some(1, "fear", "2026-01-02"),
        *some(1, None, "2026-01-10"),
    ]
    assert [
        (row[1].day, *row[2:])
        for row in given(scored_comments=comments)("video_sentiment_trend")
    ] == [
        (1, 3, 3, 1.0, 3),
        (2, 1, 4, 0.5, 4),
        *[(day, 0, 4, 0.5, 4) for day in range(3, 8)],
        (8, 0, 1, -1.0, 4),
        (9, 0, 0, None, 4),
        (10, 1, 1, 0.0, 5),
    ]


def test_negative_surge_threshold_and_lookback_are_inclusive(given):
    def make_video_comments(video_id, baseline_date, num_positive):
        baseline = some(num_positive, at=baseline_date, video_id=video_id) + some(
            1, "fear", baseline_date, video_id=video_id
        )
        return (
            baseline
            + some(2, at="2026-01-09", video_id=video_id)
            + some(1, "fear", "2026-01-09", video_id=video_id)
        )

    comments = (
        make_video_comments("just", "2026-01-02", 11)
        + make_video_comments("stale", "2026-01-01", 11)
        + make_video_comments("mild", "2026-01-02", 10)
    )
    assert given(scored_comments=comments)("negative_surges") == [
        ("just", date(2026, 1, 9), 3, 1 / 3, 12, 1 / 12)
    ]


def test_top_comments(given):
    comments = [
        make_comment(comment_id, like_count=likes)
        for comment_id, likes in {"b": 5, "B": 5, "a": None, "c": -1}.items()
    ]
    run_query = given(
        scored_comments=[
            *comments,
            make_comment("x", emotion_label=None),
            make_comment("y", video_id=None),
        ]
    )
    expected_ranks = [
        ("neutral", 1, "x"),
        ("positive", 1, "B"),
        ("positive", 2, "b"),
        ("positive", 3, "c"),
    ]
    assert [row[1:4] for row in run_query("top_comments_per_video")] == expected_ranks


def test_author_retention_assigns_cohort_by_first_comment(given):
    tied = [make_comment("b", emotion_label="anger"), make_comment("a")]
    later = [
        *some(2, at="2026-01-19"),
        *some(1, at="2026-01-11 23:59", author="bo"),
        *some(1, author=""),
    ]
    cohort = date(2026, 1, 5), "positive"
    assert given(scored_comments=tied + later)("author_retention") == [
        (*cohort, 0, 2, 2, 1.0),
        (*cohort, 2, 1, 2, 0.5),
    ]


def test_audience_overlap_includes_pairs_at_five_percent_threshold(given):
    audiences = {"a": range(5), "b": range(100), "c": range(-96, 5), "d": range(4)}
    comments = [
        row
        for video_id, authors in audiences.items()
        for n in authors
        for row in some(2, video_id=video_id, author=str(n))
    ]
    anonymous = [
        row for video_id in audiences for row in some(1, video_id=video_id, author="")
    ]
    assert given(scored_comments=comments + anonymous)("audience_overlap") == [
        ("a", "b", 5, 100, 5, 0.05)
    ]


def test_communities_are_connected_components_linked_by_frequent_commenters(given):
    activity = [
        ("ann", "c", 3),
        ("ann", "b", 3),
        ("bo", "b", 4),
        ("bo", "a", 3),
        ("bo", "d", 2),
    ]
    activity += [("", "d", 3), ("", "a", 3)]
    comments = [
        row
        for author, video_id, n in activity
        for row in some(n, author=author, video_id=video_id)
    ]
    expected_communities = [
        ("a", 1, "a", 3),
        ("b", 2, "a", 3),
        ("c", 1, "a", 3),
        ("d", 0, "d", 1),
    ]
    assert (
        given(scored_comments=comments)("audience_communities") == expected_communities
    )


def test_advertiser_detection_at_threshold_boundaries(given):
    def make_author_comments(author, num_with_url, num_without_url, num_videos):
        url_comments = [
            some(1, None, author=author, video_id=f"v{n % num_videos}", has_url=True)
            for n in range(num_with_url)
        ]
        return sum(url_comments, some(num_without_url, author=author))

    comments = (
        make_author_comments("ad", 5, 5, 3)
        + make_author_comments("few", 5, 4, 3)
        + make_author_comments("chatty", 5, 6, 3)
        + make_author_comments("local", 9, 1, 2)
    )
    assert given(scored_comments=comments)("advertiser_accounts") == [
        ("ad", 3, 5, 10, 5, 0, 0.5)
    ]


def test_mentions_hashtags_and_links_use_latest_fetch(given):
    run_query = given(
        fetched_comments=[
            fetch(
                "a",
                text="@cy #gone http://gone.example",
                fetched_at="2026-01-01T00:00:00Z",
            ),
            fetch(
                "a",
                text="@bo @bo @ann #Fun #fun it&#39;s HTTP://WWW.Shop.example./x https://shop.example",
            ),
            fetch(
                "b",
                text="@ann @Cy #fun https://shop.example",
                author="bo",
                video_id=None,
            ),
            fetch("c", text='<a href="https://other.example#part">here</a>', author=""),
            fetch("d", text=None, author="cy"),
        ],
        emotion_scores=[
            make_prediction("a", january_timestamp(7), "joy"),
            make_prediction("a", january_timestamp(8), "fear"),
        ],
    )
    assert run_query("mention_influence") == [("ann", 1, 1, 0.5), ("bo", 1, 1, 0.5)]
    assert run_query("hashtag_sentiment") == [("fun", 2, 1, 0, 1, -0.5)]
    assert run_query("link_hosts") == [
        ("other.example", 1, 1, 0, None, None),
        ("shop.example", 2, 1, 2, "ann", 0.5),
    ]


def test_emotion_terms_and_frequent_terms(given):
    joy_comments = some(4, text_cleaned="The sun, the fun") + some(
        1, text_cleaned="the sun"
    )
    run_query = given(
        scored_comments=[
            *joy_comments,
            *some(1, "fear", text_cleaned="the"),
            *some(2, "JOY", text_cleaned="sun"),
        ]
    )
    assert run_query("emotion_terms") == [
        ("joy", "sun", 1, 5, 18 / 7),
        ("joy", "the", 2, 5, 9 / 7),
    ]
    positive_terms = [
        ("positive", "fun", 18, 4),
        ("positive", "sun", 18, 5),
        ("positive", "the", 18, 9),
    ]
    assert run_query("approx_frequent_terms") == [
        ("negative", "the", 1, 1),
        ("neutral", "sun", 2, 2),
        *positive_terms,
    ]


def test_different_texts_with_same_fetch_time_do_not_count_as_edit(given):
    tied = [
        fetch("tied", text="great"),
        fetch("tied", text="awful", fetched_at="2026-01-06T11:00:00+01:00"),
    ]
    edited = [
        fetch("a", text="great", like_count=9),
        fetch("a"),
        fetch("a", text="awful", fetched_at="2026-02-01"),
    ]
    run_query = given(fetched_comments=tied + edited, emotion_model=MODEL)
    assert run_query("edit_sentiment_shifts") == [("positive", "negative", 1)]


def test_model_evaluation_against_human_labels(given):
    run_query = given(
        scored_comments=[
            make_comment("a", emotion_score=1.0, text_cleaned="great"),
            make_comment("b", emotion_score=0.96, text_cleaned="awful"),
            make_comment("c", emotion_label="anger", emotion_score=0.5),
            make_comment("d", emotion_label="Joy"),
        ],
        review_labels=make_reviews(
            a="joy joy fear",
            b="joy anger unsure unsure",
            c="anger",
            d="unsure",
            unknown="joy",
        ),
        emotion_model=MODEL,
        emotion_lexicon=[{"word": "awful", "emotion_label": "fear"}],
    )
    confusion_matrix = [
        ("anger", "anger", 1, 0.5, 1.0),
        ("anger", "joy", 1, 0.5, 0.5),
        ("joy", "joy", 1, 1.0, 0.5),
    ]
    assert run_query("model_review_agreement") == confusion_matrix
    assert run_query("confidence_calibration") == [
        (10, 1, 0.5, 1.0, 2 / 3, 1.0),
        (19, 2, 0.98, 0.5, 0.5, 2 / 3),
    ]
    expected_metrics = [
        ("lexicon", 3, 0.0, 1 / 3),
        ("stored", 3, 2 / 3, 2 / 3),
        ("word_weights", 3, 2 / 3, 2 / 3),
    ]
    assert run_query("scorer_comparison") == expected_metrics


def test_accuracy_by_script_counts_all_comments_but_evaluates_only_scored(given):
    run_query = given(
        scored_comments=[
            make_comment("a"),
            make_comment("b", emotion_label="neutral"),
            make_comment("c", emotion_label="JOY"),
            make_comment("d", text_cleaned="привет", emotion_label=None),
            make_comment("e", text_cleaned="ok привет"),
            make_comment("f", text_cleaned=None, emotion_label=None),
        ],
        review_labels=make_reviews(a="joy", c="joy", d="joy"),
    )
    assert run_query("accuracy_by_script") == [
        ("latin", 3, 2, 0.5, 1, 1.0),
        ("mixed", 1, 1, 0.0, 0, None),
        ("no_letters", 1, 0, None, 0, None),
        ("other", 1, 0, None, 0, None),
    ]


def test_emotion_drift_requires_labels_in_previous_week(given):
    second_week = [
        *some(1, at="2026-01-12"),
        *some(3, "fear", "2026-01-18 23:59"),
        *some(1, None, "2026-01-13"),
    ]
    assert given(scored_comments=[*some(2), *second_week, *some(1, at="2026-01-26")])(
        "emotion_drift"
    ) == [
        (date(2026, 1, 5), 2, 0.0, None),
        (date(2026, 1, 12), 5, 0.2, 0.75),
        (date(2026, 1, 26), 1, 0.0, None),
    ]


def test_rescoring_backlog_and_daily_scoring_latency(given):
    ingestion_days = {
        "edited": 1,
        "in time": 1,
        "invalid": 1,
        "unscored": 1,
        "alone": 2,
    }
    edit_fields = {
        "text": "new",
        "fetched_at": "2026-02-01",
        "processed_at": january_timestamp(3),
    }
    edits = [fetch("edited", **edit_fields), fetch("in time", **edit_fields)]
    run_query = given(
        fetched_comments=[
            fetch(comment_id, processed_at=january_timestamp(day))
            for comment_id, day in ingestion_days.items()
        ]
        + edits,
        emotion_scores=[
            make_prediction("edited", january_timestamp(1, "00:00:10")),
            make_prediction("in time", january_timestamp(1, "00:00:20.9")),
            make_prediction("in time", january_timestamp(3)),
            make_prediction("invalid", january_timestamp(1, "00:01"), score=1.01),
            make_prediction("unknown", january_timestamp(1)),
        ],
    )
    expected_reasons = [
        ("alone", "unscored"),
        ("edited", "edited"),
        ("invalid", "invalid"),
        ("unscored", "unscored"),
    ]
    assert [
        (row[0], row[2]) for row in run_query("rescoring_backlog")
    ] == expected_reasons
    assert run_query("verdict_delay") == [
        (date(2026, 1, 1), 4, 1, 20, 60, 60),
        (date(2026, 1, 2), 1, 1, None, None, None),
    ]


def test_topic_peek_and_offset_audit(given):
    valid_payload = b'{"author": "ann", "text": "%b"}' % ("🙂" * 61).encode()
    # The truncated payload is synthetic test data.
    messages = [
        (0, 7, 2, valid_payload),
        (0, 8, 2, valid_payload[:-1]),
        (0, 10, 2, None),
        (0, 14, 2, None),
        (1, 1, 1, valid_payload),
    ]
    columns = ["shard", "msg_offset", "appended_at", "payload"]
    run_query = given(
        topic_messages=[
            dict(zip(columns, (*row[:2], january_timestamp(row[2]), row[3])))
            for row in messages
        ]
    )
    assert run_query("topic_peek") == [
        (0, 7, "ann", "🙂" * 60, 5),
        (0, 8, None, None, 5),
        (0, 10, None, None, 5),
    ]
    assert run_query("topic_offset_audit") == [
        (0, 4, 7, 14, 2, 4, 3, 1),
        (1, 1, 1, 1, 0, 0, 0, 0),
    ]


def test_pagination_chains_and_collection_coverage(given):
    pages = [
        ("a", None, '{"nextPageToken": "x", "items": [{}, {}]}'),
        ("a", None, '{"nextPageToken": "x", "items": []}'),
        ("a", "x", '{"nextPageToken": "lost", "items": [{}]}'),
        ("a", "y", '{"error": {"code": 500}}'),
        ("b", "x", None),
        ("c", None, '{"items": []}'),
    ]
    columns = ["response_id", "video_id", "page_token", "body"]
    responses = [
        dict(zip(columns, (response_id, *page)))
        for response_id, page in enumerate(pages)
    ]
    run_query = given(
        thread_pages=responses,
        search_pages=[make_search(1, 1, hit("a"), hit("d"), hit("d"))],
    )
    expected_chains = [
        (1, 0, False),
        (1, 1, False),
        (2, 0, True),
        (None, None, False),
        (None, None, False),
        (1, 5, False),
    ]
    assert [row[2:] for row in run_query("thread_page_chains")] == expected_chains
    assert run_query("collection_coverage") == [
        ("a", 1, 4, 1, 3, "partly_failed"),
        ("b", 0, 1, 1, 0, "failed"),
        ("c", 0, 1, 0, 0, "collected"),
        ("d", 2, 0, 0, 0, "not_requested"),
    ]


def test_fetch_lag(given):
    fetch_times = [
        january_timestamp(5, "09:59:59.5"),
        january_timestamp(5, "10:00"),
        january_timestamp(6, "10:00:00.9"),
        january_timestamp(6, "10:00:01"),
        None,
    ]
    comments = [
        row for fetched_at in fetch_times for row in some(1, fetched_at=fetched_at)
    ]
    assert given(scored_comments=comments)("fetch_lag") == [
        (date(2026, 1, 5), 4, 1, 1, 0, 86401, 86401)
    ]


def test_refetches_and_key_violations(given):
    history = [
        (1, 9, "x"),
        (2, 4, None),
        (2, 3, "loses"),
        (3, None, "x"),
        (3, None, "x"),
    ]
    fetches = [
        fetch("a", fetched_at=f"2026-01-0{day}", like_count=likes, text=text)
        for day, likes, text in history
    ]
    run_query = given(
        fetched_comments=[
            *fetches,
            fetch("b", author="é" * 255),
            fetch("b", fetched_at="?", author="e" * 256),
        ]
    )
    assert run_query("comment_refetch_changes") == [
        ("a", 3, january_timestamp(1), january_timestamp(3), -5, 2)
    ]
    assert run_query("key_violations")[1:3] == [
        ("emotion_scores", 0, 0, 0, 0, 0),
        ("fetched_comments", 7, 0, 2, 5, 1),
    ]


def test_star_integrity_counts_each_violation_type_separately(given):
    facts = [(1, "a", 10), (1, "a", 10), (2, "a", 10), (3, "b", 99), (3, "c", None)]
    videos = [(10, "v"), (10, "V"), (11, "v"), (12, None), (12, None), (13, None)]
    run_query = given(
        star_facts=[
            dict(zip(("sentiment_sk", "comment_id", "video_sk"), fact), author_sk=7)
            for fact in facts
        ],
        star_videos=[dict(zip(("video_sk", "video_id"), video)) for video in videos],
        star_authors=[{"author_sk": 7, "author_name": "ann"}],
    )
    assert run_query("star_integrity") == [
        ("author_sk", 5, 0, 0, 1, 0, 0, 0, 0, 0),
        ("sentiment_sk", 5, 0, 0, 5, 0, 2, 1, 1, 1),
        ("time_sk", 5, 5, 0, 0, 0, 0, 0, 0, 0),
        ("video_sk", 5, 1, 1, 6, 4, 2, 1, 1, 2),
    ]
