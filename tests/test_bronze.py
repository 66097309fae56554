"""Tests for publishing saved API responses to the message log and loading Bronze. Malformed payloads are synthetic."""

import json
from functools import partial

from moodlake.plans.bronze import load_bronze, quarantine_messages
from moodlake.plans.collection import publish_comments
from moodlake.schemas import THREAD_PAGES
from moodlake.sources import messages
from moodlake.sources.messages import RECORD_FIELDS
from tests.building import make_bronze_df, fetch, make_message_log_df, table, utc
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_publishes_comments_and_counts_invalid_responses(spark, tmp_path):
    def make_item(comment_id, **fields):
        return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": fields}}}

    valid_body = json.dumps(
        {
            "items": [
                make_item("a", textDisplay="hi"),
                make_item("b", likeCount=None),
                make_item("c", likeCount=4),
                7,
            ]
        }
    )
    bodies = [valid_body, valid_body[:-3], '{"error": {"code": 403}}', "{}", None]
    pages = [
        {"video_id": "v", "fetched_at": utc("2026-01-05 09:03:07.25"), "body": body}
        for body in bodies
    ]
    log_dir = str(tmp_path / "log")

    result = publish_comments(
        table(spark, THREAD_PAGES, pages),
        partial(messages.send_to_folder, path=log_dir),
    )

    assert result.counts == {
        "responses_read": 5,
        "error_responses": 1,
        "unreadable_responses": 2,
        "messages_sent": 3,
    }
    sent_records = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(
            messages.read_log_folder(spark, log_dir).select("payload")
        )
    ]
    assert [
        (record["comment_id"], record["like_count"]) for record in sent_records
    ] == [("a", 0), ("b", None), ("c", 4)]
    assert (
        list(sent_records[0]) == RECORD_FIELDS
        and sent_records[0]["fetched_at"] == "2026-01-05T09:03:07.250000Z"
    )


def test_records_round_trip_through_log_with_unique_shard_offsets(spark, tmp_path):
    texts = ['"quoted" \\ back', "two\r\nlines\t\0", "🎉 猫 \u2028", "", None]
    records_df = make_bronze_df(
        spark, *[fetch(str(text), text=text, like_count=-(2**31)) for text in texts]
    )
    log_dir = str(tmp_path / "log")
    for _ in range(2):
        messages.send_to_folder(records_df, log_dir)
    log_df = messages.get_accepted_messages(messages.read_log_folder(spark, log_dir))
    assert_same_rows(
        log_df.select(RECORD_FIELDS), records_df.union(records_df).select(RECORD_FIELDS)
    )
    assert log_df.select("shard", "msg_offset").distinct().count() == 10


def test_bronze_keeps_duplicate_and_mistyped_records_but_drops_missing_keys(
    spark, warehouse
):
    mistyped_payloads = [
        {"comment_id": 7, "like_count": "3"},
        {"comment_id": "b", "like_count": 2**31},
    ]
    dropped_payloads = [
        None,
        b"",
        b"not json",
        b'{"comment_id": "cut", "te',
        b'[{"comment_id": "a"}]',
        {"Comment_ID": "a"},
    ]
    log_df = make_message_log_df(
        spark, fetch("a"), fetch("a"), *mistyped_payloads, *dropped_payloads
    )
    for run_time in (utc("2026-02-01"), utc("2026-02-02")):
        assert load_bronze(log_df, warehouse.bronze, run_time).counts == {
            "messages_read": 10,
            "records_written": 4,
        }
        bronze_rows = collect_sorted_rows(
            warehouse.bronze.read().select("comment_id", "like_count", "processed_at")
        )
        assert bronze_rows == [
            ("7", None, run_time),
            ("a", 1, run_time),
            ("a", 1, run_time),
            ("b", None, run_time),
        ]


def test_numbers_in_string_fields_use_spark_formatting(spark, warehouse):
    numbers = [b"12345678901234567890123", b"1.50", b"12345678901234567890.123"]
    load_bronze(
        make_message_log_df(
            spark, *[b'{"comment_id": %b}' % number for number in numbers]
        ),
        warehouse.bronze,
    )
    expected = [("1.2345678901234567E19",), ("1.5",), ("12345678901234567890123",)]
    assert collect_sorted_rows(warehouse.bronze.read().select("comment_id")) == expected


def test_pathological_payloads_do_not_fail_load(spark, warehouse):
    deeply_nested = (
        b'{"comment_id": "deep", "like_count": ' + b"[" * 5000 + b"]" * 5000 + b"}"
    )
    long_number = b'{"comment_id": "long", "like_count": ' + b"9" * 5000 + b"}"
    duplicate_keys = b'{"comment_id": "twice", "like_count": {"a": 1, "a": 2}}'
    log_df = make_message_log_df(
        spark,
        fetch("sound"),
        b"\xff\xfe\x00",
        b"\x00\x00\x00{",
        deeply_nested,
        long_number,
        duplicate_keys,
    )
    assert load_bronze(log_df, warehouse.bronze).counts["messages_read"] == 6
    assert ("sound",) in collect_sorted_rows(
        warehouse.bronze.read().select("comment_id")
    )


def test_empty_log_leaves_bronze_unchanged(spark, warehouse):
    load_bronze(make_message_log_df(spark), warehouse.bronze)
    assert not warehouse.bronze.exists()
    load_bronze(make_message_log_df(spark, fetch("a")), warehouse.bronze)
    load_bronze(make_message_log_df(spark), warehouse.bronze)
    assert warehouse.bronze.read().count() == 1


def test_quarantine_stores_first_validation_error_and_raw_payload(spark, warehouse):
    invalid_records = [
        fetch("a", video_id=None, like_count=1.5),
        fetch("a", published_at="soon"),
        fetch("a", like_count=True),
    ]
    log_df = make_message_log_df(
        spark, None, b"\xff{", {}, *invalid_records, fetch("a", like_count=None)
    )
    assert quarantine_messages(log_df, warehouse.quarantine).counts == {
        "faulty_messages": 6,
        "dropped": 3,
    }
    quarantine_df = warehouse.quarantine.read()
    assert [
        reason
        for _, reason in collect_sorted_rows(
            quarantine_df.select("msg_offset", "reason")
        )
    ] == [
        *("empty_payload", "not_json_object", "missing_comment_id"),
        *("missing_video_id", "bad_published_at", "bad_like_count"),
    ]
    assert (
        collect_sorted_rows(quarantine_df.select("msg_offset", "payload"))
        == collect_sorted_rows(log_df.select("msg_offset", "payload"))[:6]
    )
