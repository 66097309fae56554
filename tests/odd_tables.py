"""A full set of small input tables covering realistic edge cases.

All data is synthetic, including the corrupted messages and texts. Values are sampled from short lists, so ties and
duplicates are common. Each table is skewed, with one hot key holding about a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from moodlake import schemas
from moodlake.functions.sentiment import EMOTIONS
from tests.building import add_input_file, utc, weights

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
VIDEOS = ["hot", "Hot", "hot ", "", "～", "🎬", "İ", "v1", "v2", "v" * 256, None]
AUTHORS = [
    "flood",
    "ann",
    "Ann",
    "ann ",
    "josé",
    "jose\u0301",
    "bo_1",
    "cy",
    "di",
    "🙂" * 255,
    "x" * 256,
    "",
    None,
]
LABELS = [*EMOTIONS, "Joy", "joy ", "unsure", "", "a label that is far too long", None]
SCORES = [
    0.97,
    0.0,
    0.05,
    0.35,
    0.5,
    0.95,
    0.951,
    1.0,
    1.5,
    -0.25,
    math.nan,
    math.inf,
    None,
]
LIKES = [0, 1, 2, 7, -1, 2**31 - 1, -(2**31), None]
TITLES = ["First", "first", "Tips &amp; tricks", "", "t" * 300, None]

RAW_TEXTS = [
    "great <b>GREAT</b> video #Fun #fun @ann",
    "awful &amp;amp; dull&#39;s &notit; &#x1F600; &#128;&#0; &bogus; AT&T",
    "see HTTP://WWW.Example.test./a and https://www.example.test/b?x=1&y=2 @bo_1 @flood",
    '<a href="http://shop.test">buy</a> www.shop.test http://~x https://',
    "a &lt;b&gt;x&lt;/b&gt; y &num;tag &#35;other #naïve @josé @nobody",
    "İSTANBUL ΟΔΟΣ great\u00a0\u2003awful\x1c\r\nscary @cy",
    "filler " * 512 + "awful awful",
    'quote " backslash \\ line\nbreak @di @Ann',
    "   ",
    "",
    None,
]
CLEAN_TEXTS = [
    "great great video",
    "awful and scary",
    "great awful",
    "WILD, wild! so_wild 42",
    "straße οδος 猫 e\u0301",
    "filler " * 512 + "awful awful",
    "not bad ",
    "🎉🎉",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    "2026-01-14T23:59:59.999999Z",
    "2026-01-15T00:00:00Z",
    "2026-01-15T05:45:00+05:45",
    "2026-01-14T19:00:00.1234567-05:00",
    " 2026-01-16 08:00:00 ",
    "2026-01-17",
    "1969-12-31T23:59:59.5Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59.999999Z",
    "2026-02-30T00:00:00Z",
    "2026-01-01T25:00:00Z",
    "yesterday",
    "",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "not json",
    "null",
    "7",
    "[]",
    '[{"comment_id": "a"}]',
    '{"comment_id": "cut',
    "{}",
]

DAYS = [
    "2026-01-14",
    "2025-12-28",
    "2025-12-29",
    "2026-01-01",
    "2026-01-13",
    "2026-01-15",
    "2026-01-20",
    "2026-01-21",
]
TIMES_OF_DAY = [
    "00:00",
    "00:15",
    "00:30",
    "01:00",
    "01:00:00.000001",
    "01:30:00.000002",
    "23:59:59.999999",
]


class _EdgeCaseGenerator(random.Random):
    def pick(self, values: Sequence):
        """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self) -> datetime:
        return utc(f"{self.pick(DAYS)} {self.choice(TIMES_OF_DAY)}")

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def comment_id(self) -> str:
        return self.pick(["copied", "", "Copied", "🆔", *(f"c{i}" for i in range(90))])

    def record(self) -> dict:
        return {
            "comment_id": self.comment_id(),
            "video_id": self.pick(VIDEOS),
            "author": self.pick(AUTHORS),
            "text": self.choice(RAW_TEXTS),
            "published_at": self.pick(TIMESTAMP_STRINGS),
            "like_count": self.pick(LIKES),
            "fetched_at": self.choice(TIMESTAMP_STRINGS),
        }

    def payload(self) -> bytes | None:
        overrides = [{"comment_id": value} for value in (None, 7, True)]
        overrides += [
            {"like_count": value} for value in ("3", 2.5, 3.0, True, 2**31, 10**30)
        ]
        record = {
            **self.record(),
            **self.pick([{}, {"Author": "other", "extra": [1]}, *overrides]),
        }
        valid_json = json.dumps(
            {name: value for name, value in record.items() if self.random() < 0.95}
        )
        text = self.pick(
            [json.dumps({"comment_id": "copied"}), *[valid_json] * 40, *MALFORMED_JSON]
        )
        return None if text is None else text.encode()

    def thread_body(self, next_token: str | None) -> str | None:
        def make_item() -> dict:
            record = self.record()
            field_mapping = {
                "authorDisplayName": "author",
                "textDisplay": "text",
                "publishedAt": "published_at",
            }
            fields = {
                name: record[field]
                for name, field in {**field_mapping, "likeCount": "like_count"}.items()
            }
            snippet = {
                name: value for name, value in fields.items() if self.random() < 0.8
            }
            return {
                "id": self.or_null(record["comment_id"]),
                "snippet": {"topLevelComment": {"snippet": snippet}},
            }

        items = [
            self.pick([make_item(), make_item(), make_item(), {}, None])
            for _ in range(self.randrange(4))
        ]
        valid_json = json.dumps({"nextPageToken": next_token, "items": items})
        return self.pick(
            [
                *[valid_json] * 30,
                valid_json[:-2],
                '{"error": {"code": 403}}',
                *MALFORMED_JSON,
            ]
        )

    def search_hit(self) -> dict | None:
        snippet = {
            "title": self.pick(TITLES),
            "channel_title": self.choice(["One", "Unknown", "", None]),
        }
        snippet["published_at"] = self.pick(TIMESTAMP_STRINGS)
        video_id = self.pick([*VIDEOS[:-3], "only listed", None])
        return self.or_null(
            {
                "id": self.or_null({"video_id": video_id}),
                "snippet": self.or_null(snippet),
            }
        )

    def scored_comment(self, index: int) -> dict:
        author = self.pick(AUTHORS)
        return {
            "comment_id": f"s{index}",
            "video_id": self.pick(VIDEOS),
            "author": author,
            "text_cleaned": self.choice(CLEAN_TEXTS),
            "published_at": self.or_null(self.instant()),
            "like_count": self.pick(LIKES),
            "has_url": self.or_null(author == "flood" or self.random() < 0.1),
            "emotion_label": self.pick(LABELS),
            "emotion_score": self.choice(SCORES),
            "fetched_at": self.or_null(self.instant()),
        }

    def stored_day(self, video_id: str, day: str) -> dict:
        measures = {
            "total_comments": 1,
            "avg_likes": Decimal("0.00"),
            "avg_length": Decimal("11.00"),
            "url_count": 0,
        }
        values = {
            name: self.or_null(value)
            for name, value in {**measures, "created_at": self.instant()}.items()
        }
        return {"video_id": video_id, "comment_date": date.fromisoformat(day), **values}


def generate_edge_case_rows(seed: int = 0) -> dict[schemas.TableSpec, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    shard_offsets = [
        (0, 2**16 + delta) for delta in range(-150, 150, gen.choice([1, 2]))
    ]
    shard_offsets += [
        (1, offset) for offset in (0, 1, 5, 2**32 - 1, 2**32, 2**50)
    ] + [(-1, 9)]
    page_tokens = [None, *(f"t{i}" for i in range(8)), ""]
    pre_epoch_fields = {"video_id": "old", "published_at": utc("1969-12-31 23:59:59.5")}
    return {
        schemas.TOPIC_MESSAGES: [
            {
                "shard": shard,
                "msg_offset": offset,
                "appended_at": gen.instant(),
                "payload": gen.payload(),
            }
            for shard, offset in shard_offsets
            if shard or gen.random() < 0.9
        ],
        schemas.THREAD_PAGES: [
            {
                "response_id": i,
                "video_id": gen.pick(VIDEOS[:4]),
                "page_token": gen.choice(page_tokens),
            }
            | {
                "fetched_at": gen.instant(),
                "body": gen.thread_body(gen.choice(page_tokens)),
            }
            for i in range(70)
        ],
        schemas.SEARCH_PAGES: [
            {
                "search_id": i,
                "search_text": gen.pick(
                    ["tips", " Tips ", "tips\t", "ΟΔΟΣ", "", f"rare {i}"]
                ),
            }
            | {
                "fetched_at": gen.instant(),
                "hits": gen.or_null([gen.search_hit() for _ in range(i % 5)]),
            }
            for i in range(80)
        ],
        schemas.FETCHED_COMMENTS: [
            record
            for record in (
                {**gen.record(), "processed_at": gen.instant()} for _ in range(300)
            )
            for _ in range(gen.choice([1, 1, 1, 2]))
        ],
        schemas.EMOTION_SCORES: [
            {"comment_id": gen.comment_id(), "emotion_label": gen.pick(LABELS)}
            | {"emotion_score": gen.pick(SCORES), "scored_at": gen.instant()}
            for _ in range(200)
        ],
        schemas.SCORED_COMMENTS: [
            gen.scored_comment(-1) | pre_epoch_fields,
            *map(gen.scored_comment, range(500)),
        ],
        schemas.REVIEW_LABELS: [
            {"review_id": i, "comment_id": f"s{gen.pick(range(0, 600, 3))}"}
            | {"emotion_label": gen.pick(LABELS), "reviewed_at": gen.instant()}
            for i in range(500)
        ],
        schemas.DAILY_STATS: [
            gen.stored_day(video_id, day)
            for video_id in (*VIDEOS[:7], "gone")
            for day in DAYS[:6]
        ],
        schemas.KNOWN_VIDEOS: [
            {
                "video_sk": key,
                "video_id": video_id,
                "title": gen.choice(TITLES),
                "category": gen.or_null("Crafts"),
            }
            for key, video_id in {
                -3: "hot",
                0: None,
                1: "v2",
                2: None,
                2**40: "gone",
                2**63 - 1: "🎬",
            }.items()
        ],
        schemas.STAR_FACTS: [
            {
                "sentiment_sk": gen.pick(range(-5, 300)),
                "comment_id": gen.or_null(gen.comment_id()),
            }
            | {
                key: gen.or_null(gen.pick(range(30)))
                for key in ("time_sk", "video_sk", "author_sk")
            }
            for _ in range(200)
        ],
        schemas.STAR_TIMES: [
            {"time_sk": gen.pick(range(40)), "time_value": gen.or_null(gen.instant())}
            for _ in range(40)
        ],
        schemas.STAR_VIDEOS: [
            {"video_sk": gen.pick(range(40)), "video_id": gen.pick(VIDEOS)}
            for _ in range(20)
        ],
        schemas.STAR_AUTHORS: [
            {"author_sk": gen.pick(range(40)), "author_name": gen.pick(AUTHORS)}
            for _ in range(30)
        ],
        schemas.EMOTION_LEXICON: [
            {"word": word, "emotion_label": label}
            for label, words in {
                "joy": "great,GREAT,wild,not bad",
                "anger": "awful,awful",
                "Fear": "wild,ΟΔΟΣ",
            }.items()
            for word in words.split(",")
        ],
        schemas.EMOTION_MODEL: [
            weights("great", joy=2.0, surprise=0.5),
            weights("awful", anger=2.0, disgust=2.0),
            weights(
                "scary", fear=900.0, joy=math.nan, sadness=math.inf, anger=-math.inf
            ),
            weights("wild", surprise=1.0, neutral=1.0),
            weights("οδος", sadness=0.25),
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write each table as two files so that groups span multiple input partitions."""
    for spec, rows in generate_edge_case_rows(seed).items():
        add_input_file(data_dir, spec, rows[::2])
        add_input_file(data_dir, spec, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for spec in schemas.INPUT_TABLES:
        add_input_file(data_dir, spec, [])
    return str(data_dir)
