"""Sessionization of comments by author, to detect spam and bursts of negativity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.functions.instants import MINUTE, period_index
from moodlake.functions.sentiment import is_negative
from moodlake.functions.text import has_author
from moodlake.operators.joins import lookup_join
from moodlake.schemas import LONG, STRING, TIMESTAMP, TableSpec, struct_of
from moodlake.sources.scratch import ScratchSpace
from moodlake.sources.stored import DELETED, StoredTable
from moodlake.streaming.running import get_bounds, for_each_batch, get_time_bounds

_SESSION_FIELDS = {
    "author": STRING,
    "session_start": TIMESTAMP,
    "session_end": TIMESTAMP,
    "comments": LONG,
    "negative_count": LONG,
}

AUTHOR_SESSIONS = TableSpec(
    "author_sessions",
    struct_of(**_SESSION_FIELDS, videos=LONG),
    key=("author", "session_start"),
)

# The videos that an author commented on in each time slot. Distinct counts are not additive, so they are recomputed.
AUTHOR_VISITS = TableSpec(
    "author_visits", struct_of(author=STRING, slot=LONG, video_id=STRING)
)


class AuthorSessions:
    """Maintains sessions that end after more than `gap` microseconds of inactivity. A late comment can merge two.

    Time is divided into slots of length `gap`. An author's comments in one slot always share a session, so they
    are pre-aggregated before sorting, which limits even a high-volume author to one row per slot.
    Each batch reads only the stored sessions and visits in the time range it can affect.
    """

    def __init__(self, spark: SparkSession, root: str, gap: int = 30 * MINUTE):
        self._sessions = StoredTable(spark, root, AUTHOR_SESSIONS)
        self._visits = StoredTable(spark, root, AUTHOR_VISITS)
        self._gap = gap
        self._progress = f"{root}/progress/{AUTHOR_SESSIONS.name}"

    def start(self, comments: DataFrame, every: str | None = None) -> StreamingQuery:
        valid_comments = comments.filter(
            has_author() & F.col("published_at").isNotNull()
        )
        events = valid_comments.select(
            "author", "published_at", "video_id", "emotion_label"
        )
        return for_each_batch(events, self.apply, self._progress, every)

    def apply(self, comments: DataFrame, batch_label: str) -> None:
        comments = comments.withColumn(
            "slot", period_index(F.col("published_at"), self._gap)
        )
        with self._visits.listed_once(), self._sessions.listed_once(), ScratchSpace(
            comments.sparkSession
        ) as scratch:
            self._visits.append(
                comments.select(AUTHOR_VISITS.columns).dropna().distinct(), batch_label
            )
            spans = scratch.materialize(self._affected_spans(comments))
            superseded_sessions = spans.filter(
                ~F.col("is_new") & (F.col("session_start") != F.col("joint_start"))
            )
            tombstones = superseded_sessions.select(
                *AUTHOR_SESSIONS.key, F.lit(True).alias(DELETED)
            )
            self._sessions.merge(
                self._joined_sessions(spans).unionByName(
                    tombstones, allowMissingColumns=True
                ),
                batch_label,
            )

    def read(self) -> DataFrame:
        return self._sessions.read_or_empty()

    def _affected_spans(self, comments: DataFrame) -> DataFrame:
        """Return the batch's slots and the stored sessions they affect, with the merged session's start in `joint_start`."""
        slots = comments.groupBy("author", "slot").agg(
            F.min("published_at").alias("session_start"),
            F.max("published_at").alias("session_end"),
            F.count("*").alias("comments"),
            F.count_if(is_negative()).alias("negative_count"),
        )
        range_start, range_end = get_time_bounds(
            comments, "published_at", self._gap, self._gap
        )
        overlaps_range = (F.col("session_end") >= range_start) & (
            F.col("session_start") <= range_end
        )
        stored_sessions = self._sessions.read_matching(
            comments.select("author"), overlaps_range
        )
        spans = slots.select(*_SESSION_FIELDS, F.lit(True).alias("is_new")).union(
            stored_sessions.select(*_SESSION_FIELDS, F.lit(False))
        )

        author_window = Window.partitionBy("author").orderBy("session_start", "is_new")
        prev_max_end = F.max("session_end").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.coalesce(
            F.unix_micros("session_start") - F.unix_micros(prev_max_end) <= self._gap,
            F.lit(False),
        )
        return (
            spans.withColumn(
                "joint_start", F.when(~is_within_gap, F.col("session_start"))
            )
            .withColumn("joint_start", F.max("joint_start").over(author_window))
            .withColumn(
                "affected",
                F.bool_or("is_new").over(Window.partitionBy("author", "joint_start")),
            )
            .filter("affected")
        )

    def _joined_sessions(self, spans: DataFrame) -> DataFrame:
        session_key = list(AUTHOR_SESSIONS.key)
        sessions = spans.groupBy(
            "author", F.col("joint_start").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            F.sum("comments").alias("comments"),
            F.sum("negative_count").alias("negative_count"),
        )
        first_slot, last_slot = (
            period_index(F.col(name), self._gap)
            for name in ("session_start", "session_end")
        )
        slots = sessions.select(
            *session_key, F.explode(F.sequence(first_slot, last_slot)).alias("slot")
        )
        visits = self._visits.read().filter(
            F.col("slot").between(*get_bounds(spans, first_slot, last_slot))
        )
        video_counts = (
            lookup_join(visits, slots, ["author", "slot"], ["video_id"], "inner")
            .groupBy(session_key)
            .agg(F.count_distinct("video_id").alias("videos"))
        )
        return sessions.join(video_counts, session_key, "left").fillna({"videos": 0})
