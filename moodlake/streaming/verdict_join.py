"""Stream-stream join of messages with the external model's predictions, to identify unscored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.functions.instants import HOUR, period_index
from moodlake.operators.joins import many_to_many_join
from moodlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, struct_of
from moodlake.session import run_concurrently
from moodlake.sources.messages import get_accepted_messages
from moodlake.sources.stored import StoredTable
from moodlake.streaming.running import for_each_batch, get_time_bounds

_MESSAGE_KEY = ["shard", "msg_offset"]
_MESSAGE_FIELDS = {"shard": LONG, "msg_offset": LONG, "comment_id": STRING}
_PREDICTION_FIELDS = {
    "emotion_label": STRING,
    "emotion_score": DOUBLE,
    "scored_at": TIMESTAMP,
}

SEEN_MESSAGES = TableSpec(
    "seen_messages", struct_of(**_MESSAGE_FIELDS, appended_at=TIMESTAMP)
)
# Predictions may be exact duplicates. `row_no` distinguishes them so that a hot key can be spread across tasks.
SEEN_PREDICTIONS = TableSpec(
    "seen_verdicts", struct_of(comment_id=STRING, **_PREDICTION_FIELDS, row_no=LONG)
)
MATCHED_PREDICTIONS = TableSpec(
    "matched_verdicts", struct_of(**_MESSAGE_FIELDS, **_PREDICTION_FIELDS)
)


class PredictionJoin:
    """Joins each message to predictions for its comment made at most `max_delay` microseconds after it was appended.

    Spark's built-in stream-stream outer join requires a watermark, which drops late rows and delays output for the
    latest messages. This job persists both sides instead, and each batch appends the matches that involve its rows.
    A batch reads only the stored rows in its own time range, regardless of how old that range is.
    """

    def __init__(self, spark: SparkSession, root: str, max_delay: int = HOUR):
        self._messages = StoredTable(spark, root, SEEN_MESSAGES)
        self._verdicts = StoredTable(spark, root, SEEN_PREDICTIONS)
        self._matches = StoredTable(spark, root, MATCHED_PREDICTIONS)
        self._patience = max_delay
        self._progress = f"{root}/progress/{MATCHED_PREDICTIONS.name}"

    def start(
        self, message_log: DataFrame, predictions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        events = (
            get_accepted_messages(message_log)
            .select(SEEN_MESSAGES.columns)
            .unionByName(predictions, allowMissingColumns=True)
        )
        return for_each_batch(events, self.apply, self._progress, every)

    def apply(self, events: DataFrame, batch_label: str) -> None:
        is_message = F.col("msg_offset").isNotNull()
        messages = events.filter(is_message).select(SEEN_MESSAGES.columns)
        predictions = events.filter(~is_message).select(
            "comment_id", *_PREDICTION_FIELDS
        )
        predictions = predictions.withColumn("row_no", F.monotonically_increasing_id())

        with self._messages.listed_once(), self._verdicts.listed_once():
            scored_in_range = F.col("scored_at").between(
                *get_time_bounds(messages, "appended_at", after=self._patience)
            )
            appended_in_range = F.col("appended_at").between(
                *get_time_bounds(predictions, "scored_at", before=self._patience)
            )
            stored_predictions = self._verdicts.read_matching(
                messages.select("comment_id"), scored_in_range
            )
            stored_messages = self._messages.read_matching(
                predictions.select("comment_id"), appended_in_range
            )
            matches = self._pairs(messages, predictions.unionByName(stored_predictions))
            # Write the matches first: until they are committed, neither side's table may contain this batch.
            self._matches.append(
                matches.unionByName(self._pairs(stored_messages, predictions)),
                batch_label,
            )
            run_concurrently(
                events.sparkSession,
                [
                    lambda: self._messages.append(messages, batch_label),
                    lambda: self._verdicts.append(predictions, batch_label),
                ],
            )

    def read(self) -> DataFrame:
        """Return all matches, plus one row with null prediction columns for each message that is still unmatched."""
        # Messages are written after their matches, so reading messages first guarantees that their matches are visible.
        messages = self._messages.read_or_empty()
        matches = self._matches.read_or_empty()
        unmatched = messages.join(
            matches.select(_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_anti"
        ).select(*_MESSAGE_FIELDS)
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def _pairs(self, messages: DataFrame, predictions: DataFrame) -> DataFrame:
        """Range join messages to predictions by time period. A match can only be in the message's period or the next."""
        message_period = period_index(F.col("appended_at"), self._patience)
        binned_messages = messages.withColumn(
            "period", F.explode(F.array(message_period, message_period + 1))
        )
        binned_predictions = predictions.withColumn(
            "period", period_index(F.col("scored_at"), self._patience)
        )
        delay = F.unix_micros("scored_at") - F.unix_micros("appended_at")
        candidates = many_to_many_join(
            binned_messages,
            binned_predictions,
            ["comment_id", "period"],
            _MESSAGE_KEY,
            ["row_no", "scored_at"],
        )
        return candidates.filter(delay.between(0, self._patience)).select(
            MATCHED_PREDICTIONS.columns
        )
