"""Daily statistics per video, updated incrementally for late-arriving and refetched comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodlake.functions.instants import utc_date
from moodlake.plans.daily import DAY_KEY, rounded_average
from moodlake.plans.silver import FETCH_ORDER, clean_fetches, get_newer_fetches
from moodlake.schemas import DATE, LONG, SILVER, STRING, TableSpec, struct_of
from moodlake.sources.messages import RECORD_FIELDS
from moodlake.sources.scratch import ScratchSpace
from moodlake.sources.stored import DELETED, StoredTable
from moodlake.streaming.running import for_each_batch

_CONTRIBUTION_COLUMNS = (
    "video_id",
    "published_at",
    "like_count",
    "text_length",
    "has_url",
)

# The latest fetch of each comment, with its ordering columns and its contribution to the daily sums.
COUNTED_FETCHES = TableSpec(
    "counted_fetches",
    StructType(
        [
            f
            for f in SILVER.schema
            if f.name
            in ("comment_id", "published_text", *FETCH_ORDER, *_CONTRIBUTION_COLUMNS)
        ]
    ),
    key=SILVER.key,
    bucketed=True,
)

# Store sums rather than averages so that a contribution can be retracted.
DAILY_SUMS = TableSpec(
    "daily_sums",
    struct_of(
        video_id=STRING,
        comment_date=DATE,
        comments=LONG,
        liked=LONG,
        likes=LONG,
        length=LONG,
        urls=LONG,
    ),
    key=tuple(DAY_KEY),
)


class DailyStatistics:
    """Updates only the days affected by a batch, adding each newer fetch and retracting the one it replaces."""

    def __init__(self, spark: SparkSession, root: str):
        self._fetches = StoredTable(spark, root, COUNTED_FETCHES)
        self._sums = StoredTable(spark, root, DAILY_SUMS)
        self._progress = f"{root}/progress/{DAILY_SUMS.name}"

    def start(self, bronze: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(
            bronze.select(RECORD_FIELDS), self.apply, self._progress, every
        )

    def apply(self, records: DataFrame, batch_label: str) -> None:
        with self._fetches.listed_once(), self._sums.listed_once():
            self._correct_sums(self._store_newer(records, batch_label), batch_label)

    def _store_newer(self, records: DataFrame, batch_label: str) -> DataFrame:
        replaced = F.struct(
            *[F.col("stored")[name].alias(name) for name in _CONTRIBUTION_COLUMNS]
        ).alias("replaced")
        with ScratchSpace(records.sparkSession) as scratch:
            newer_fetches = clean_fetches(
                get_newer_fetches(records, self._fetches, scratch)
            )
            return self._fetches.merge(
                newer_fetches.select(*COUNTED_FETCHES.columns, replaced), batch_label
            ).rows

    def _correct_sums(self, changes: DataFrame, batch_label: str) -> None:
        signed_measures = F.array(
            _to_signed_measures(F.struct(*_CONTRIBUTION_COLUMNS), 1),
            _to_signed_measures(F.col("replaced"), -1),
        )
        deltas = changes.select(F.inline(signed_measures)).dropna(subset=DAY_KEY)
        current_sums = self._sums.read_matching(deltas.select(DAY_KEY))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in DAILY_SUMS.columns
            if name not in DAY_KEY
        ]
        updated_sums = current_sums.unionByName(deltas).groupBy(DAY_KEY).agg(*sum_exprs)
        self._sums.merge(
            updated_sums.withColumn(DELETED, F.col("comments") == 0), batch_label
        )

    def read(self) -> DataFrame:
        return self._sums.read_or_empty().select(
            *DAY_KEY,
            F.col("comments").cast("int").alias("total_comments"),
            rounded_average(F.col("likes"), F.col("liked")).alias("avg_likes"),
            rounded_average(F.col("length"), F.col("comments")).alias("avg_length"),
            F.col("urls").cast("int").alias("url_count"),
        )


def _to_signed_measures(fetch: Column, sign: int) -> Column:
    measures = {
        "comments": F.lit(1),
        "liked": fetch["like_count"].isNotNull(),
        "likes": F.zeroifnull(fetch["like_count"]),
        "length": fetch["text_length"],
        "urls": fetch["has_url"],
    }
    return F.struct(
        fetch["video_id"].alias("video_id"),
        utc_date(fetch["published_at"]).alias("comment_date"),
        *[
            (measure.cast("long") * sign).alias(name)
            for name, measure in measures.items()
        ],
    )
