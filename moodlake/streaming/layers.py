"""Incremental ingestion from the message log into the Bronze and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodlake.plans.silver import merge_into_silver
from moodlake.schemas import BRONZE, LONG, SILVER, struct_of
from moodlake.scoring import Scorer
from moodlake.sources.messages import RECORD_FIELDS, get_accepted_messages
from moodlake.sources.stored import StoredTable
from moodlake.streaming.running import for_each_batch, create_stream_writer

INGESTED_RECORD_SCHEMA = StructType(
    [*struct_of(shard=LONG, msg_offset=LONG), *BRONZE.schema]
)


class BronzeIngest:
    """Appends each accepted message exactly once, relying on Spark's file sink to track committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/ingested_comments"
        self._progress = f"{root}/progress/ingested_comments"

    def start(self, message_log: DataFrame, every: str | None = None) -> StreamingQuery:
        records = (
            get_accepted_messages(message_log)
            .withColumn("processed_at", F.current_timestamp())
            .select(INGESTED_RECORD_SCHEMA.names)
        )
        return create_stream_writer(records, self._progress, every).start(
            self._folder, "parquet"
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(INGESTED_RECORD_SCHEMA).parquet(self._folder)


class SilverUpsert:
    """Upserts incoming messages into Silver. Replays are idempotent because only a newer fetch replaces a row.

    Messages are appended to Bronze first, so none are lost if Silver is later rebuilt from Bronze.
    """

    def __init__(self, spark: SparkSession, root: str, scorer: Scorer):
        self._bronze = StoredTable(spark, root, BRONZE)
        self._silver = StoredTable(spark, root, SILVER)
        self._scorer = scorer
        self._progress = f"{root}/progress/{SILVER.name}"

    def start(self, message_log: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(
            get_accepted_messages(message_log).select(RECORD_FIELDS),
            self.apply,
            self._progress,
            every,
        )

    def apply(self, records: DataFrame, batch_label: str) -> None:
        self._bronze.append(
            records.withColumn("processed_at", F.current_timestamp()), batch_label
        )
        with self._silver.listed_once():
            merge_into_silver(records, self._silver, self._scorer)

    def read(self) -> DataFrame:
        return self._silver.read_or_empty()
