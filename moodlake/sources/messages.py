"""Read and write the message log: JSON comment payloads in a Kafka topic or an equivalent Parquet directory.

The log has the columns `shard`, `msg_offset`, `appended_at` and `payload`. The Kafka functions require the
`spark-sql-kafka-0-10` connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from moodlake.functions.json_values import as_int32, is_present
from moodlake.operators.json_objects import parse_json_objects
from moodlake.schemas import COMMENT_RECORD_SCHEMA, TOPIC_MESSAGES
from moodlake.sources.files import Location
from moodlake.sources.scratch import ScratchSpace

RECORD_FIELDS = COMMENT_RECORD_SCHEMA.fieldNames()

# Parse `like_count` as a variant so a type mismatch affects only that field and is distinct from a missing value.
_WIRE_SCHEMA = StructType(
    [
        (
            StructField("like_count", VariantType())
            if field.name == "like_count"
            else field
        )
        for field in COMMENT_RECORD_SCHEMA
    ]
)

KAFKA_FORMAT = "kafka"

# By default, Spark reads each Kafka partition in a single task regardless of its size.
CONSUMER_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}

# A send succeeds only after all in-sync replicas acknowledge the message.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Batch-read all messages currently in the topic."""
    reader = spark.read.format(KAFKA_FORMAT).options(
        **_consumer_options(servers, topic), endingOffsets="latest"
    )
    return _to_log_schema(reader.load())


def stream_topic(
    spark: SparkSession, servers: str, topic: str, messages_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.format(KAFKA_FORMAT).options(
        **_consumer_options(servers, topic)
    )
    if messages_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", messages_per_batch)
    return _to_log_schema(reader.load())


def _consumer_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, **CONSUMER_OPTIONS}


def _to_log_schema(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("shard"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def decode_messages(log: DataFrame) -> DataFrame:
    """Parse each message's payload into the seven comment fields. Fields that cannot be parsed are null.

    `is_object` indicates whether the payload is a complete JSON object. `likes_given` indicates whether it has a
    non-null `like_count`, valid or not.
    """
    parsed = parse_json_objects(log, F.col("payload").cast("string"), _WIRE_SCHEMA)
    like_count = F.col("like_count")
    return parsed.withColumns(
        {"likes_given": is_present(like_count), "like_count": as_int32(like_count)}
    )


def get_accepted_messages(log: DataFrame) -> DataFrame:
    """Return the log metadata and comment fields of messages with a non-null `comment_id`."""
    accepted = decode_messages(log).filter(F.col("comment_id").isNotNull())
    return accepted.select("shard", "msg_offset", "appended_at", *RECORD_FIELDS)


def encode_payload() -> Column:
    """Serialize a comment record as a UTF-8 JSON object with all seven fields, including nulls."""
    return F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def send_to_topic(comments: DataFrame, servers: str, topic: str) -> None:
    """Publish comment records with at-least-once delivery. This is safe because silver deduplicates by comment."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_OPTIONS}
    with ScratchSpace(comments.sparkSession) as scratch:
        # Kafka writes cannot be rolled back and report no observed metrics, so materialize all payloads first.
        payloads = scratch.materialize(comments.select(encode_payload().alias("value")))
        payloads.write.format(KAFKA_FORMAT).options(**options).mode("append").save()


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_MESSAGES.schema).parquet(path)


def stream_log_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(TOPIC_MESSAGES.schema).parquet(path)


def send_to_folder(comments: DataFrame, path: str) -> None:
    """Append comment records to a log directory, one shard per partition. Offsets continue from the log's maximum."""
    spark = comments.sparkSession
    start_offset = 0
    if Location(spark, path).exists():
        start_offset = (
            read_log_folder(spark, path).agg(F.max("msg_offset") + 1).first()[0] or 0
        )
    partition_id = F.spark_partition_id().cast("long")
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
    comments.select(
        (index_in_partition + start_offset).alias("msg_offset"),
        partition_id.alias("shard"),
        F.current_timestamp().alias("appended_at"),
        encode_payload().alias("payload"),
    ).write.mode("append").parquet(path)
