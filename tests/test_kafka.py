"""Tests for Kafka reads and writes, using a fake connector that stores each topic's messages in a directory."""

import json
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from moodlake.plans import sql
from moodlake.plans.bronze import load_bronze
from moodlake.plans.collection import publish_comments
from moodlake.schemas import THREAD_PAGES, TOPIC_MESSAGES
from moodlake.sources import messages
from moodlake.sources.tables import read_table
from moodlake.streaming.layers import BronzeIngest
from tests.building import make_bronze_df, fetch, utc
from tests.comparing import assert_matches_sql, collect_sorted_rows

APPENDED_AT = utc("2026-01-01")


@pytest.fixture
def servers(spark, tmp_path, monkeypatch):
    class FakeTopic(DataSourceReader, DataSourceWriter):
        def __init__(self, options, topic_option):
            self.folder = Path(
                options["kafka.bootstrap.servers"], options[topic_option]
            )

        def read(self, partition):
            values = [
                value
                for file in sorted(self.folder.iterdir())
                for value in json.loads(file.read_text())
            ]
            for offset, value in enumerate(values, 40):
                yield None, value.encode(), self.folder.name, 2, offset, APPENDED_AT

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            (self.folder / uuid.uuid4().hex).write_text(
                json.dumps([row.value.decode() for row in rows])
            )
            return WriterCommitMessage()

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = FakeTopic(options, "subscribe")
            self.batch_size = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"taken": 0}

        def read(self, start):
            batch = list(
                self.readBetweenOffsets(
                    start, {"taken": start["taken"] + self.batch_size}
                )
            )
            return iter(batch), {"taken": start["taken"] + len(batch)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.topic.read(None))[start["taken"] : end["taken"]])

    class FolderKafka(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            assert (self.options["startingOffsets"], self.options["endingOffsets"]) == (
                "earliest",
                "latest",
            )
            return FakeTopic(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            assert (
                self.options["startingOffsets"] == "earliest"
                and "endingOffsets" not in self.options
            )
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            assert self.options["kafka.acks"] == "all"
            return FakeTopic(self.options, "topic")

    spark.dataSource.register(FolderKafka)
    monkeypatch.setattr(messages, "KAFKA_FORMAT", FolderKafka.name())
    return str(tmp_path)


def test_comments_published_to_topic_load_into_bronze(
    spark, servers, warehouse, odd_tables
):
    send = partial(messages.send_to_topic, servers=servers, topic="comments")
    publish_result = publish_comments(read_table(spark, odd_tables, THREAD_PAGES), send)

    log_df = messages.read_topic(spark, servers, "comments")
    assert log_df.schema == TOPIC_MESSAGES.schema
    assert collect_sorted_rows(log_df.drop("payload"))[0] == (40, 2, APPENDED_AT)
    assert (
        load_bronze(log_df, warehouse.bronze).counts["messages_read"]
        == publish_result.counts["messages_sent"]
    )
    expected_sql = f"FROM ({sql.COLLECT_COMMENTS}) WHERE comment_id IS NOT NULL"
    assert_matches_sql(
        warehouse.bronze.read().drop("processed_at"), expected_sql, odd_tables
    )


def test_streams_topic_from_earliest_offset_with_configured_batch_size(
    spark, servers, tmp_path
):
    messages.send_to_topic(
        make_bronze_df(spark, *map(fetch, "abc")).coalesce(1), servers, "comments"
    )
    job = BronzeIngest(spark, str(tmp_path / "state"))
    query = job.start(
        messages.stream_topic(spark, servers, "comments", messages_per_batch=2),
        every="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 1]
    assert collect_sorted_rows(
        job.read().select("shard", "msg_offset", "comment_id")
    ) == [(2, 40, "a"), (2, 41, "b"), (2, 42, "c")]
