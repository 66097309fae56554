"""Builders for small test tables. All names and comments are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodlake import schemas
from moodlake.functions.sentiment import EMOTIONS
from moodlake.schemas import TableSpec
from moodlake.sources.tables import table_path


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the spec's schema. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with a DDL schema such as "id int, name string". Using Arrow avoids a Python worker per scan."""
    schema = StructType.fromDDL(schema_ddl)
    return table(
        spark,
        TableSpec("rows", schema),
        [dict(zip(schema.names, row, strict=True)) for row in rows],
    )


def add_input_file(data_dir: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Write the rows to a new Parquet file in the input table's directory."""
    table_dir = Path(table_path(str(data_dir), spec))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied in a column named `value`."""
    df = make_df(spark, [(value,) for value in values], f"value {data_type}").coalesce(
        1
    )
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def fetch(comment_id: str, **fields: object) -> dict:
    """Build a Bronze record, with `fields` overriding the defaults."""
    defaults = {"video_id": "v1", "author": "ann", "text": "fine", "like_count": 1}
    timestamps = {
        "published_at": "2026-01-05T10:00:00Z",
        "fetched_at": "2026-01-06T10:00:00Z",
    }
    return {"comment_id": comment_id, **defaults, **timestamps, **fields}


def make_comment(comment_id: str, **fields: object) -> dict:
    """Build a scored comment, with `fields` overriding the defaults."""
    defaults = {
        "video_id": "v1",
        "author": "ann",
        "text_cleaned": "fine",
        "like_count": 1,
        "has_url": False,
    }
    timestamps = {
        "published_at": utc("2026-01-05 10:00"),
        "fetched_at": utc("2026-01-06 10:00"),
    }
    return {
        "comment_id": comment_id,
        **defaults,
        **timestamps,
        "emotion_label": "joy",
        "emotion_score": 0.5,
        **fields,
    }


def make_bronze_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return table(spark, schemas.FETCHED_COMMENTS, records)


def make_comments_df(spark: SparkSession, *comments: Mapping) -> DataFrame:
    return table(spark, schemas.SCORED_COMMENTS, comments)


def make_message_log_df(
    spark: SparkSession, *payloads: Mapping | bytes | None
) -> DataFrame:
    """Build a single-shard message log. Mapping payloads are serialized as JSON."""
    encoded = [
        json.dumps(payload).encode() if isinstance(payload, Mapping) else payload
        for payload in payloads
    ]
    metadata = {"shard": 0, "appended_at": utc("2026-01-06 10:00")}
    messages = [
        {**metadata, "msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(encoded)
    ]
    return table(spark, schemas.TOPIC_MESSAGES, messages)


def weights(word: str, **emotion_weights: float) -> dict:
    return {
        "word": word,
        **{f"w_{emotion}": emotion_weights.get(emotion, 0.0) for emotion in EMOTIONS},
    }


def make_tiny_model(spark: SparkSession) -> DataFrame:
    """Build a word-weight model that scores "great" as joy and "awful" as anger."""
    return table(
        spark,
        schemas.EMOTION_MODEL,
        [weights("great", joy=2.0), weights("awful", anger=2.0)],
    )
