"""Strict parsing of JSON object columns, with one parse per row and no partial results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_malformed"


def parse_json_objects(
    df: DataFrame, json_col: Column, schema: StructType
) -> DataFrame:
    """Parse `json_col`, adding a column for each schema field and an `is_object` flag.

    All fields are null unless the value is a well-formed object matching the schema. On its own, `from_json`
    would keep the fields parsed before the error.
    """
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = F.from_json(
        json_col, parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    # Use a generator to block predicate pushdown. Filters pushed through a projection would parse each row again.
    df = df.withColumn("_parsed", F.explode(F.array(parsed)))
    is_object = (
        F.col("_parsed").isNotNull() & F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNull()
    )
    fields = {
        name: F.when(is_object, F.col("_parsed")[name]) for name in schema.fieldNames()
    }
    return df.withColumns({**fields, "is_object": is_object}).drop("_parsed")
