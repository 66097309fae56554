"""Strictly typed accessors for JSON values parsed as VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(value: Column) -> Column:
    """Check that the field exists and is not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_int32(value: Column) -> Column:
    """Return the value if it is a 32-bit JSON integer. Quoted, fractional and out-of-range numbers yield null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
