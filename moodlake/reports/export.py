"""Export dashboard metrics as JSON Lines files for consumers outside the warehouse.

Each export is written to a new versioned directory, partitioned by panel, and is complete once Spark writes the
`_SUCCESS` marker. Readers use the latest complete version, so they never see a mix of two exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators.ordered import SlicedWindow
from moodlake.schemas import DOUBLE, INT, LONG, STRING, struct_of
from moodlake.sources.files import Location
from moodlake.sources.scratch import ScratchSpace

EXPORT_SCHEMA = struct_of(
    panel=STRING,
    position=LONG,
    item=STRING,
    series=STRING,
    amount=DOUBLE,
    text_cleaned=STRING,
    like_count=INT,
)


def export_metrics(metrics: DataFrame, export_dir: str) -> str:
    """Write `unpivot_panels_with_details` output and return the path. A panel's file names sort in display order."""
    spark = metrics.sparkSession
    path = f"{export_dir}/{max(map(int, _list_exports(spark, export_dir)), default=0) + 1:08d}"
    window = SlicedWindow(["panel"], ["display_order"])
    with ScratchSpace(spark) as scratch:
        numbered = scratch.materialize(
            window.row_number(
                window.cut(scratch.materialize(metrics), scratch), "position"
            )
        )
        numbered.select(EXPORT_SCHEMA.names).orderBy(
            "panel", "position"
        ).write.partitionBy("panel").json(path)
    return path


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the metrics from the latest complete export."""
    for version in reversed(_list_exports(spark, export_dir)):
        if Location(spark, f"{export_dir}/{version}/_SUCCESS").exists():
            return (
                spark.read.schema(EXPORT_SCHEMA)
                .json(f"{export_dir}/{version}")
                .select(EXPORT_SCHEMA.names)
            )
    raise FileNotFoundError(f"No export is stored at {export_dir}.")


def _list_exports(spark: SparkSession, export_dir: str) -> list[str]:
    return [name for name in Location(spark, export_dir).names() if name.isdigit()]
