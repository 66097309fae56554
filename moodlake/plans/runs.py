"""Pipeline run history: the steps, status, timestamps, log and row counts of each run."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from moodlake.operators.ranking import max_row_per_group
from moodlake.plans.job_report import JobReport
from moodlake.plans.warehouse import Warehouse
from moodlake.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from moodlake.sources.files import Location
from moodlake.sources.tables import create_empty_df

RUN_RECORD_SCHEMA = struct_of(
    run_id=INT,
    revision=INT,
    steps=ArrayType(STRING),
    status=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    tables_loaded=ArrayType(STRING),
    log=ArrayType(STRING),
    counts=ArrayType(struct_of(step=STRING, figure=STRING, amount=LONG)),
)


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


@dataclass
class Run:
    """A pipeline run. IDs start at 1 in each warehouse. `status` is 'running', 'completed' or 'failed'."""

    run_id: int
    steps: list[str]
    revision: int = 0
    status: str = "running"
    start_time: str = field(default_factory=_utc_now_iso)
    end_time: str | None = None
    tables_loaded: list[str] = field(default_factory=list)
    log: list[str] = field(default_factory=list)
    counts: list[dict[str, str | int]] = field(default_factory=list)

    def add(self, step: str, report: JobReport) -> None:
        self.log.append(str(report))
        self.tables_loaded.extend(report.tables)
        self.counts.extend(
            {"step": step, "figure": name, "amount": count}
            for name, count in report.counts.items()
        )

    def finish(self, status: str) -> None:
        self.status, self.end_time = status, _utc_now_iso()


class RunLog:
    """Run history stored as one small JSON file per update. Writes avoid Spark jobs, which may be what failed."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/runs"

    def new_run(self, steps: list[str]) -> Run:
        prefixes = [
            name.partition("-")[0]
            for name in Location(self._spark, self._folder).names()
        ]
        return Run(
            max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0)
            + 1,
            steps,
        )

    def save(self, run: Run) -> None:
        run.revision += 1
        path = f"{self._folder}/{run.run_id:08d}-{run.revision:03d}.json"
        Location(self._spark, path).create(json.dumps(asdict(run)).encode())

    def read(self) -> DataFrame:
        """Return the latest revision of each run."""
        if Location(self._spark, self._folder).exists():
            revisions = self._spark.read.schema(RUN_RECORD_SCHEMA).json(
                self._folder, mode="DROPMALFORMED"
            )
        else:
            revisions = create_empty_df(self._spark, RUN_RECORD_SCHEMA)
        return max_row_per_group(
            revisions, ["run_id"], RUN_RECORD_SCHEMA.fieldNames()[1:]
        ).drop("revision")

    def latest(self, limit: int = 10) -> DataFrame:
        return self.read().orderBy(F.desc("run_id")).limit(limit)

    def row_counts(self) -> DataFrame:
        """Return one row per run, step and metric, to trace where rows were dropped, deduplicated or aggregated."""
        return self.read().select("run_id", F.inline("counts"))
