"""Job results and row count metrics returned to callers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger("moodlake")


@dataclass(frozen=True)
class JobReport:
    """A job's row counts, target tables and, for a merge or append, the changed rows."""

    job: str
    counts: dict[str, int]
    tables: tuple[str, ...] = ()
    changes: DataFrame | None = None

    def __str__(self) -> str:
        return f"{self.job}: " + ", ".join(
            f"{name}={count}" for name, count in self.counts.items()
        )


def log_job_report(
    job: str, *tables: str, changes: DataFrame | None = None, **counts: int
) -> JobReport:
    """Build, log and return a `JobReport`."""
    report = JobReport(job, counts, tables, changes)
    logger.info("%s", report)
    return report
