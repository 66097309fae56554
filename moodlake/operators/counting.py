"""Row counts collected as observed metrics while a job runs, avoiding a separate pass over the data."""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedCounts:
    """Metrics by name, available once an action on the observed DataFrame has finished. Nulls are returned as 0."""

    def __init__(
        self, observation: Observation, rows: DataFrame, metrics: list[Column]
    ):
        self._observation = observation
        self._rows = rows
        self._figures = metrics

    def __getitem__(self, name: str) -> int:
        return self._values[name] or 0

    @cached_property
    def _values(self) -> dict[str, int | None]:
        try:
            return self._observation.get
        except Py4JJavaError:
            # When a downstream stage is empty, Spark prunes the whole branch from the plan, including its metrics.
            return self._rows.agg(*self._figures).first().asDict()


def observe_counts(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, ObservedCounts]:
    """Observe the given aggregates plus a row count named `rows`, and return the DataFrame and its metrics.

    Do not sort the observed DataFrame: a sort samples its input first, which would double-count the rows.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_exprs), ObservedCounts(
        observation, rows, metric_exprs
    )


def total(rows: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery."""
    return rows.agg(aggregate).scalar()
