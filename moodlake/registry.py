"""Registry of queries that can be run by name: the public functions of each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodlake.functions import queries as functions
from moodlake.learning import queries as learning
from moodlake.plans import queries as plans
from moodlake.reports import queries as reports
from moodlake.scoring import queries as scoring
from moodlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (plans, functions, scoring, reports, streaming, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
