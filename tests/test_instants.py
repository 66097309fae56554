from datetime import date

import pytest
from pyspark.sql import functions as F

from moodlake.functions import instants
from tests.building import evaluate_expression, utc


@pytest.fixture(autouse=True, params=["UTC", "America/St_Johns"])
def any_time_zone(request, configure):
    configure("spark.sql.session.timeZone", request.param)


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-01-05": utc("2026-01-05 00:00"),
        " 2026-01-05 09:03:07 ": utc("2026-01-05 09:03:07"),
        "2026-01-05T09:03:07.1234569Z": utc("2026-01-05 09:03:07.123456"),
        "2026-01-05T00:30:00+05:45": utc("2026-01-04 18:45"),
        "2026-03-08T02:30:00": utc("2026-03-08 02:30"),
        **dict.fromkeys(
            [None, "", "now", "epoch", "2026", "2026-02-30", "2026-01-05T25:00:00Z"]
        ),
    }
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, instants.parse_iso_timestamp(F.col("value")), cases
                ),
            )
        )
        == cases
    )


def test_format_iso_timestamp_round_trips(spark):
    timestamps = [
        utc("2026-01-05 09:03:07.25"),
        utc("2026-01-05 00:00"),
        utc("1969-12-31 23:59:59.000001"),
    ]
    formatted_col = instants.format_iso_timestamp(F.col("value"))
    expected = [
        "2026-01-05T09:03:07.250000Z",
        "2026-01-05T00:00:00Z",
        "1969-12-31T23:59:59.000001Z",
    ]
    assert (
        evaluate_expression(spark, formatted_col, timestamps, "timestamp") == expected
    )
    assert (
        evaluate_expression(
            spark, instants.parse_iso_timestamp(formatted_col), timestamps, "timestamp"
        )
        == timestamps
    )


def test_calendar_functions_use_utc(spark):
    timestamps = [
        utc("2026-01-04 23:59:59.999999"),
        utc("2026-01-05 00:00"),
        utc("1969-12-31 23:30"),
        None,
    ]
    date_col = instants.utc_date(F.col("value"))

    def evaluate(expression):
        return evaluate_expression(spark, expression, timestamps, "timestamp")

    assert evaluate(date_col) == [
        date(2026, 1, 4),
        date(2026, 1, 5),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(instants.utc_hour(F.col("value"))) == [23, 0, 23, None]
    assert evaluate(instants.week_start(date_col)) == [
        date(2025, 12, 29),
        date(2026, 1, 5),
        date(1969, 12, 29),
        None,
    ]
    assert evaluate(instants.is_weekend(date_col)) == [True, False, False, False]
