import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from moodlake.functions import numbers
from moodlake.functions.sentiment import confidence_bin, sentiment_columns
from tests.building import evaluate_expression, make_df
from tests.comparing import collect_sorted_rows

PAIR_TYPE = "struct<a: long, b: long>"


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-11, -10, -1, 0, 9, 2**62 + 1]
    assert evaluate_expression(
        spark, numbers.floor_div(F.col("value"), 10), values, "long"
    ) == [value // 10 for value in values]


def test_rounded_ratio_rounds_half_away_from_zero_without_float_error(spark):
    ratio = numbers.rounded_ratio(F.col("value.a"), F.col("value.b"), 2)
    pairs = [
        (201, 200),
        (-201, 200),
        (1_004_999_999_999_999, 10**15),
        (1, 0),
        (None, 1),
    ]
    assert evaluate_expression(spark, ratio, pairs, PAIR_TYPE) == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("1.00"),
        None,
        None,
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    pairs = [
        (10**17, 10**17 + 1),
        (10**17 - 1, 10**17),
        (7, 2),
        (0, 5),
        (1, 3),
        (10**17 + 1, 3 * 10**17),
    ]
    sort_keys = evaluate_expression(
        spark,
        numbers.fraction_sort_key(F.col("value.a"), F.col("value.b")),
        pairs,
        PAIR_TYPE,
    )
    assert sorted(pairs, key=dict(zip(pairs, sort_keys)).get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(
        spark, numbers.is_finite(F.col("value")), values, "double"
    ) == [True, True, *[False] * 3, None]


def test_max_confidence_falls_in_last_bin(spark):
    scores = [0.0, 0.05, 0.949, 0.95, 1.0]
    assert evaluate_expression(
        spark, confidence_bin(F.col("value")), scores, "double"
    ) == [0, 1, 18, 19, 19]


def test_sentiment_mapping_requires_exact_label_match(spark):
    predictions = [
        (None, 0.9),
        ("Joy", 0.9),
        ("anger", None),
        ("fear", 0.25),
        ("surprise", 0.5),
    ]
    result_df = make_df(
        spark, predictions, "emotion_label string, emotion_score double"
    ).withColumns(sentiment_columns())
    expected = [
        ("neutral", 0.0),
        ("neutral", 0.0),
        ("negative", None),
        ("negative", -0.25),
        ("positive", 0.5),
    ]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == expected
