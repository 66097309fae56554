"""Tests for decoding and cleaning comment text. All inputs, including the malformed ones, are synthetic."""

import html
import random
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from moodlake.functions import queries, sql, text
from moodlake.functions.entities import unescape_html
from moodlake.schemas import FETCHED_COMMENTS
from tests.building import add_input_file, evaluate_expression, fetch
from tests.comparing import assert_matches_sql


def assert_expected_outputs(spark, column_func, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, column_func(F.col("value")), cases)))
        == cases
    )


def jumbles(fragments, count=3000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in range(count)
    ]


CODE_POINTS = [
    *range(300),
    0xD7FF,
    0xD800,
    0xDFFF,
    0xFDD0,
    0xFDEF,
    0xFEFF,
    0xFFFE,
    0x1F600,
    0x1FFFF,
    0x110000,
    10**30,
]


@pytest.mark.parametrize(
    "texts",
    [
        pytest.param(
            [f"a&{name}b &{name.rstrip(';')} c" for name in html5], id="names"
        ),
        pytest.param(
            [f"&#{n};&#x{n:x} &#X000{n:X};&#0000000000{n}" for n in CODE_POINTS],
            id="numbers",
        ),
        pytest.param(
            jumbles(
                ["&", "&amp;", "amp", "#", "x", "39", ";", "not", "in", "lt", "\n", "é"]
            ),
            id="jumbles",
        ),
    ],
)
def test_unescape_html_matches_standard_library(spark, texts):
    assert_expected_outputs(
        spark,
        unescape_html,
        {None: None, **{value: html.unescape(value) for value in texts}},
    )


def test_clean_text(spark):
    cases = {
        None: "",
        " \t": "",
        "One<br>Two": "one two",
        "a &lt;b&gt;x&lt;/b&gt; y": "a x y",
        "&amp;lt;b&amp;gt;": "&lt;b&gt;",
        "a < b > c <> d": "a c <> d",
        "see WWW.Shop.test now": "see now",
        "inhtTP://x word": "in word",
        "awww so cute": "a cute",
        "www\nstays http stays": "www stays http stays",
        "hi @José and #naïve!": "hi and !",
        "#x\u0301y": "\u0301y",
        "@http://x rest": "@ rest",
        "a\u00a0\u2003b\x1cc\x85d\u200be": "a b c d\u200be",
        "İSTANBUL ΟΔΟΣ": "i\u0307stanbul οδος",
    }
    assert_expected_outputs(spark, text.clean_text, cases)


def test_clean_text_matches_sql_on_fuzzed_input(spark, tmp_path):
    fragments = [
        "ht",
        "tp",
        "TP",
        "ww",
        "W",
        ".",
        "<",
        ">",
        "@",
        "#",
        "&lt;",
        "&#64;",
        "É",
        "_",
        " ",
        "\n",
        "\u00a0",
        "🎉",
    ]
    add_input_file(
        tmp_path,
        FETCHED_COMMENTS,
        [fetch(value, text=value) for value in jumbles(fragments)],
    )
    assert_matches_sql(queries.clean_text(spark, tmp_path), sql.CLEAN_TEXT, tmp_path)


def test_clean_text_processes_long_input_in_full(spark):
    assert_expected_outputs(
        spark,
        text.clean_text,
        {"Wow<br>&hearts; " * 20_000 + "END": "wow ♥ " * 20_000 + "end"},
    )


def test_clean_text_does_not_hang_on_many_unclosed_brackets(spark):
    unclosed_brackets = "<3" * 500_000
    assert_expected_outputs(
        spark,
        text.clean_text,
        {f"<b>Love</b> {unclosed_brackets}": f"love {unclosed_brackets}"},
    )


def test_lowercase_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert_expected_outputs(spark, text.lowercase, {"TITLE É": "title é"})
    finally:
        locale.setDefault(original_locale)


def test_has_url_detects_urls_in_raw_text(spark):
    matches = ["https://x", '<a href="http://A">', "http://!", "xhttp://1"]
    non_matches = [
        None,
        "",
        "HTTP://X",
        "https://",
        "www.shop.test",
        "http://~x",
        "http://é",
        "http://#x",
        "http&#58;//x",
    ]
    assert_expected_outputs(
        spark,
        text.has_url,
        {**dict.fromkeys(matches, True), **dict.fromkeys(non_matches, False)},
    )


def test_tokenizes_words(spark):
    assert_expected_outputs(
        spark,
        text.words,
        {
            None: [],
            "🎉 !": [],
            "It's SO_good 2² 猫": ["it", "s", "so", "good", "2²", "猫"],
        },
    )


def test_extracts_hashtags(spark):
    cases = {
        "plain": None,
        "it&#39;s #Fun #fun": ["fun"],
        '<a href="#top">#a_1</a>': ["a_1"],
        "&num;hid": ["hid"],
    }
    assert_expected_outputs(spark, text.hashtags, cases)


def test_extracts_mentions(spark):
    assert_expected_outputs(
        spark,
        text.mentions,
        {"plain": None, "@Ann @ann, @Ann x@bo_1 @": ["Ann", "ann", "bo_1"]},
    )


def test_extracts_url_hosts(spark):
    cases = {
        "HTTP://WWW.www.A.test./x https://www.a.test:80": ["www.a.test", "a.test"],
        "http://...": [],
        None: None,
    }
    assert_expected_outputs(spark, text.linked_hosts, cases)


def test_classifies_unicode_script(spark):
    cases = {
        "café 42": "latin",
        "οδος 猫!": "other",
        "ok οδος": "mixed",
        "🎉 42": "no_letters",
        None: "no_letters",
    }
    assert_expected_outputs(spark, text.script_kind, cases)


def test_capitalize_uses_sentence_case_not_title_case(spark):
    assert_expected_outputs(
        spark, text.capitalize, {"very HAPPY": "Very happy", "": "", None: None}
    )
