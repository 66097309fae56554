import pyarrow as pa
import pytest

from moodlake.llm.documents import read_documents
from moodlake.llm.quality import QualityRules, assess_quality, clean_documents
from tests.building import make_df
from tests.comparing import get_query_plan
from tests.llm.corpora import make_documents_df, generate_prose


# All lines are synthetic test data.
@pytest.mark.parametrize(
    ("line", "rules"),
    [
        ("It costs $5, or 20% less than before!", []),
        ("A sentence, and then a number. +1 (555) 555-0100", []),
        ("これは普通の文です。", []),
        ("NASA AND ESA.", []),
        ("", []),
        ("cheap flights hotels deals", ["unpunctuated"]),
        ("Buy### now$$$ today!!!", ["symbols"]),
        ("CLICK HERE TO WIN A PRIZE.", ["capitals"]),
        ("Home | News | About us.", ["navigation"]),
        ("Shop > Garden > Tools", ["unpunctuated", "navigation"]),
        ("© 2026 Example Ltd. All rights reserved.", ["boilerplate"]),
        (
            f"The privacy policy was the subject of the trial. {generate_prose(1, 30)}",
            [],
        ),
    ],
)
def test_line_rules(line, rules):
    *_, failed_lines, texts = QualityRules().assess(
        pa.array([f"First.\n{line}\nLast."])
    )
    assert [rule for rule, count in failed_lines[0].as_py().items() if count] == rules
    assert texts[0].as_py() == ("First.\nLast." if rules else f"First.\n{line}\nLast.")


def test_strips_navigation_and_drops_documents_that_lose_too_much_text(spark):
    article = generate_prose(1, 60)
    menu = " | ".join(generate_prose(2, 60).split(" "))
    docs = make_documents_df(
        spark,
        [
            f"Home | News | Help\n{article}\n\nAll rights reserved.",
            f"{menu}\n{article}",
        ],
    )
    cleaned_df = clean_documents(docs)
    assert [(row.doc_id, row.text) for row in cleaned_df.collect()] == [
        (0, f"{article}\n")
    ]
    assert "Exchange" not in get_query_plan(cleaned_df)


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = make_df(spark, [(1, b"Caf\xe9 society.")], "doc_id long, text binary")
    assert assess_quality(docs).first().text == "Caf\ufffd society."


def test_base_rules_at_boundary_values(spark):
    repetitive_texts = [
        f"{generate_prose(1, count)} {generate_prose(2, 100 - 2 * count)} {generate_prose(1, count)}"
        for count in (25, 26)
    ]
    assessed_df = assess_quality(
        make_documents_df(
            spark, [generate_prose(1, 50), generate_prose(1, 49), *repetitive_texts]
        )
    )
    assert [row.kept for row in assessed_df.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_assessment_agrees_with_quality_labels(spark, sample_tables):
    data_dir = sample_tables("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    assessed_df = assess_quality(read_documents(spark, data_dir)).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        assessed_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05
