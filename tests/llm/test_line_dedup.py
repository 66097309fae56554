from pyspark.sql import functions as F

from moodlake.llm.line_dedup import remove_boilerplate_lines
from tests.building import make_df
from tests.comparing import collect_sorted_rows

PAGE_SCHEMA = "doc_id long, text string, host string"


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    pages = [
        (1, "menu\nours\n\nfirst\nmenu", "a"),
        (2, "ours\nours\nours\npair", "a"),
        (3, " menu\r\n\npair", "b"),
        (4, "menu", None),
        (5, "Menu\n\n", "c"),
        (6, None, "d"),
    ]
    assert collect_sorted_rows(
        remove_boilerplate_lines(
            make_df(spark, pages, PAGE_SCHEMA), "host", min_sites=3
        )
    ) == [
        (1, "ours\n\nfirst", 5, 2),
        (2, "ours\nours\nours\npair", 4, 0),
        (3, "\npair", 3, 1),
        (4, "", 1, 1),
        (5, "Menu\n\n", 3, 0),
        (6, "", 0, 0),
    ]


def test_site_threshold_is_exact_even_with_low_precision_sketches(
    spark, many_partitions
):
    site_counts = F.lit([3, *range(490, 510), 3000])
    lines = F.transform(
        F.filter(site_counts, lambda count: count > F.col("id")),
        lambda count: count.cast("string"),
    )
    pages_df = (
        spark.range(3000)
        .select("id", F.array_join(lines, "\n"), F.col("id").cast("string"))
        .toDF("doc_id", "text", "host")
    )
    cleaned_df = remove_boilerplate_lines(
        pages_df, "host", min_sites=500, sketch_bits=7
    )
    assert cleaned_df.filter("doc_id = 0").first().text.split() == [
        "3",
        *map(str, range(490, 500)),
    ]
