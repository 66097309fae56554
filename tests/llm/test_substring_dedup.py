import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodlake.llm.relative_lz import ReferenceBlock
from moodlake.llm.substring_dedup import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_prose


def get_removed_positions(spark, texts, **options):
    cleaned_rows = (
        remove_repeated_spans(make_documents_df(spark, texts).repartition(5), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        {span.start + i for span in row.spans for i in range(span.length)}
        for row in cleaned_rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), max_size=30).map(" ".join),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 6),
)
def test_factors_cover_exactly_the_repeated_windows(texts, window):
    block = ReferenceBlock(pa.array(texts), window)
    expected = zip(
        block.words.bounds, brute_force.find_repeated_positions(texts, window)
    )
    covered = {
        start + i for start, length in zip(*block.factors()) for i in range(length)
    }
    assert covered == {
        doc_offset + position
        for doc_offset, positions in expected
        for position in positions
    }


def test_finds_window_crossing_factor_boundary():
    block = ReferenceBlock(pa.array(["a b c d e f g", "a b c d e x", "y d e f g"]), 4)
    assert {(0, 5), (3, 4)} <= set(zip(*block.factors()))


def test_removes_all_occurrences_and_preserves_remaining_layout(spark):
    long_span = generate_prose(1, 35)
    short_span = generate_prose(2, 34)
    texts = [
        f"Title\n\n{long_span}\n\tend ",
        f"{short_span} one {long_span}",
        f"{short_span} two",
    ]
    cleaned_rows = (
        remove_repeated_spans(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_words, row.n_removed) for row in cleaned_rows] == [
        ("Title\n\nend ", 37, 35),
        (f"{short_span} one ", 70, 35),
        (texts[2], 35, 0),
    ]


def test_windows_match_within_a_document_but_never_cross_document_boundaries(spark):
    words = generate_prose(3, 40).split(" ")
    texts = [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 19,
        " ".join(words[:20]),
        " ".join(words[20:]),
        generate_prose(3, 40),
    ]
    assert list(map(len, get_removed_positions(spark, texts))) == [
        0,
        36,
        0,
        38,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("window", "block_passages"), [(1, 1024), (9, 1024), (9, 1), (12, 3)]
)
def test_spans_match_brute_force_with_skewed_anchors(
    spark, many_partitions, window, block_passages
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(90))) + f" own{i}"
        for i in range(150)
    ]
    expected = brute_force.find_repeated_positions(texts, window)
    assert (
        get_removed_positions(
            spark, texts, window=window, block_passages=block_passages
        )
        == expected
    )
