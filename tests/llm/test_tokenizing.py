from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from moodlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from moodlake.llm.token_counts import TokenLengthTable, count_tokens
from moodlake.llm.tokenizing import CachedTokenizer, tokenizer_path
from tests.comparing import get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    *"\N{MONGOLIAN VOWEL SEPARATOR}\N{ZERO WIDTH SPACE}\N{COMBINING ACUTE ACCENT}\N{LOWER ONE EIGHTH BLOCK}",
    *[*" \n aZéΣИ1²'.,!<|", "'s", "'ll"] * 2,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def encode(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(
    scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER, SENTENCEPIECE_TOKENIZER]
)
def cramped(request):
    """Return (name, tokenizer) with a cache small enough to force frequent collisions and overflows."""
    return request.param, CachedTokenizer(
        tokenizer_path(request.param), slots=32, capacity=256
    )


@settings(deadline=None, database=None, max_examples=600)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_splitting_and_caching_preserve_token_ids(cramped, texts):
    name, tokenizer = cramped
    assert tokenizer.cuts_texts
    assert encode(tokenizer, texts) == [
        brute_force.token_ids(name, text) for text in texts
    ]


def test_encodes_whitespace_at_every_position_of_adjacent_texts(cramped):
    name, tokenizer = cramped
    alphabet = " a\n\N{LOWER ONE EIGHTH BLOCK}"
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product(alphabet, repeat=length)
    ]
    assert encode(tokenizer, texts) == [
        brute_force.token_ids(name, text) for text in texts
    ]


def test_skips_splitting_when_tokenizer_requires_full_text(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    prefix_tokenizer.save(str(tmp_path / "marking.json"))
    tokenizer = CachedTokenizer(str(tmp_path / "marking.json"))
    assert not tokenizer.cuts_texts
    assert encode(tokenizer, ["two words."]) == [
        prefix_tokenizer.encode("two words.").ids
    ]


def test_length_table_returns_sentinel_for_missing_keys():
    table = TokenLengthTable.of(
        np.array([9, 5, 2], np.uint64), np.array([3, 4, 0]), slots=4
    )
    assert table.look_up(np.array([9, 5, 2, 7], np.uint64)).tolist() == [3, -1, 0, -1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, SENTENCEPIECE_TOKENIZER])
@pytest.mark.parametrize("options", [{"sample_size": 0}, {"table_slots": 7}])
def test_token_counts_need_no_shuffle_and_are_independent_of_lookup_table(
    spark, name, options
):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_path(name), **options
    )
    assert "Exchange" not in get_query_plan(counts_df)
    expected = [len(brute_force.token_ids(name, text)) for text in EDGE_CASE_TEXTS]
    assert [row.n_tokens for row in sorted(counts_df.collect())] == expected
