import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodlake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from moodlake.llm.queries import WORD_TOKENIZER
from moodlake.llm.tokenizing import tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_assigns_each_chunk_to_best_fit_sequence(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    used_tokens = {}
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        expected_offset = max(
            (
                used
                for used in used_tokens.values()
                if used + lengths[chunk_idx] <= capacity
            ),
            default=0,
        )
        assert (
            offsets[chunk_idx]
            == used_tokens.get(sequence_ids[chunk_idx], 0)
            == expected_offset
        )
        used_tokens[sequence_ids[chunk_idx]] = expected_offset + lengths[chunk_idx]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="9 tokens"):
        best_fit_decreasing(np.array([9]), 8)


def test_sharded_packing_is_efficient_and_independent_of_partitioning(
    spark, many_partitions
):
    chunks_df = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("start")
    )
    chunks_df = chunks_df.withColumn(
        "length", F.pmod(F.xxhash64("doc_id"), F.lit(1500)) + 1
    )
    packed_df = pack_chunks(chunks_df, 2048, shard_size=1000)
    used_tokens = [
        used for _, used in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(used_tokens) <= 2048 and sum(used_tokens) > 0.99 * 2048 * len(
        used_tokens
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_chunks(chunks_df.repartition(3), 2048, shard_size=1000)
    )


def test_heavily_duplicated_chunk_is_spread_across_shards(spark):
    chunks_df = (
        spark.range(600)
        .select(F.lit(None).cast("long"), F.lit(0), F.lit(1))
        .toDF("doc_id", "start", "length")
    )
    packed_df = pack_chunks(chunks_df, 2048, shard_size=200)
    assert collect_sorted_rows(packed_df.groupBy("sequence_id").count()) == [
        (0, 200),
        (200, 200),
        (400, 200),
    ]


@pytest.mark.parametrize(
    ("texts", "size"), [(["a b c", "d"], 16), (["a b c d", "e f"], 8)]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, texts, size):
    chunks_df = chunk_documents(
        make_documents_df(spark, texts),
        tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        capacity=16,
    )
    (sequence,) = assemble_sequences(pack_chunks(chunks_df, 16), 16, pad_id=7).collect()
    first_ids, second_ids = (
        [*brute_force.token_ids(WORD_TOKENIZER, text), 1] for text in texts
    )
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*first_ids, *second_ids, *[7] * 16][:size]
    )
    assert (sequence.n_tokens, sequence.offsets) == (
        len(first_ids + second_ids),
        [0, len(first_ids)],
    )
