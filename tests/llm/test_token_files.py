import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodlake.llm import elias_fano
from moodlake.llm.queries import BYTE_TOKENIZER
from moodlake.llm.token_files import TokenShard, read_token_files, write_token_files
from moodlake.llm.tokenizing import tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_prose


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.select(0, len(sequence)).tolist() == values


def test_elias_fano_is_compact_and_supports_range_reads():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2000, 5120).cumsum()
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.2 + np.log2(1000)
    sequence = elias_fano.EliasFano(encoded)
    for start, size in [
        (0, 1),
        (255, 2),
        (256, 256),
        (5119, 1),
        *rng.integers(0, 5120, (200, 2)).tolist(),
    ]:
        assert (
            sequence.select(start, start + size).tolist()
            == values[start : start + size].tolist()
        )


def test_elias_fano_rejects_descending_values():
    with pytest.raises(ValueError, match="non-decreasing"):
        elias_fano.encode(np.array([2, 1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_can_be_memory_mapped_and_read_without_spark(
    spark, many_partitions, tmp_path, end_id, id_type
):
    texts = [generate_prose(seed, seed % 40) for seed in range(300)]
    output_dir = tmp_path / "a corpus"
    manifest_df = write_token_files(
        make_documents_df(spark, texts),
        str(output_dir),
        tokenizer_path(BYTE_TOKENIZER),
        end_id,
    )
    shards = manifest_df.orderBy("first_token").collect()
    expected = [
        [*brute_force.token_ids(BYTE_TOKENIZER, text), end_id] for text in texts
    ]
    memmaps = [
        np.memmap(
            output_dir / "shards" / shard.file, id_type, "r", shape=shard.n_tokens
        )
        for shard in shards
    ]
    assert len(shards) > 1 and np.concatenate(memmaps).tolist() == sum(expected, [])
    with pa.memory_map(str(output_dir / "shards" / shards[1].file)) as file:
        assert (
            TokenShard(file).tokens(3, 4).tolist()
            == expected[shards[0].n_documents + 3]
        )


def test_writer_rolls_over_to_new_shard_when_full(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    docs = make_documents_df(spark, ["a b c d"] * 100)
    assert (
        write_token_files(
            docs, str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2, shard_tokens=100
        ).count()
        == 5
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert actual == [(doc_id, 5 * doc_id) for doc_id in range(100)]


def test_partial_shards_are_ignored_and_existing_corpus_is_not_overwritten(
    spark, tmp_path
):
    args = (
        make_documents_df(spark, ["one", "two"]),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        2,
    )
    write_token_files(*args)
    # Simulate a failed task with a shard truncated before its footer.
    (tmp_path / "shards" / "000000-0000-lost.tokens").write_bytes(bytes(100))
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(bytes(100)))
    with pytest.raises(FileExistsError):
        write_token_files(*args)
