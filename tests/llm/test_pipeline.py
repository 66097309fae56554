import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from moodlake.llm.documents import read_documents
from moodlake.llm.packing import assemble_sequences
from moodlake.llm.queries import PACKED_END_ID, SEQUENCE_LENGTH, WORD_TOKENIZER
from moodlake.llm.workspace import store
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, edited, generate_prose


def test_stages_accept_raw_documents_and_preserve_columns(spark, corpus):
    docs = read_documents(spark, corpus.folder)
    input_rows = {repr(row) for row in docs.drop("text", "n_chars").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, corpus.folder)
        assert result_df.dtypes == docs.dtypes
        assert {
            repr(row) for row in result_df.drop("text", "n_chars").collect()
        } <= input_rows


def test_pipeline_output_is_empty_only_for_empty_input(spark, corpus):
    chunks = corpus_pipeline.run(spark, corpus.folder).collect()
    assert bool(chunks) == bool(corpus["doc_id"])
    assert {chunk.doc_id for chunk in chunks} <= set(corpus["doc_id"])


def test_each_stage_produces_expected_documents(spark):
    texts = {
        1: generate_prose(1, 100),
        2: "Too short.",
        3: generate_prose(1, 100) + "\nAll rights reserved.",
        4: edited(generate_prose(1, 100), [50]),
        5: generate_prose(2, 100),
        6: generate_prose(3, 100),
    }
    docs = make_df(
        spark,
        [
            (n, text, "en", "b" if n == 6 else "a", len(text))
            for n, text in texts.items()
        ],
        DOCUMENT_SCHEMA,
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = store(stage(spark, docs, ""))

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name].collect())

    assert count_doc_ids("quality_rules") == Counter([1, 3, 4, 5, 6])
    assert (3, texts[1], "en", "a", len(texts[1])) in collect_sorted_rows(
        stage_outputs["quality_rules"]
    )
    assert count_doc_ids("exact_dedup") == Counter([1, 4, 5, 6])
    assert count_doc_ids("near_dedup") == Counter([1, 5, 6])
    assert count_doc_ids("source_mixing") in (Counter([1, 6, 6]), Counter([5, 6, 6]))
    assert count_doc_ids("packing") == count_doc_ids("source_mixing")
    for chunk in stage_outputs["packing"].collect():
        assert (
            chunk.length
            == len(brute_force.token_ids(WORD_TOKENIZER, texts[chunk.doc_id])) + 1
        )


def test_pipeline_output_contains_tokens_of_cleaned_texts(spark, tmp_path):
    texts = {
        1: generate_prose(1, 100),
        2: generate_prose(2, 120),
        3: generate_prose(3, 1500),
    }
    rows = [
        (n, f"{text}\nAll rights reserved.", "en", "a", None)
        for n, text in texts.items()
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, SEQUENCE_LENGTH).collect()
    }

    tokens_by_doc = {}
    for chunk in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(ids.tolist())
    assert tokens_by_doc == {
        n: [*brute_force.token_ids(WORD_TOKENIZER, text), PACKED_END_ID]
        for n, text in texts.items()
    }
    assert len(tokens_by_doc[3]) > SEQUENCE_LENGTH
