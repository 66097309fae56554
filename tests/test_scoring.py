import math
import sys
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from moodlake.plans import queries
from moodlake.schemas import EMOTION_LEXICON, EMOTION_MODEL, SCORED_COMMENTS
from moodlake.scoring import sql
from moodlake.scoring.language_model import HubModel, OnnxModel, classify_texts
from moodlake.scoring.lexicon import LexiconScorer
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.sources.tables import read_table
from tests.building import make_df, table, weights
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_rows


def scored(spark, scorer, *texts):
    comments_df = make_df(spark, enumerate(texts), "comment_id int, text string")
    return scorer.score(comments_df, F.col("text")).select(
        "comment_id", "emotion_label", "emotion_score"
    )


def test_word_weight_scorer_returns_softmax_of_summed_weights(spark, scorer):
    predictions_df = scored(
        spark,
        scorer,
        None,
        "GREAT!",
        "great awful",
        "awful " * 500,
        "x " * 512 + "great",
    )
    odds = math.exp(2)
    assert collect_sorted_rows(predictions_df) == [
        (0, "neutral", pytest.approx(1 / 7)),
        (1, "joy", pytest.approx(odds / (odds + 6))),
        (2, "anger", pytest.approx(odds / (2 * odds + 5))),
        (3, "anger", 1.0),
        (4, "neutral", pytest.approx(1 / 7)),
    ]
    assert (
        "Exchange" not in get_query_plan(predictions_df)
        and get_query_plan(predictions_df).count("EvalPython") == 1
    )


def test_vocabulary_above_broadcast_limit_falls_back_to_join(
    spark, odd_tables, without_broadcast
):
    scorer = WordWeightScorer(
        read_table(spark, odd_tables, EMOTION_MODEL), broadcast_words=2
    )
    predictions_df = scorer.score(
        read_table(spark, odd_tables, SCORED_COMMENTS), F.col("text_cleaned")
    )
    assert "EvalPython" not in get_query_plan(predictions_df)
    actual_df = predictions_df.select(
        "comment_id", "words_used", "emotion_label", "emotion_score"
    )
    assert_matches_sql(actual_df, sql.BATCH_MODEL_SCORING, odd_tables)


def test_broadcast_and_join_scoring_produce_same_predictions(spark):
    entries = [weights("a", joy=0.1), weights("b", joy=0.2), weights("c", anger=0.3)]
    model_df = table(
        spark,
        EMOTION_MODEL,
        [*entries, weights("up", fear=1e21), weights("down", fear=-1e21, joy=1e-30)],
    )
    texts = [
        "a b c",
        "c b a",
        "up",
        "up down",
        "a " * 300 + "c " * 100,
        "unknown",
        None,
    ]
    broadcast, joined = (
        collect_sorted_rows(scored(spark, WordWeightScorer(model_df, limit), *texts))
        for limit in (5, 4)
    )
    assert broadcast == joined
    assert [label for _, label, _ in joined[:4]] == ["joy", "joy", "fear", "joy"]


def test_lexicon_word_can_match_multiple_emotions(spark):
    entries = [
        ("Wild", "joy"),
        ("wild", "joy"),
        ("wild", "fear"),
        ("fun", "joy"),
        ("so fun", "anger"),
    ]
    lexicon_df = table(
        spark,
        EMOTION_LEXICON,
        [{"word": word, "emotion_label": label} for word, label in entries],
    )
    predictions_df = scored(
        spark, LexiconScorer(lexicon_df), None, "WILD", "wild, so fun fun"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, "neutral", 0.0),
        (1, "fear", 0.5),
        (2, "joy", 0.75),
    ]


def test_lexicon_above_inline_limit_falls_back_to_join(
    spark, odd_tables, without_broadcast
):
    scorer = LexiconScorer(
        read_table(spark, odd_tables, EMOTION_LEXICON), inlined_entries=2
    )
    predictions_df = scorer.score(
        read_table(spark, odd_tables, SCORED_COMMENTS), F.col("text_cleaned")
    )
    assert "Join" in get_query_plan(predictions_df)
    actual_df = predictions_df.select(
        "comment_id", "emotion_label", "hits", "emotion_score"
    )
    assert_matches_sql(actual_df, sql.LEXICON_EMOTION, odd_tables)


def test_silver_load_scores_with_language_model(spark, odd_tables):
    @dataclass(frozen=True)
    class TextLengthModel:
        def load(self):
            return lambda texts: [
                ("sadness" if text else "neutral", float(len(text))) for text in texts
            ]

    silver_df = queries.silver_transformer_load(spark, odd_tables, TextLengthModel())
    predictions = collect_sorted_rows(
        silver_df.select("text_length", "sentiment_score")
    )
    assert len(predictions) == queries.dedup_comments(spark, odd_tables).count()
    assert all(score == -length for length, score in predictions)


def test_classify_texts_loads_model_once_and_deduplicates_inputs(monkeypatch):
    loaded_models, batches = [], []

    def fake_classifier(texts, **kwargs):
        assert kwargs["truncation"] and kwargs["max_length"] == 512
        batches.append(texts)
        return [{"label": text.upper(), "score": 0.5} for text in texts]

    def fake_pipeline(task, **kwargs):
        loaded_models.append(kwargs["model"])
        return fake_classifier

    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=fake_pipeline)
    )
    predictions = classify_texts(
        HubModel("made-up"), pd.Series(["ccc", "a", None, "bb", "a"]), batch_size=2
    )

    assert predictions["label"].fillna("none").tolist() == [
        "CCC",
        "A",
        "none",
        "BB",
        "A",
    ]
    assert (loaded_models, batches) == (["made-up"], [["a", "bb"], ["ccc"]])


def test_missing_transformers_raises_helpful_import_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match="choose another scorer"):
        HubModel().load()


def test_onnx_model_truncates_and_pads_tokens(spark, monkeypatch, tmp_path):
    captured = {}

    def run(output_names, tensors):
        captured.update(tensors)
        return [np.log([[1.0, 3.0], [4.0, 1.0]])]

    # ONNX Runtime is mocked, so the model file can be empty.
    inputs = [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]
    monkeypatch.setattr(
        "onnxruntime.InferenceSession",
        lambda *_: SimpleNamespace(get_inputs=lambda: inputs, run=run),
    )
    (tmp_path / "model.onnx").touch()
    (tmp_path / "config.json").write_text(
        '{"id2label": {"0": "anger", "1": "joy"}, "pad_token_id": 7}'
    )
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "great": 1}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    predictions = OnnxModel.distribute(spark, str(tmp_path)).load()(
        ["great", "word " * 600]
    )

    assert predictions == [("joy", pytest.approx(0.75)), ("anger", pytest.approx(0.8))]
    assert captured["input_ids"][0, :2].tolist() == [1, 7] and captured[
        "attention_mask"
    ].sum(axis=1).tolist() == [1, 512]
