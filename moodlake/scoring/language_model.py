"""Scoring with a pretrained text classifier that runs inside the executors' Python workers."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.sources.shipping import ship_file, ship_library

# The public seven-emotion model, its maximum sequence length in tokens, and the inference batch size.
PRETRAINED_MODEL = "j-hartmann/emotion-english-distilroberta-base"
MAX_TOKENS = 512
BATCH_SIZE = 16

ClassifyFn = Callable[[list[str]], list[tuple[str, float]]]


class LanguageModel(Protocol):
    """A lightweight, hashable model specification. Each Python worker loads the model once."""

    def load(self) -> ClassifyFn:
        """Return a function that predicts the top label and its probability for each text."""


@dataclass(frozen=True)
class HubModel:
    """A model run by the `transformers` package, which must be installed on the executors."""

    name: str = PRETRAINED_MODEL
    device: str = "cpu"

    def load(self) -> ClassifyFn:
        try:
            from transformers import pipeline
        except ImportError as exc:
            raise ImportError(
                "Install moodlake[pretrained] on the executors, or choose another scorer."
            ) from exc

        classifier = pipeline(
            "text-classification", model=self.name, device=self.device
        )

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            predictions = classifier(
                texts, batch_size=len(texts), truncation=True, max_length=MAX_TOKENS
            )
            return [
                (prediction["label"], prediction["score"]) for prediction in predictions
            ]

        return classify


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX model, identified by the names of its model, tokenizer and config files on the executors."""

    network: str
    tokenizer: str
    config: str

    @classmethod
    def distribute(cls, spark: SparkSession, model_dir: str) -> OnnxModel:
        """Distribute the model files in `model_dir` to the executors."""
        return cls(
            *[
                ship_file(spark, f"{model_dir}/{name}")
                for name in ("model.onnx", "tokenizer.json", "config.json")
            ]
        )

    def load(self) -> ClassifyFn:
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(Path(SparkFiles.get(self.config)).read_text())
        tokenizer = Tokenizer.from_file(SparkFiles.get(self.tokenizer))
        tokenizer.enable_truncation(MAX_TOKENS)
        tokenizer.no_padding()
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(self.network), options, ["CPUExecutionProvider"]
        )
        input_names = [tensor.name for tensor in session.get_inputs()]

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            token_ids = [tokenizer.encode(text).ids for text in texts]
            tensors = _pad_batch(token_ids, config.get("pad_token_id") or 0)
            logits = session.run(None, {name: tensors[name] for name in input_names})[
                0
            ].astype(np.float64)
            confidence = 1.0 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return [
                (config["id2label"][str(idx)], score)
                for idx, score in zip(logits.argmax(axis=1), confidence)
            ]

        return classify


def _pad_batch(token_ids: list[list[int]], pad_token_id: int) -> dict[str, np.ndarray]:
    lengths = np.array([len(ids) for ids in token_ids])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.full(mask.shape, pad_token_id, dtype=np.int64)
    ids[mask] = np.concatenate(token_ids)
    return {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }


@lru_cache(maxsize=1)
def _load_cached_model(model: LanguageModel) -> ClassifyFn:
    return model.load()


def classify_texts(
    model: LanguageModel, texts: pd.Series, batch_size: int = BATCH_SIZE
) -> pd.DataFrame:
    """Return a prediction for each text, or null for null input.

    Texts are deduplicated before inference and batched by length to minimize padding.
    """
    unique_texts = sorted(texts.dropna().unique(), key=len)
    predictions = {}
    for start in range(0, len(unique_texts), batch_size):
        batch = unique_texts[start : start + batch_size]
        predictions.update(zip(batch, _load_cached_model(model)(batch), strict=True))
    return pd.DataFrame(
        [predictions.get(text, (None, None)) for text in texts],
        columns=["label", "score"],
    )


class LanguageModelScorer:
    """Score comments with a pandas UDF. Only the text column is sent to Python, and no shuffle is needed."""

    def __init__(self, model: LanguageModel, batch_size: int = BATCH_SIZE):
        self._model = model
        self._batch_size = batch_size

    def score(self, comments: DataFrame, text: Column) -> DataFrame:
        ship_library(comments.sparkSession)
        model, batch_size = self._model, self._batch_size

        def classify(texts: pd.Series) -> pd.DataFrame:
            return classify_texts(model, texts, batch_size)

        # Mark the UDF as nondeterministic so the optimizer never duplicates the call in a filter.
        classify_udf = F.pandas_udf(
            classify, "label string, score double"
        ).asNondeterministic()
        return (
            comments.withColumn("_verdict", classify_udf(text))
            .withColumns(
                {
                    "emotion_label": F.col("_verdict.label"),
                    "emotion_score": F.col("_verdict.score"),
                }
            )
            .drop("_verdict")
        )
