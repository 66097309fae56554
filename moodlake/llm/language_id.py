"""Language identification with per-language span detection for mixed-language text.

A word's script narrows its candidate languages, and character n-grams score it against each candidate. Viterbi
decoding then labels all words of a text jointly, with a penalty for each language switch, so that a quotation gets
its own span while an isolated loanword does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    BATCH_BYTES,
    changes,
    to_struct_lists,
    map_texts,
    split_batch,
    segment_sums,
)
from moodlake.llm.documents import doc_id, text_or_empty
from moodlake.llm.language_model import (
    N_GRAMS,
    N_SCRIPTS,
    LanguageModel,
    WordCodePoints,
    viterbi,
)
from moodlake.llm.words import Words
from moodlake.sources.shipping import ship_library

UNDETERMINED = "und"

# Intermediate arrays scale with the batch size in bytes times the number of languages.
_BATCH_BUDGET = 16 * BATCH_BYTES
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, length: long, lang: string>>"


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 2_000, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where either is null.

    Up to roughly `docs_per_language` distinct texts per language are sampled by hash. The model takes 256 KB per
    language, so more than `max_languages` languages raise a ValueError to bound the broadcast size.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), F.count_distinct(F.xxhash64("text"))
    )
    text_counts = dict(
        lang_counts.orderBy(F.desc("rows"), "lang")
        .limit(max_languages + 1)
        .drop("rows")
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    feature_counts = np.zeros((len(text_counts), N_GRAMS + N_SCRIPTS))
    if text_counts:
        indexed = labelled.withColumn(
            "lang",
            (F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1).cast("int"),
        )
        text_count = F.lit(list(text_counts.values()))[F.col("lang")]
        sample = indexed.filter(
            F.pmod(F.xxhash64("text"), text_count) < docs_per_language
        ).distinct()
        ship_library(docs.sparkSession)
        partial_counts = sample.mapInArrow(
            _count_features, "lang long, feature long, uses double"
        )
        languages, features, totals = (
            partial_counts.groupBy("lang", "feature").sum("uses").toArrow().columns
        )
        feature_counts[languages.to_numpy(), features.to_numpy()] = totals.to_numpy()
    return LanguageModel.from_tallies(list(text_counts), feature_counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each input row. Predictions depend only on the text.

    `spans` segments the text by language, using zero-based word offsets. `lang_pred` is the language whose spans
    contain the most letters, with ties going to the one with more training documents, and `score` is its fraction
    of all letters. Letters in a script that no language uses are not attributed to any language. A null text or
    one without letters gets `und`, a score of 0 and no spans, as does every text if the model is empty.
    """
    predict = partial(
        _label, docs.sparkSession.sparkContext.broadcast(model), switch_penalty
    )
    batch_bytes = _BATCH_BUDGET // max(len(model.languages), 8)
    return map_texts(
        docs.select(doc_id(), text_or_empty()), predict, _PREDICTION_SCHEMA, batch_bytes
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].to_numpy()
        for language in np.unique(languages).tolist():
            for sub_batch in split_batch(batch.filter(languages == language)):
                words = Words(sub_batch["text"])
                counts = WordCodePoints(words.vocabulary).tally(
                    np.bincount(words.codes)
                )
                counts_by_language[language] = (
                    counts_by_language.get(language, 0.0) + counts
                )
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": np.full(len(features), language),
                "feature": features,
                "uses": counts[features],
            }
        )


def _label(shared: Broadcast[LanguageModel], penalty: float, texts: pa.Array) -> list:
    model, words = shared.value, Words(texts)
    code_points = WordCodePoints(words.vocabulary)
    labels = pa.array([*model.languages, UNDETERMINED])
    letter_counts = segment_sums(code_points.letters[words.codes], words.bounds) * bool(
        model.languages
    )
    if letter_counts.any():
        scores, known_letters = model.score(code_points)
        path = viterbi(scores, words.codes, words.bounds, penalty)
        weights = known_letters[words.codes]
    else:
        path = weights = np.zeros(len(words), np.int64)

    span_bounds = np.append(
        np.flatnonzero(changes(path) | changes(words.owners)), len(words)
    )
    is_span = letter_counts[words.owners[span_bounds[:-1]]] > 0
    starts = span_bounds[:-1][is_span]
    lengths = np.diff(span_bounds)[is_span]
    text_indices = words.owners[starts]
    languages = path[starts]
    letters_by_language = np.zeros((len(texts), len(labels)))
    np.add.at(
        letters_by_language,
        (text_indices, languages),
        segment_sums(weights, span_bounds)[is_span],
    )
    spans = {
        "start": starts - words.bounds[text_indices],
        "length": lengths,
        "lang": labels.take(languages),
    }
    return [
        labels.take(
            np.where(
                letter_counts > 0, letters_by_language.argmax(axis=1), len(labels) - 1
            )
        ),
        letters_by_language.max(axis=1) / np.maximum(letter_counts, 1),
        to_struct_lists(np.searchsorted(starts, words.bounds), **spans),
    ]
