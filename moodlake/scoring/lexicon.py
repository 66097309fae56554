"""Lexicon-based scoring, which is cheap to run and easy to interpret."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from moodlake.functions.text import lowercase, words
from moodlake.operators.joins import lookup_join

# Lexicons up to this size are inlined in the query plan to avoid shuffling the comments. Larger ones are joined.
MAX_INLINE_ENTRIES = 1000


class WordList:
    """A lexicon of distinct (`word`, `label`) pairs. Each occurrence of a word is one hit for each of its labels."""

    def __init__(self, entries: DataFrame, inlined_entries: int = MAX_INLINE_ENTRIES):
        self._entries = entries.select("word", "label")
        self._inlined_entries = inlined_entries

    def label(self, comments: DataFrame, text: Column) -> DataFrame:
        """Add the most frequent `label`, the total number of `hits`, and the top label's `share` of those hits.

        Ties resolve to the smallest label. `label` and `share` are null for comments with no hits.
        """
        if self._labels_by_word is None:
            comments = comments.join(
                self._hits_by_join(comments, text), "comment_id", "left"
            )
        else:
            comments = comments.withColumn("_hits", self._hits_in_place(text))

        hit_count = F.zeroifnull(F.array_size("_hits")).cast("long")

        def sort_key(label: Column) -> Column:
            return F.struct(
                F.array_size(F.array_remove("_hits", label)).alias("other_hits"),
                label.alias("label"),
            )

        top = F.array_min(F.transform(F.array_distinct("_hits"), sort_key))
        share = F.try_divide(hit_count - top["other_hits"], hit_count)
        return comments.withColumns(
            {"label": top["label"], "hits": hit_count, "share": share}
        ).drop("_hits")

    @cached_property
    def _labels_by_word(self) -> dict[str, list] | None:
        entries = self._entries.take(self._inlined_entries + 1)
        labels = defaultdict(list)
        for word, label in entries:
            labels[word].append(label)
        return labels if len(entries) <= self._inlined_entries else None

    def _hits_in_place(self, text: Column) -> Column:
        map_type = MapType(
            StringType(), ArrayType(self._entries.schema["label"].dataType)
        )
        label_map = F.from_json(F.lit(json.dumps(self._labels_by_word)), map_type)
        # Spark map lookups are linear scans, so first drop the many unknown words with a hash-based `isin` filter.
        matched_words = F.filter(
            words(text), lambda word: word.isin(list(self._labels_by_word))
        )
        return F.flatten(F.transform(matched_words, lambda word: label_map[word]))

    def _hits_by_join(self, comments: DataFrame, text: Column) -> DataFrame:
        """Collect the matched labels per comment with a join. Each list is bounded by the comment's length."""
        tokens = comments.select("comment_id", F.explode(words(text)).alias("word"))
        hits = lookup_join(tokens, self._entries, ["word"], ["comment_id"], "inner")
        return hits.groupBy("comment_id").agg(F.collect_list("label").alias("_hits"))


class LexiconScorer:
    """Emotion scorer backed by a curated (`word`, `emotion_label`) table. Word case and duplicates are ignored."""

    def __init__(self, lexicon: DataFrame, inlined_entries: int = MAX_INLINE_ENTRIES):
        entries = (
            lexicon.select(lowercase(F.col("word")), "emotion_label")
            .toDF("word", "label")
            .distinct()
        )
        self._list = WordList(entries, inlined_entries)

    def score(self, comments: DataFrame, text: Column) -> DataFrame:
        """Add `emotion_label`, `emotion_score` and `hits`. Comments with no hits are neutral with a score of 0."""
        prediction = {
            "emotion_label": F.coalesce("label", F.lit("neutral")),
            "emotion_score": F.zeroifnull("share"),
        }
        return (
            self._list.label(comments, text)
            .withColumns(prediction)
            .drop("label", "share")
        )
