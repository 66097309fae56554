"""Mixing sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is its queue's cumulative word count,
including the document itself, divided by the source's target. Ordering all documents by finish time interleaves
the sources so that every prefix of the mix has the target proportions. The mix ends when the budget is exhausted.

Uses only built-in DataFrame operations. Running sums are range-partitioned, so neither a large source nor a large
number of sources has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.llm.documents import (
    lookup_join_with_duplicates,
    count_words,
    doc_id,
    distinct_rows_with_key,
    nulls_last,
    row_key,
    text_or_empty,
)
from moodlake.llm.workspace import Workspace, store
from moodlake.operators.joins import lookup_join
from moodlake.operators.ordered import SLICE_COLUMN, SlicedWindow, number_rows

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's sampling plan: `doc_id`, `size`, `source_size`, `target`, `taken` and `positions`.

    `weights` maps values of the `source` column to weights; unlisted sources default to 0. A list of weights is
    instead assigned round-robin to the sources in code point order. Null counts as a source and sorts last.

    Sizes are word counts, and `budget` is a fraction of the total, split into source targets by weight. Each target
    is capped at `max_epochs` times its source's size, with the excess redistributed to the other sources. `taken`
    is a document's word count times its number of copies, and `positions` holds each copy's word offset in the mix.
    Documents without words are never sampled. Duplicate rows are treated as separate documents. The result depends
    on `seed`, but not on row order or partitioning.
    """
    return _build_plan(docs, weights, budget, max_epochs, seed).select(
        F.col("key.id.value").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    position: str = "",
) -> DataFrame:
    """Return each row as many times as `plan_mix` samples it. `position` names an optional sort key column to add."""
    copies = _build_plan(docs, weights, budget, max_epochs, seed).select(
        "key", F.explode("positions").alias("position")
    )
    mixed = lookup_join(
        copies, distinct_rows_with_key(docs), ["key"], ["position"], "inner"
    )
    if position:
        mixed = mixed.withColumn(
            "row", F.col("row").withField(position, F.col("position"))
        )
    return mixed.select("row.*")


def _build_plan(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    doc_sizes = docs.select(
        row_key(docs),
        nulls_last(F.col("source").cast("string")).alias("source"),
        count_words(text_or_empty()).alias("size"),
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()).alias("lot"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.materialize(doc_sizes)
        sources = workspace.materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = workspace.materialize(
            _with_targets(
                _with_weights(sources, weights, workspace),
                word_budget,
                max_epochs,
                workspace,
            )
        )
        doc_sizes = workspace.materialize(
            lookup_join_with_duplicates(doc_sizes, sources, "source", "row_no", "inner")
        )

        scheduled = _schedule_within_budget(
            _with_finish_times(doc_sizes, workspace), word_budget, workspace
        )
        copies = scheduled.groupBy("row_no").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        positions = F.coalesce("positions", F.array().cast("array<long>"))
        return store(
            doc_sizes.join(copies, "row_no", "left").withColumn("positions", positions)
        )


def _with_weights(
    sources: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        return sources.withColumn(
            "weight", _weight_by_name(F.col("source.value"), weights)
        )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = number_rows(sources, "rank", ["source"], workspace)
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _weight_by_name(name: Column, weights: Mapping[str | None, float]) -> Column:
    names = [source for source in weights if source is not None]
    values = F.lit([float(weights[source]) for source in names]).cast("array<double>")
    weight = F.try_element_at(
        F.map_from_arrays(F.lit(names).cast("array<string>"), values), name
    )
    return F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(weight, F.lit(0.0))
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_epochs: int, workspace: Workspace
) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a common rate, limited to its cap.

    Sources saturate in order of cap / weight. Each source gives a candidate rate by assuming that all earlier
    sources are saturated and the rest share the remaining budget. No candidate overestimates the rate and one is
    exact, so the rate is their maximum.
    """
    capped = sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    capped = workspace.materialize(
        capped.select("source", "source_size", "weight", "cap")
    )
    weighted = capped.filter(F.col("weight") > 0).withColumn(
        "fills_at", F.col("cap") / F.col("weight")
    )
    window = SlicedWindow([], ["fills_at", "source"])
    cumulative = window.cut(weighted, workspace)
    for name in ("cap", "weight"):
        cumulative = window.running_sum(cumulative, f"{name}_so_far", F.col(name))
    total_weight = capped.agg(F.sum("weight")).scalar()
    remaining_budget = F.lit(word_budget) - F.col("cap_so_far") + F.col("cap")
    rate = cumulative.agg(
        F.max(
            F.try_divide(
                remaining_budget,
                total_weight - F.col("weight_so_far") + F.col("weight"),
            )
        )
    ).first()[0]
    return capped.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * (rate or 0.0)).alias("target"),
    )


def _with_finish_times(doc_sizes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a finish time per document for each epoch its source's target requires, reshuffling every epoch."""
    epochs = F.sequence(
        F.lit(1), F.ceil(F.col("target") / F.col("source_size")).cast("int")
    )
    queued = doc_sizes.filter((F.col("size") > 0) & (F.col("target") > 0)).withColumn(
        "epoch", F.explode(epochs)
    )
    queued = queued.select(
        "row_no",
        "source",
        "size",
        "target",
        "epoch",
        F.xxhash64("lot", "epoch").alias("draw"),
    )
    window = SlicedWindow(["source"], ["epoch", "draw", "row_no"])
    cumulative = window.running_sum(
        window.cut(queued, workspace), "source_words", F.col("size")
    )
    finish_time = F.col("source_words") / F.col("target")
    return workspace.materialize(
        cumulative.select("row_no", "source", "size", finish_time.alias("finish"))
    )


def _schedule_within_budget(
    queued: DataFrame, word_budget: float, workspace: Workspace
) -> DataFrame:
    """Return each scheduled copy's `position`. A copy that crosses the budget is included if at least half fits."""
    window = SlicedWindow([], ["finish", "source", "row_no"])
    cumulative = window.running_sum(
        window.cut(queued, workspace), "mix_words", F.col("size")
    ).drop(SLICE_COLUMN)
    scheduled = cumulative.filter(F.col("mix_words") - F.col("size") / 2 <= word_budget)
    return scheduled.select(
        "row_no", (F.col("mix_words") - F.col("size")).alias("position")
    )
