"""Read the star schema, join its facts to the dimensions and comment text, and check key integrity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.joins import null_safe_join, star_join
from moodlake.plans.warehouse import StoredStar
from moodlake.schemas import DIM_TIME, DIM_VIDEO

WIDE_VIEW_COLUMNS = [
    *(
        "comment_id",
        "sentiment_label",
        "sentiment_score",
        "emotion_label",
        "confidence",
        "like_count",
    ),
    *(
        name
        for spec in (DIM_TIME, DIM_VIDEO)
        for name in spec.columns
        if name not in spec.key
    ),
    *("author", "total_comments", "avg_likes", "max_likes", "text_cleaned"),
]

# Maps each surrogate key to its natural key column.
NATURAL_KEYS = {
    "sentiment_sk": "comment_id",
    "time_sk": "time_value",
    "video_sk": "video_id",
    "author_sk": "author_name",
}


@dataclass(frozen=True)
class Star:
    """A consistent snapshot of the star schema. `dimensions` maps surrogate key names to dimension tables."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]

    @classmethod
    def read(cls, stored_star: StoredStar) -> Star:
        # Loads write facts last, so reading facts first guarantees that the dimensions contain every referenced key.
        facts = stored_star.facts.read_or_empty()
        dimension_tables = (stored_star.times, stored_star.videos, stored_star.authors)
        return cls(
            facts,
            {table.spec.key[0]: table.read_or_empty() for table in dimension_tables},
        )

    def joined(self) -> DataFrame:
        """Join the fact table to all dimensions."""
        return star_join(self.facts, self.dimensions, ["sentiment_sk"])

    def wide_view(self, texts: DataFrame) -> DataFrame:
        """Return the denormalized view for reports. Comment text is joined last so it is shuffled only once."""
        with_text = self.joined().join(
            texts.select("comment_id", "text_cleaned"), "comment_id", "left"
        )
        return with_text.withColumnRenamed("author_name", "author").select(
            WIDE_VIEW_COLUMNS
        )


def check_key_integrity(star: Star) -> DataFrame:
    """Report referential integrity per surrogate key. A valid star schema has no orphan facts or duplicate keys."""
    fact_count = F.col("facts")
    dim_count = F.col("rows")
    key = F.col("key")

    def tag_keys(df: DataFrame, name: str, is_fact: bool) -> DataFrame:
        return df.select(
            F.lit(name).alias("key_name"),
            F.col(name).alias("key"),
            F.lit(is_fact).alias("is_fact"),
        )

    key_dfs = [
        tag_keys(star.facts, name, True).union(tag_keys(df, name, False))
        for name, df in star.dimensions.items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key_name", "key")
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if(~F.col("is_fact")).alias("rows"),
        )
        .groupBy("key_name")
        .agg(
            F.sum(fact_count).alias("facts"),
            F.sum(F.when(key.isNull(), fact_count).otherwise(0)).alias(
                "facts_without_key"
            ),
            F.sum(
                F.when(key.isNotNull() & (dim_count == 0), fact_count).otherwise(0)
            ).alias("orphan_facts"),
            F.sum(dim_count).alias("dimension_rows"),
            F.sum(F.when(fact_count == 0, dim_count).otherwise(0)).alias("unused_rows"),
            F.count_if(dim_count > 1).alias("repeated_keys"),
        )
    )


def audit_star(star: Star) -> DataFrame:
    """Run `check_key_integrity`, including on the fact table's own key, and count key conflicts within each table.

    `repeated_rows` counts extra rows with the same surrogate and natural key, `ambiguous_keys` counts surrogate keys
    with multiple natural keys, and `split_values` counts the reverse. Null is treated as a regular value.
    """
    tables = {"sentiment_sk": star.facts, **star.dimensions}
    conflicts = reduce(
        DataFrame.union, [_count_key_conflicts(df, key) for key, df in tables.items()]
    )
    return check_key_integrity(Star(star.facts, tables)).join(conflicts, "key_name")


def _count_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    natural_key = NATURAL_KEYS[key]
    by_key = F.col("by_key")
    has_conflict = F.col("partners") > 1
    return (
        df.groupBy(key, natural_key)
        .agg((F.count("*") - 1).alias("repeats"))
        .groupingSets([[key], [natural_key]], key, natural_key)
        .agg(
            (F.grouping(key) == 0).alias("by_key"),
            F.count("*").alias("partners"),
            F.sum("repeats").alias("repeats"),
        )
        .agg(
            F.lit(key).alias("key_name"),
            F.zeroifnull(F.sum(F.when(by_key, F.col("repeats")))).alias(
                "repeated_rows"
            ),
            F.count_if(by_key & has_conflict).alias("ambiguous_keys"),
            F.count_if(~by_key & has_conflict).alias("split_values"),
        )
    )


def compare_author_dimensions(before: Star, after: Star) -> DataFrame:
    """Return the author dimension after an incremental load, with each author's previous key and current fact count."""
    previous_authors = before.dimensions["author_sk"].select(
        "author_name",
        F.col("author_sk").alias("first_sk"),
        F.col("total_comments").alias("first_total"),
    )
    fact_counts = after.facts.groupBy("author_sk").agg(F.count("*").alias("facts"))
    action = (
        F.when(F.col("first_sk").isNull(), "inserted")
        .when(F.col("total_comments") != F.col("first_total"), "updated")
        .otherwise("kept")
    )
    return (
        null_safe_join(after.dimensions["author_sk"], previous_authors, ["author_name"])
        .join(fact_counts, "author_sk", "left")
        .withColumns({"action": action, "facts": F.zeroifnull("facts")})
        .select(
            "author_name",
            "total_comments",
            "avg_likes",
            "max_likes",
            "action",
            "first_sk",
            "author_sk",
            "facts",
        )
    )
