"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodlake.operators.counting import total
from moodlake.operators.sizes import fits_broadcast
from moodlake.session import get_shuffle_partitions

# Hot keys are split into salt buckets, sized so that an average partition holds this many.
_SPLITS_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.01
# Up to this many output pairs per key, joining in one task is faster than salting and shuffling.
_MAX_UNSALTED_PAIRS = 10_000


class HotKeys:
    """Salting for join keys that would overload a partition. All other keys get salt 0.

    The few hot keys are embedded in the query plan as literals, so identifying them needs no extra join.
    """

    def __init__(
        self, hot_key_stats: Sequence[Row], key: Sequence[str], salt_col: str = "_salt"
    ):
        self._hashes_by_pieces = defaultdict(list)
        for row in hot_key_stats:
            self._hashes_by_pieces[1 << (row["_pieces"] - 1).bit_length()].append(
                f"{row['_hash']}L"
            )
        self._key = key
        self.salt = salt_col

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample. Sampling affects only partitioning, never the join result."""
        sample = df.select(F.xxhash64(*key).alias("_hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        return cls(_find_hot_keys(sample.groupBy("_hash").count(), F.col("count")), key)

    @classmethod
    def of_each(cls, df: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
        """Detect hot keys for several single-column join keys in one scan."""
        if not columns:
            return {}
        hashes = F.posexplode(F.array([F.xxhash64(name) for name in columns])).alias(
            "column", "_hash"
        )
        counts = (
            df.sample(_SAMPLE_FRACTION, seed=0)
            .select(hashes)
            .groupBy("column", "_hash")
            .count()
        )
        hot_key_stats = _find_hot_keys(counts, F.col("count"), len(columns))
        return {
            name: cls([row for row in hot_key_stats if row.column == i], [name])
            for i, name in enumerate(columns)
        }

    def is_empty(self) -> bool:
        return not self._hashes_by_pieces

    def pieces(self) -> Column:
        """Return the number of salts for each row's key. It is a power of two, so only a few IN lists are needed."""
        key_hash = "xxhash64({})".format(", ".join(f"`{name}`" for name in self._key))
        num_salts = F.lit(1)
        for count, hashes in sorted(self._hashes_by_pieces.items()):
            num_salts = F.when(
                F.expr(f"{key_hash} IN ({', '.join(hashes)})"), count
            ).otherwise(num_salts)
        return num_salts.cast("long")

    def spread(self, df: DataFrame, salt_by: Sequence[Column | str]) -> DataFrame:
        """Assign each row one of its key's salts by hashing `salt_by`, so task retries are deterministic."""
        return df.withColumn(self.salt, F.pmod(F.xxhash64(*salt_by), self.pieces()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0).cast("long"), self.pieces() - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[Column | str],
        how: str,
    ) -> DataFrame:
        if not self._hashes_by_pieces:
            return df.join(lookup, list(self._key), how)
        return (
            self.spread(df, salt_by)
            .join(self.replicate(lookup), [*self._key, self.salt], how)
            .drop(self.salt)
        )


def _find_hot_keys(
    key_counts: DataFrame, cost: Column, num_joins: int = 1
) -> list[Row]:
    """Collect the keys that need more than one salt, with the number of salts in `_pieces`.

    Each accounts for over 1 / (4 x partitions) of its join's cost, so fewer than 4 x partitions rows are collected
    per join, regardless of data size.
    """
    cost_share = F.try_divide(cost * num_joins, total(key_counts, F.sum(cost)))
    num_salts = F.ceil(
        cost_share
        * (_SPLITS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession))
    )
    return (
        key_counts.withColumn("_pieces", num_salts)
        .filter(F.col("_pieces") > 1)
        .collect()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Uses a plain join if either side is within the broadcast threshold. Otherwise, hot keys are salted using the
    `salt_by` columns, which should distinguish rows that share a key. If `df` is expensive to compute, pass a
    cheaper DataFrame with the same key distribution as `keys_from` for hot key detection.
    """
    if fits_broadcast(lookup) or fits_broadcast(df):
        return df.join(lookup, list(key), how)
    return HotKeys.of(df if keys_from is None else keys_from, key).join(
        df, lookup, salt_by, how
    )


def star_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], salt_by: Sequence[str]
) -> DataFrame:
    """Left join each table in `lookups`, keyed by join column. Like `lookup_join`, but samples `df` only once."""
    shuffle_keys = (
        []
        if fits_broadcast(df)
        else [key for key, lookup in lookups.items() if not fits_broadcast(lookup)]
    )
    hot_keys = HotKeys.of_each(df, shuffle_keys)
    for key, lookup in lookups.items():
        df = (
            hot_keys[key].join(df, lookup, salt_by, "left")
            if key in hot_keys
            else df.join(lookup, key, "left")
        )
    return df


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames, balancing by output size: a key's cost is its left row count times its right.

    For each hot key, the larger side is salted by its id columns and the smaller side is replicated. This also
    applies to small inputs, since a few thousand rows per side for one key produce millions of pairs.
    """

    def hash_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            F.xxhash64(*key).alias("_hash"), F.lit(is_left).alias("is_left")
        )

    key_counts = (
        hash_keys(left, True)
        .union(hash_keys(right, False))
        .groupBy("_hash")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
    )
    hot_key_stats = _find_hot_keys(
        key_counts, (F.col("left_rows") + 1.0) * (F.col("right_rows") + 1.0)
    )
    within_pair_limit = all(
        row.left_rows * row.right_rows <= _MAX_UNSALTED_PAIRS for row in hot_key_stats
    )
    if within_pair_limit and (fits_broadcast(left) or fits_broadcast(right)):
        return left.join(right, list(key))

    hot_left = HotKeys(
        [row for row in hot_key_stats if row.left_rows >= row.right_rows],
        key,
        "_left_salt",
    )
    hot_right = HotKeys(
        [row for row in hot_key_stats if row.left_rows < row.right_rows],
        key,
        "_right_salt",
    )
    salted_key = [*key, hot_left.salt, hot_right.salt]
    # Set the partition count explicitly, since AQE would coalesce partitions based on their small input size.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = hot_right.replicate(hot_left.spread(left, left_id)).repartition(
        num_partitions, *salted_key
    )
    right = hot_left.replicate(hot_right.spread(right, right_id)).repartition(
        num_partitions, *salted_key
    )
    return left.join(right, salted_key).drop(hot_left.salt, hot_right.salt)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key has no match in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*key), key, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality, keeping the key columns from `left`."""
    aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
