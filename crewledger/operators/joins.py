"""Joins that preserve parallelism when join keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crewledger.operators.hot_keys import (
    KEY_HASH,
    ROWS_PER_TASK,
    build_hot_key_predicate,
    filter_hot_keys,
    shuffle_partitions,
    with_key_hash,
)

Keys = str | Sequence[str]

MAX_PARTITIONS = 2**31 - 1
SALTS_PER_PARTITION = 4
MAX_BROADCAST_KEYS = 1_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``left`` to ``right`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just aggregated by
    the join keys needs no shuffle, which silently sends all rows of a hot key to one task. A no-op coalesce makes
    the planner discard that partitioning, at the cost of one extra shuffle of the aggregate.
    """
    return left.join(_allow_skew_split(right), _as_key_list(keys), how)


def left_join_skewed_right(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Run a shuffle-based left join where ``right`` may be skewed. Counts the keys of ``right`` eagerly.

    Spark cannot split the right side of a left join, but it can split both sides of an inner join. If a key is hot,
    this therefore unions an inner join with the unmatched rows. Null keys are filtered from ``right`` up front rather
    than by the join condition, so both joins see the same ``left`` and reuse its shuffle.
    """
    keys = _as_key_list(keys)
    left = _allow_skew_split(left)
    right = right.filter(reduce(operator.and_, (col(key).isNotNull() for key in keys)))
    if build_hot_key_predicate(right, keys) is None:
        return skew_join(left, hint_no_broadcast(right), keys).select(
            *left.columns, *right.drop(*keys).columns
        )
    unmatched = null_safe_anti_join(
        left, hint_no_broadcast(right.select(*keys).distinct()), keys
    )
    return null_safe_join(left, hint_no_broadcast(right), keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Run a many-to-many inner join, salting the keys with high fan-out. Both sides are read twice.

    AQE detects skew by input size and would leave such a key to one task, so keys are weighted by output size
    instead. The larger side of each hot key is salted, and the smaller side is replicated for every salt value.
    """
    keys, num_partitions = _as_key_list(keys), shuffle_partitions(left)
    left = with_key_hash(left, keys)
    right = with_key_hash(right, keys)
    left_count = count_if("is_left").cast("double")
    right_count = count_if(~col("is_left"))
    key_weights = (
        left.select(KEY_HASH, lit(True).alias("is_left"))
        .union(right.select(KEY_HASH, lit(False)))
        .groupBy(KEY_HASH)
        .agg(
            (left_count * right_count).alias("_pairs"),
            (left_count >= right_count).alias("_salt_left"),
        )
    )
    hot_keys = broadcast(filter_hot_keys(key_weights, "_pairs"))
    num_salts = ceil(
        least(col("_pairs") / ROWS_PER_TASK, lit(SALTS_PER_PARTITION * num_partitions))
    )

    def add_salt(df: DataFrame, is_salted: Column) -> DataFrame:
        salts = (
            when(col("_pairs").isNull(), array(lit(0)))
            .when(is_salted, array(pmod(xxhash64(*df.columns), num_salts)))
            .otherwise(sequence(lit(0), num_salts - 1))
        )
        salted = df.join(hot_keys, KEY_HASH, "left").withColumn(
            "_slice", explode(salts)
        )
        # An explicit partition count stops AQE from coalescing small, high-fan-out partitions into one task.
        return salted.drop(*hot_keys.columns).repartition(
            num_partitions, *keys, "_slice"
        )

    salt_left = col("_salt_left")
    return (
        add_salt(left, salt_left)
        .join(hint_no_broadcast(add_salt(right, ~salt_left)), [*keys, "_slice"])
        .drop("_slice")
    )


def null_safe_semi_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, treating nulls as equal."""
    return null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``left`` whose keys do not occur in ``right``, treating nulls as equal."""
    return null_safe_join(left, right, keys, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str
) -> DataFrame:
    """Like ``skew_join``, but with null-safe key equality. The result keeps the key columns from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in _as_key_list(keys)}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(
        _allow_skew_split(right.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())


def broadcast_if_few(keys_df: DataFrame) -> DataFrame:
    """Count a narrow, fixed-width DataFrame and add a broadcast hint if it is small; otherwise return it unchanged."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so neither side of its next join is broadcast.

    Spark estimates a narrow projection of a wide table from its compressed file size, which can be far below the
    in-memory size. It would then collect all the rows to the driver for a broadcast, once for every join.
    """
    return df.hint("merge")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Like ``hint_no_broadcast``, for a narrow table with one row per key. A shuffle hash join sorts neither side."""
    return df.hint("shuffle_hash")


def _allow_skew_split(df: DataFrame) -> DataFrame:
    return df.coalesce(MAX_PARTITIONS)


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
