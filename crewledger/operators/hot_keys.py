"""Hot key detection for skewed data.

A key is hot if its weight exceeds half of an average shuffle partition. This bounds the number of hot keys at twice
the partition count regardless of data size, so their hashes are always safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, xxhash64

KEY_HASH = "_key_hash"
# Keys with fewer rows than this are not worth splitting.
ROWS_PER_TASK = 10_000


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def filter_hot_keys(key_weights: DataFrame, weight_col: str) -> DataFrame:
    """Filter a DataFrame with one row per key down to the hot keys."""
    skew_threshold = key_weights.agg(
        F.sum(weight_col) / (2 * shuffle_partitions(key_weights))
    ).scalar()
    return key_weights.filter(
        col(weight_col) > greatest(skew_threshold, lit(ROWS_PER_TASK))
    )


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if no key is hot. Counts the keys eagerly."""
    max_hot_keys = 2 * shuffle_partitions(df)
    key_counts = with_key_hash(df, keys).groupBy(KEY_HASH).count()
    top_keys = (
        key_counts.filter(col("count") > ROWS_PER_TASK)
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )
    skew_threshold = df.count() / max_hot_keys if top_keys else 0
    hot_hashes = [key_hash for key_hash, count in top_keys if count > skew_threshold]
    return xxhash64(*keys).isin(hot_hashes) if hot_hashes else None
