"""Merge strategies for upserting incoming rows into a table. Key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from crewledger.operators.columns import column_names_except
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import null_safe_anti_join

Merge = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def incoming_wins(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_anti_join(stored, incoming, keys).unionByName(incoming)


def keep_latest_by(*order_cols: str) -> Merge:
    """Return a merge strategy that keeps the latest row per key by ``order_cols``, regardless of arrival order."""
    return lambda stored, incoming, keys: top_n_per_key(
        stored.unionByName(incoming), keys, list(map(desc, order_cols))
    )


def add_up(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, treating incoming rows as deltas to the stored counters."""
    totals = [F.sum(name).alias(name) for name in column_names_except(stored, keys)]
    return stored.unionByName(incoming).groupBy(*keys).agg(*totals)
