"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from crewledger.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order. Null keys form their own group.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles only a few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")
