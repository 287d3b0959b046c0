"""Generate number series, date spines and repeated rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
    transform,
    when,
)

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.dates import (
    count_period_boundaries,
    timestamp_ntz_literal,
    add_interval,
)
from crewledger.operators.hot_keys import shuffle_partitions

REPEATS_PER_BLOCK = 4096


def number_series(
    spark: SparkSession, upper_bound: int, output_col: str = "number"
) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 1:
        raise ValueError("A number series must end at 1 or later")
    return spark.range(1, upper_bound + 1).toDF(output_col)


def date_spine(
    spark: SparkSession,
    unit: str,
    start: datetime,
    end: datetime,
    output_col: str = "period_start",
) -> DataFrame:
    """Generate one row per ``unit`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    (num_periods,) = (
        spark.range(1)
        .select(
            count_period_boundaries(
                unit, timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
        .first()
    )
    periods = spark.range(max(num_periods + 1, 0)).select(
        add_interval(timestamp_ntz_literal(start), col("id"), unit).alias(output_col)
    )
    return periods.filter(col(output_col) < timestamp_ntz_literal(end))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = when(start < end, sequence(lit(0), datediff(end, start) - 1))
    return transform(offsets, lambda offset: date_add(start, offset))


def repeat_rows(df: DataFrame, repeats: ColumnOrName) -> DataFrame:
    """Repeat each row ``repeats`` times. Large counts are split into blocks that are exploded in parallel."""
    repeats = as_column(repeats)
    block_starts = sequence(lit(0), repeats - 1, lit(REPEATS_PER_BLOCK))
    blocks = (
        df.filter(repeats > 0)
        .withColumn("_done", explode(block_starts))
        .repartition(shuffle_partitions(df))
    )
    block_size = least(repeats - col("_done"), lit(REPEATS_PER_BLOCK)).cast("int")
    return blocks.withColumn(
        "_copy", explode(array_repeat(lit(True), block_size))
    ).drop("_done", "_copy")
