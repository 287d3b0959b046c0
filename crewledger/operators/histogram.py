"""Equal-width histograms."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, width_bucket

from crewledger.functions.numbers import or_zero
from crewledger.operators.series import number_series
from crewledger.operators.union import union_by_name

Number = int | float | Decimal


def histogram(
    df: DataFrame, column: str, low: Number, high: Number, num_buckets: int
) -> DataFrame:
    """Count and sum the non-null values per bucket. Buckets are numbered from 1 and include their lower bound.

    Underflow bucket 0 holds values below ``low``, and overflow bucket ``num_buckets + 1`` holds values at or above
    ``high``; their outer bounds are null. Empty buckets are included.
    """
    if num_buckets < 1 or low >= high:
        raise ValueError(
            "A histogram needs at least one bucket and a low end below its high end"
        )
    bucket_expr = width_bucket(column, lit(low), lit(high), num_buckets)
    bucketed = df.filter(col(column).isNotNull()).select(
        bucket_expr.alias("bucket_no"), col(column).alias("value")
    )
    all_buckets = number_series(df.sparkSession, num_buckets + 2).select(
        (col("number") - 1).alias("bucket_no")
    )
    totals = (
        union_by_name([bucketed, all_buckets])
        .groupBy("bucket_no")
        .agg(
            count("value").alias("value_count"),
            or_zero(F.sum("value")).alias("value_total"),
        )
    )
    bucket_no = col("bucket_no")
    width = lit((high - low) / num_buckets)
    return totals.select(
        bucket_no.cast("int"),
        when(bucket_no > 0, (bucket_no - 1) * width + lit(low)).alias("lower_bound"),
        when(bucket_no <= num_buckets, bucket_no * width + lit(low)).alias(
            "upper_bound"
        ),
        "value_count",
        "value_total",
    )
