"""Checks that compare a table against another table, a freshness threshold or expected counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from crewledger.functions.numbers import flag, or_zero
from crewledger.operators.joins import skew_join
from crewledger.operators.union import union_by_name

DIRECTIONS = ("a_minus_b", "b_minus_a")


def equal_row_count(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_count``, ``right_count`` and their absolute difference as ``failures``."""
    return _row_counts(left, right).withColumn(
        "failures", F.abs(col("left_count") - col("right_count"))
    )


def fewer_rows_than(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return both row counts and ``failures``: 0 if ``left`` has fewer rows, 1 if equal, otherwise the difference."""
    excess = col("left_count") - col("right_count")
    return _row_counts(left, right).withColumn(
        "failures", when(excess < 0, 0).when(excess == 0, 1).otherwise(excess)
    )


def check_freshness(df: DataFrame, column: str, cutoff: Column) -> DataFrame:
    """Return the ``most_recent`` timestamp, with one failure if it is before ``cutoff``. An empty table passes."""
    latest_df = df.agg(F.max(column).alias("most_recent"))
    return latest_df.withColumn(
        "failures", flag(col("most_recent") < cutoff).cast("bigint")
    )


def table_differences(
    df_a: DataFrame,
    df_b: DataFrame,
    columns: Sequence[str] = (),
    labels: tuple[str, str] = DIRECTIONS,
) -> DataFrame:
    """Return the distinct rows in the symmetric difference of two tables, labeled by side in ``which_diff``.

    The comparison is null-safe, and both directions are computed in a single aggregation. ``columns`` defaults to
    all columns of ``df_a``.
    """
    columns = list(columns or df_a.columns)
    tagged_df = union_by_name(
        df.select(*columns, lit(is_a).alias("_in_a"))
        for df, is_a in ((df_a, True), (df_b, False))
    )
    grouped_df = tagged_df.groupBy(*columns).agg(
        bool_and("_in_a").alias("_only_a"), (~bool_or("_in_a")).alias("_only_b")
    )
    side = when(col("_only_a"), labels[0]).otherwise(labels[1])
    return grouped_df.filter("_only_a OR _only_b").select(
        side.alias("which_diff"), *columns
    )


def difference_failures(
    diff_df: DataFrame, labels: tuple[str, str] = DIRECTIONS
) -> DataFrame:
    """Score ``table_differences`` output as its row count plus the absolute difference between the per-side counts."""
    count_a, count_b = (count_if(col("which_diff") == label) for label in labels)
    return diff_df.agg((count_a + count_b + F.abs(count_a - count_b)).alias("failures"))


def cardinality_differences(
    df_a: DataFrame,
    df_b: DataFrame,
    column: str,
    b_column: str | None = None,
    labels: tuple[str, str] = DIRECTIONS,
) -> DataFrame:
    """Count rows per value and return the (value, ``num_rows``) pairs found in only one table."""
    counts_a_df, counts_b_df = (
        df.groupBy(col(name).alias(column)).agg(count("*").alias("num_rows"))
        for df, name in ((df_a, column), (df_b, b_column or column))
    )
    return table_differences(counts_a_df, counts_b_df, labels=labels)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no matching parent as ``missing_id``, with its ``child_rows`` count."""
    child_keys_df = child_df.select(
        col(foreign_key).alias("missing_id"), lit(False).alias("_is_parent")
    )
    parent_keys_df = parent_df.select(
        col(parent_key).alias("missing_id"), lit(True).alias("_is_parent")
    )
    return (
        union_by_name([child_keys_df, parent_keys_df])
        .filter(col("missing_id").isNotNull())
        .groupBy("missing_id")
        .agg(count("*").alias("child_rows"), bool_or("_is_parent").alias("_has_parent"))
        .filter(~col("_has_parent"))
        .drop("_has_parent")
    )


def event_count_mismatches(
    events_df: DataFrame, expected_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the ``expected_df`` rows whose event count differs, adding ``actual_count`` (0 if no events match).

    ``expected_df`` must contain ``keys``, ``window_start``, ``window_end`` (both exclusive) and ``expected_count``.
    """
    window_keys = [*keys, "window_start", "window_end"]
    in_window = (col(time_col) > col("window_start")) & (
        col(time_col) < col("window_end")
    )
    actual_df = (
        skew_join(
            events_df.select(*keys, time_col),
            expected_df.select(*window_keys).distinct(),
            keys,
            "inner",
        )
        .filter(in_window)
        .groupBy(*window_keys)
        .agg(count("*").alias("actual_count"))
    )
    joined_df = expected_df.join(actual_df, window_keys, "left").withColumn(
        "actual_count", or_zero("actual_count")
    )
    return joined_df.filter(col("actual_count") != col("expected_count"))


def _row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged_df = union_by_name(
        [
            left.select(lit(True).alias("_is_left")),
            right.select(lit(False).alias("_is_left")),
        ]
    )
    return tagged_df.agg(
        count_if("_is_left").alias("left_count"),
        count_if(~col("_is_left")).alias("right_count"),
    )
