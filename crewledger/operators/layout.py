"""Range partitioning and sorted file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, xxhash64

from crewledger.functions import ColumnOrName


def range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], tiebreaker: Column
) -> DataFrame:
    """Repartition into balanced ranges. ``tiebreaker`` splits hot keys and must be deterministic across task retries."""
    return (
        df.withColumn("_tie_break", tiebreaker)
        .repartitionByRange(*order_by, "_tie_break")
        .drop("_tie_break")
    )


def sort_for_write(
    df: DataFrame, columns: Sequence[str], tiebreaker: Column | None = None
) -> DataFrame:
    """Partition and sort rows so each output file holds one sorted range (nulls last), enabling data skipping.

    Hot keys are spread across files by a hash of the full row. If the data has duplicate rows, pass a
    ``tiebreaker`` that distinguishes them, such as ``file_position_hash()``.
    """
    order_by = [asc_nulls_last(column) for column in columns]
    partitioned = range_partition(
        df, order_by, xxhash64("*") if tiebreaker is None else tiebreaker
    )
    return partitioned.sortWithinPartitions(*order_by)


def file_position_hash() -> Column:
    """Hash each row's file path and row index. Requires a DataFrame read directly from Parquet files."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
