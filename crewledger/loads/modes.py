"""Incremental load modes for stored tables. Each supports schema evolution and is safe to rerun after a failure."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.sources.stored import Partitioning, StoredTable


def split_feed_batches(feed: DataFrame, batch_column: str) -> list[DataFrame]:
    """Split a feed by ascending batch number. An empty feed yields one batch so that its table is still created."""
    batch_numbers = sorted(feed.select(batch_column).dropna().distinct().collect())
    return [
        feed.filter(col(batch_column) == batch_number)
        for (batch_number,) in batch_numbers
    ] or [feed]


def append_after_watermark(table: StoredTable, df: DataFrame, column: str) -> None:
    """Append rows strictly after the table's high watermark, or all rows if the table is empty."""
    watermark = _get_high_watermark(table, column)
    table.append(
        df if watermark is None else df.filter(col(column) > watermark),
        mark=column,
        widen=True,
    )


def upsert_from_watermark(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    partitioning: Partitioning,
    column: str,
) -> None:
    """Upsert rows at or after the table's high watermark, so only the latest period is rewritten."""
    watermark = _get_high_watermark(table, column)
    table.upsert(
        df if watermark is None else df.filter(col(column) >= watermark),
        keys,
        partitioning,
        mark=column,
        widen=True,
    )


def _get_high_watermark(table: StoredTable, column: str) -> Column | None:
    """Return the high watermark as a literal to allow predicate pushdown to the source files."""
    watermark = table.high_water_mark(column)
    if watermark is None:
        return None
    return (
        timestamp_ntz_literal(watermark)
        if isinstance(watermark, datetime)
        else lit(watermark)
    )
