"""State changes and running balances of event series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    map_from_entries,
    struct,
    try_element_at,
)

from crewledger.functions.numbers import holds, or_zero
from crewledger.operators.ordered import with_previous
from crewledger.operators.series import date_range


def state_changes(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Return the events that change the boolean ``state_col`` within their series. The initial state is false.

    Duplicate events sort next to each other and do not change the state, so the input need not be deduplicated.
    """
    has_changed = col(state_col) != holds(f"previous.{state_col}")
    return with_previous(events, keys, order_by, [state_col], where=has_changed).drop(
        "previous"
    )


def running_balance(
    events: DataFrame, keys: Sequence[str], period: str, is_addition: Column
) -> DataFrame:
    """Return additions, removals, net change and running balance for each series and period that has events.

    Events are aggregated first, so the window holds one row per calendar period regardless of event volume.
    """
    counts = events.groupBy(*keys, period).agg(
        count_if(is_addition).alias("added"), count_if(~is_addition).alias("removed")
    )
    with_net = counts.withColumn("net", col("added") - col("removed"))
    return with_net.withColumn("balance", _running_sum("net", keys, period))


def daily_balance(
    events: DataFrame,
    keys: Sequence[str],
    day: Column,
    change: Column,
    first: Column,
    end: Column,
) -> DataFrame:
    """Return each series' net change and balance for every ``calendar_date`` from ``first`` to ``end`` (exclusive).

    Event dates outside the range are clamped to the day before or after it, so a series' map of daily changes
    has at most two more entries than the range has days.
    """
    opening_date = date_sub(first, 1)
    clamped_date = least(greatest(day, opening_date), end).alias("_day")
    changes = (
        events.groupBy(*keys, clamped_date)
        .agg(F.sum(change).alias("_net"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("_day", "_net"))).alias("_by_day"))
    )
    daily = changes.withColumn("calendar_date", explode(date_range(first, end))).select(
        *keys,
        "calendar_date",
        or_zero(try_element_at("_by_day", "calendar_date")).alias("net"),
        or_zero(try_element_at("_by_day", opening_date)).alias("_opening"),
    )
    return daily.withColumn(
        "balance", col("_opening") + _running_sum("net", keys, "calendar_date")
    ).drop("_opening")


def _running_sum(column: str, keys: Sequence[str], period: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window)
