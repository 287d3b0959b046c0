"""Range and sequence checks on ordered rows. Neither requires a whole series to fit in a single task."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    lit,
    struct,
    try_add,
)

from crewledger.functions.dates import add_interval
from crewledger.functions.numbers import holds
from crewledger.operators.ordered import with_next, with_previous

# The comparison each gap policy requires between a range's end and the next range's start.
GAP_POLICIES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def range_violations(
    df: DataFrame,
    start_col: str,
    end_col: str,
    id_col: str,
    *,
    partition_by: Sequence[str] = (),
    gap_policies: Sequence[str] = ("allowed",),
    allow_empty: bool = False,
) -> DataFrame:
    """Return ranges that are invalid (``bad_range``) or violate a ``gap_policy`` against the next range (``bad_gap``).

    Null bounds count as violations. All policies are evaluated with a single sort.
    """
    if unknown := set(gap_policies) - set(GAP_POLICIES):
        raise ValueError(
            f"Unknown gap policy {sorted(unknown)}; choose from {list(GAP_POLICIES)}"
        )
    order_by = [asc_nulls_last(start_col), asc_nulls_last(end_col), id_col]
    ranges_df = with_next(
        df.select(id_col, *partition_by, start_col, end_col),
        partition_by,
        order_by,
        [start_col],
    )

    start = col(start_col)
    end = col(end_col)
    next_start = col("next")[start_col]
    policy_results = [
        struct(
            lit(policy).alias("gap_policy"),
            (
                col("next").isNotNull() & ~holds(GAP_POLICIES[policy](end, next_start))
            ).alias("bad_gap"),
        )
        for policy in gap_policies
    ]
    flagged_df = ranges_df.select(
        "*",
        next_start.alias("next_start"),
        (~holds(start <= end if allow_empty else start < end)).alias("bad_range"),
        inline(array(*policy_results)),
    )
    return flagged_df.filter("bad_range OR bad_gap").select(
        "gap_policy",
        id_col,
        *partition_by,
        start_col,
        end_col,
        "next_start",
        "bad_range",
        "bad_gap",
    )


def sequence_breaks(
    df: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    segment: Column | None = None,
) -> DataFrame:
    """Return the values that are not exactly ``step`` after their ``previous_value``, ordered across the whole table.

    Duplicates also count as breaks. If a time ``unit`` is given, ``step`` is measured in that unit. Nulls and the
    first value always pass. See ``with_previous`` for ``segment``.
    """
    value = col(column)
    previous = col("previous")[column]
    expected = (
        add_interval(previous, step, unit) if unit else try_add(previous, lit(step))
    )
    is_break = previous.isNotNull() & ~value.eqNullSafe(expected)
    values_df = df.select(value).filter(value.isNotNull())
    breaks_df = with_previous(
        values_df, [], [column], [column], segment=segment, where=is_break
    )
    return breaks_df.select(previous.alias("previous_value"), value)
