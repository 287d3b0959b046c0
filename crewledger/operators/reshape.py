"""Pivot and unpivot helpers."""

import operator
import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from crewledger.functions import ColumnOrName, as_column, column_named
from crewledger.operators.columns import column_names_except


def frequent_values(
    df: DataFrame, column: str, limit: int, weight_col: ColumnOrName | None = None
) -> list[Any]:
    """Return the ``limit`` most frequent non-null values, breaking ties by ascending value.

    For pre-aggregated input, ``weight_col`` holds the number of occurrences that each row represents.
    """
    frequency = count("*") if weight_col is None else F.sum(weight_col)
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(frequency.alias("_frequency"))
    )
    return [
        row[0]
        for row in value_counts.orderBy(desc("_frequency"), column)
        .limit(limit)
        .collect()
    ]


def column_names(
    values: Sequence[Any], prefix: str = "", suffix: str = ""
) -> list[str]:
    """Slugify each value into a unique column name of lower-case ASCII letters, digits and underscores."""
    names: dict[str, None] = {}
    for position, value in enumerate(values, start=1):
        slug = re.sub("[^a-z0-9]+", "_", str(value).lower()).strip("_") or "blank"
        while prefix + slug + suffix in names:
            slug = f"{slug}_{position}"
        names[prefix + slug + suffix] = None
    return list(names)


def pivot_columns(
    pivot_col: ColumnOrName,
    values: Sequence[Any],
    agg_fn: Callable[[Column], Column] = count,
    measure_col: ColumnOrName | None = None,
    *,
    otherwise: Any = None,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build one conditional aggregate per pivot value for use in ``agg``, named by ``column_names``.

    Each aggregates ``measure_col`` (1 by default) where ``compare(pivot_col, value)`` is true, and ``otherwise`` on
    all other rows. Unlike ``GroupedData.pivot``, this lets several pivots share one aggregation.
    """
    measure = lit(1) if measure_col is None else as_column(measure_col)
    return [
        agg_fn(
            when(compare(as_column(pivot_col), value), measure).otherwise(otherwise)
        ).alias(name)
        for value, name in zip(
            values, column_names(values, prefix, suffix), strict=True
        )
    ]


def melt(
    df: DataFrame,
    keep: Sequence[str],
    *,
    remove: Sequence[str] = (),
    cast_to: str = "string",
    name_column: str = "field_name",
    value_column: str = "field_value",
) -> DataFrame:
    """Unpivot every column not in ``keep`` or ``remove`` into name/value rows, including null values."""
    unpivot_cols = column_names_except(df, [*keep, *remove])
    if not unpivot_cols:
        raise ValueError("No column is left to melt")
    values = [column_named(name).cast(cast_to).alias(name) for name in unpivot_cols]
    return df.unpivot(
        [column_named(name) for name in keep], values, name_column, value_column
    )
