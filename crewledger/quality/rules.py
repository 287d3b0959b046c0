"""Single-table data quality rules, defined as plain data with SQL predicates so tables can declare them up front.

Every rule can return its ``violations``; ``crewledger.quality.report`` counts them for a list of rules at once.
A predicate that evaluates to null is not a violation. ``where`` restricts a rule to the matching rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

Value = str | int | float | Decimal
ALL_ROWS = "true"


@dataclass(frozen=True)
class Rule(ABC):
    name: str

    def named(self, name: str) -> Self:
        return replace(self, name=name)

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class RowRule(Rule):
    """Row-level rule that reports one failure per row matching the ``broken`` predicate."""

    broken: str

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken)

    def failure_count(self) -> Column:
        return count_if(expr(self.broken))


@dataclass(frozen=True)
class TableRule(Rule):
    """Table-level rule that reports one failure if the aggregate predicate ``broken`` is true."""

    broken: str

    def violations(self, df: DataFrame) -> DataFrame:
        return df.agg(expr(self.broken).alias("broken")).filter("broken")

    def failure_count(self) -> Column:
        return when(expr(self.broken), 1).otherwise(0)


@dataclass(frozen=True)
class ValueRule(Rule):
    """Rule that groups the rows matching ``among`` by ``columns`` and fails each group exceeding ``allowed`` rows."""

    columns: tuple[str, ...]
    among: str
    allowed: int

    def violations(self, df: DataFrame) -> DataFrame:
        counts_df = (
            df.filter(self.among)
            .groupBy(*self.columns)
            .agg(count("*").alias("row_count"))
        )
        return counts_df.filter(col("row_count") > self.allowed)


@dataclass(frozen=True)
class SchemaRule(Rule):
    """Schema rule that reports one failure if the lowercased column names differ from ``expected``."""

    expected: frozenset[str]

    def violations(self, df: DataFrame) -> DataFrame:
        actual = {name.lower() for name in df.columns}
        return df.sparkSession.range(int(actual != self.expected)).select(
            lit(",".join(sorted(self.expected - actual))).alias("missing"),
            lit(",".join(sorted(actual - self.expected))).alias("unexpected"),
        )


def expression_holds(expression: str, where: str = ALL_ROWS) -> RowRule:
    return RowRule(expression, f"({where}) AND NOT ({expression})")


def not_null(*columns: str, where: str = ALL_ROWS) -> RowRule:
    """Require all given columns to be non-null. Each violating row counts as one failure."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return expression_holds(all_not_null, where).named(
        _format_rule_name("not_null", *columns)
    )


def not_empty_string(column: str, where: str = ALL_ROWS) -> RowRule:
    return expression_holds(f"{column} != ''", where).named(
        _format_rule_name("not_empty_string", column)
    )


def equal_columns(actual: str, expected: str, where: str = ALL_ROWS) -> RowRule:
    return expression_holds(f"{actual} = {expected}", where).named(
        _format_rule_name("equal_columns", actual, expected)
    )


def accepted_range(
    column: str,
    low: Value | None = None,
    high: Value | None = None,
    inclusive: bool = True,
    where: str = ALL_ROWS,
) -> RowRule:
    """Require values to be between ``low`` and ``high``. One of the bounds may be omitted."""
    or_equal = "=" if inclusive else ""
    bounds = {f">{or_equal}": low, f"<{or_equal}": high}
    predicates = [
        f"{column} {op} {_to_sql_literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    if not predicates:
        raise ValueError("A range needs at least one bound")
    return expression_holds(" AND ".join(predicates), where).named(
        _format_rule_name("accepted_range", column)
    )


def unique(column: str, where: str = ALL_ROWS) -> ValueRule:
    """Require non-null values to be unique. Each duplicated value counts as one failure."""
    return ValueRule(
        _format_rule_name("unique", column),
        (column,),
        f"({where}) AND {column} IS NOT NULL",
        1,
    )


def unique_combination(*columns: str, where: str = ALL_ROWS) -> ValueRule:
    """Require a composite key to be unique, treating nulls as equal. Each duplicated key counts as one failure."""
    return ValueRule(
        _format_rule_name("unique_combination", *columns), columns, where, 1
    )


def accepted_values(
    column: str, values: Iterable[Value], where: str = ALL_ROWS
) -> ValueRule:
    violation_filter = (
        f"({where}) AND {column} NOT IN ({', '.join(map(_to_sql_literal, values))})"
    )
    return ValueRule(
        _format_rule_name("accepted_values", column), (column,), violation_filter, 0
    )


def not_accepted_values(
    column: str, values: Iterable[Value], where: str = ALL_ROWS
) -> ValueRule:
    violation_filter = (
        f"({where}) AND {column} IN ({', '.join(map(_to_sql_literal, values))})"
    )
    return ValueRule(
        _format_rule_name("not_accepted_values", column), (column,), violation_filter, 0
    )


def at_least_one(column: str) -> TableRule:
    return TableRule(_format_rule_name("at_least_one", column), f"count({column}) = 0")


def not_constant(column: str) -> TableRule:
    """Fail if the column has exactly one distinct value. Comparing min and max avoids a distinct-count shuffle."""
    return TableRule(
        _format_rule_name("not_constant", column), f"min({column}) = max({column})"
    )


def not_null_proportion(
    column: str, at_least: float, at_most: float = 1.0
) -> TableRule:
    """Require the proportion of non-null values to be within the bounds. An empty table passes."""
    out_of_bounds = (
        f"try_divide(count({column}), count(*)) NOT BETWEEN {at_least} AND {at_most}"
    )
    return TableRule(_format_rule_name("not_null_proportion", column), out_of_bounds)


def columns_match(names: Iterable[str]) -> SchemaRule:
    """Require the table to have exactly these columns, ignoring order and case."""
    return SchemaRule("columns_match", frozenset(name.lower() for name in names))


def _format_rule_name(rule_type: str, *columns: str) -> str:
    return f"{rule_type}({', '.join(columns)})"


def _to_sql_literal(value: Value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
