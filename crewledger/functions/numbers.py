"""Arithmetic and boolean expressions with explicit null handling and rounding rules."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, pmod, when
from pyspark.sql.types import DecimalType

from crewledger.functions import ColumnOrName, as_column


def truncate_divide(value: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return call_function(
        "div",
        as_column(value),
        lit(divisor) if isinstance(divisor, int) else as_column(divisor),
    )


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncate_divide(as_column(value) - pmod(value, lit(divisor)), divisor)


def rounded_mean(value: ColumnOrName, data_type: DecimalType) -> Column:
    """Compute the exact mean of ``data_type`` values, rounded half away from zero. Casting ``avg`` rounds twice."""
    total = (F.sum(value) * 10**data_type.scale).cast("decimal(36,0)")
    count = nullifzero(F.count(value))
    numerator = 2 * F.abs(total) + count
    unscaled = ((numerator - numerator % (2 * count)) / (2 * count)).cast(
        DecimalType(data_type.precision, 0)
    )
    return (
        when(total < 0, -unscaled).otherwise(unscaled)
        * Decimal(1).scaleb(-data_type.scale)
    ).cast(data_type)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def null_safe_sum(*values: ColumnOrName) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, values))


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return holds(condition).cast("int")
