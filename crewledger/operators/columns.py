"""Column lists derived from a DataFrame's schema at runtime. Name matching is case-insensitive."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import DataType, StringType

from crewledger.functions import column_named


def column_names_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def column_names_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def columns_except(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return a select list of all columns except ``excluded``, aliased with an optional prefix and suffix."""
    return [
        column_named(name).alias(f"{prefix}{name}{suffix}")
        for name in column_names_except(df, excluded)
    ]


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are preserved."""
    return df.withColumns(
        {
            name: nullif(column_named(name), lit(""))
            for name in column_names_of_type(df, StringType)
        }
    )
