"""Unions of tables with differing schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from crewledger.functions import column_named


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_table",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables with differing schemas. Column names are matched case-insensitively.

    Args:
        include: the only columns to keep.
        exclude: the columns to drop; mutually exclusive with ``include``.
        types: the type to cast each column to, overriding Spark's type widening.
        source_column: the column that records each row's source table, or None to omit it.
        where: a filter applied to each table before the union.
    """
    if include and exclude:
        raise ValueError("Give either the columns to include or the columns to exclude")
    if not tables:
        raise ValueError("There are no tables to stack")
    listed_columns = {name.lower() for name in include or exclude}
    casts = {name.lower(): data_type for name, data_type in (types or {}).items()}

    def get_output_columns(df: DataFrame) -> list[Column]:
        return [
            column_named(field.name)
            .cast(casts.get(field.name.lower(), field.dataType))
            .alias(field.name)
            for field in df.schema
            if (field.name.lower() in listed_columns) == bool(include)
        ]

    def prepare_table(name: str, df: DataFrame) -> DataFrame:
        source_tag = [lit(name).alias(source_column)] if source_column else []
        return (df if where is None else df.filter(where)).select(
            *source_tag, *get_output_columns(df)
        )

    if not any(get_output_columns(df) for df in tables.values()):
        raise ValueError(f"No column is left of the tables {', '.join(tables)}")
    return union_by_name(prepare_table(name, df) for name, df in tables.items())
