"""Flatten nested documents into child tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode


def position_columns(depth: int) -> list[str]:
    return [f"ix{level}" for level in range(depth)]


def child_rows(
    documents: DataFrame, path: Sequence[str], output_col: str = "element"
) -> DataFrame:
    """Explode the nested arrays in ``path``, outermost first, into one row per innermost element.

    Adds the element as ``output_col`` and its zero-based position in each array as ``ix0``, ``ix1`` and so on.
    Null and empty arrays produce no rows. An empty path returns the documents unchanged.
    """
    df, parent_prefix = documents, ""
    for field, position_col in zip(path, position_columns(len(path)), strict=True):
        passthrough_cols = [column for column in df.columns if column != output_col]
        df = df.select(
            *passthrough_cols,
            posexplode(parent_prefix + field).alias(position_col, output_col),
        )
        parent_prefix = f"{output_col}."
    return df
