"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python tasks by replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def cast_to_long(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]
