"""Model declarations: a table's transformation, inputs, checks and write strategy."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from crewledger.operators.layout import sort_for_write
from crewledger.quality.rules import Rule
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.stored import StoredTable

RUN_TIME = "run_time"

Transform = Callable[..., DataFrame]
TableWriter = Callable[[StoredTable, DataFrame], None]


@dataclass(frozen=True, eq=False)
class Model:
    """A transformation with its inputs and optional target table. Created by ``@model``."""

    transform: Transform
    reads: tuple["Model | str", ...]
    table: str | None
    checks: tuple[Rule, ...]
    store: TableWriter
    follows: str | None

    def __call__(self, *args: Any, **kwargs: Any) -> DataFrame:
        """Apply the transformation directly to the given inputs."""
        return self.transform(*args, **kwargs)

    @property
    def parents(self) -> list["Model"]:
        return [
            dependency for dependency in self.reads if isinstance(dependency, Model)
        ]

    def ancestors(self) -> Iterator["Model"]:
        for parent in self.parents:
            yield parent
            yield from parent.ancestors()


def model(
    *reads: Model | str,
    table: str | None = None,
    checks: Sequence[Rule] = (),
    store: TableWriter = StoredTable.replace,
    follows: str | None = None,
) -> Callable[[Transform], Model]:
    """Declare a DataFrame transformation as a model.

    Args:
        reads: the input for each parameter: a raw table name, another model, or ``RUN_TIME``.
        table: the target table, which may have additional columns. Once it is up to date, downstream models
            read it instead of calling the function.
        checks: the data quality rules to run on the target table.
        store: the table writer; overwrites the table by default. With an incremental writer, the function
            returns only the incoming rows, not the full table contents.
        follows: a raw table whose processed files the target table tracks. The write is skipped if there are no
            new files. Unless the table is simply overwritten, the function receives only rows from the new files.
    """
    return lambda transform: Model(
        transform, reads, table, tuple(checks), store, follows
    )


def sorted_writer(*columns: str) -> TableWriter:
    """Return a writer that overwrites the table with files sorted by ``columns`` for efficient reads."""
    return lambda table, df: table.replace(sort_for_write(df, columns))


def upsert_writer(*keys: str) -> TableWriter:
    """Return a writer that upserts on ``keys``, range-partitioning by the first key."""
    return lambda table, df: table.upsert(df, keys, KeyRanges(keys[0]), widen=True)
