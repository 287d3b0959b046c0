"""Backfills that append by period and resume from the table's high watermark.

Periods are start-exclusive and end-inclusive. Each write batches several whole periods, since every write rescans
the source; a failure loses at most one batch. Schema evolution (new columns and wider types) is applied in the same
step as the data. The companion ``period_report`` table is updated after each write and catches up after a failure.
"""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from crewledger.functions.dates import (
    count_period_boundaries,
    timestamp_ntz_literal,
    add_interval,
)
from crewledger.functions.numbers import flag
from crewledger.operators.series import date_spine
from crewledger.sources.files import Journal
from crewledger.sources.stored import StoredTable

PERIOD_REPORT_TABLE = "period_report"
PERIODS_PER_WRITE = 32
STOP_MARGIN = timedelta(milliseconds=1)


@dataclass(frozen=True)
class Periods:
    """Periods of one ``unit`` over a time ``column``, from ``start`` to ``stop`` minus 1 ms, both exclusive."""

    column: str
    start: datetime
    stop: datetime
    unit: str = "week"
    per_write: int = PERIODS_PER_WRITE

    def start_of_period(self) -> Column:
        event_time = col(self.column)
        start = timestamp_ntz_literal(self.start)
        boundary_count = count_period_boundaries(self.unit, start, event_time)
        return add_interval(
            start,
            boundary_count
            - flag(event_time <= add_interval(start, boundary_count, self.unit)),
            self.unit,
        )

    def writes(self, df: DataFrame, watermark: datetime) -> Iterator[DataFrame]:
        """Yield the rows after ``watermark`` in batches of up to ``per_write`` periods."""
        event_time = col(self.column)
        end = self.stop - STOP_MARGIN
        spine = date_spine(df.sparkSession, self.unit, self.start, end).collect()
        boundaries = sorted(boundary for (boundary,) in spine if boundary > watermark)
        for lower, upper in pairwise(
            [watermark, *boundaries[self.per_write - 1 :: self.per_write], end]
        ):
            yield df.filter(
                (event_time > timestamp_ntz_literal(lower))
                & (event_time <= timestamp_ntz_literal(upper))
                & (event_time < timestamp_ntz_literal(end))
            )


def insert_by_period(
    table: StoredTable, df: DataFrame, periods: Periods, full_refresh: bool = False
) -> DataFrame:
    """Append the rows within ``periods`` and return ``period_start`` and ``rows_appended`` for each period loaded.

    A non-empty table resumes after its high watermark, unless ``full_refresh`` truncates it first.
    """
    group_columns = [periods.start_of_period().alias("period_start")]
    if full_refresh and table.exists():
        table.companion(PERIOD_REPORT_TABLE).replace(
            _counts(table, group_columns, periods.column, datetime.max)
        )
        table.replace(df.filter("false"))
    watermark = _get_watermark(table, periods.column) or periods.start
    for batch in periods.writes(df, watermark):
        _append_with_audit(table, batch, group_columns, periods.column)
    return _counts(table, group_columns, periods.column, watermark).drop("last_row_at")


def summarise_by_period(
    table: StoredTable,
    df: DataFrame,
    periods: Periods,
    query: Callable[[DataFrame], DataFrame],
    mark: str,
) -> DataFrame:
    """Append the result of ``query`` for each period and return this run's ``rows_appended`` per period.

    A run starts at the high watermark of the ``mark`` column, if any, and aligns its periods to it. The query receives
    rows tagged with ``run_no`` and ``period_start``, must not aggregate across them, and must set ``mark`` to the
    latest source timestamp of each output row. An interrupted run resumes with its original run number and periods.
    """
    run_log = Journal(table.spark, posixpath.join(table.path, "runs"))
    group_columns = [col("run_no"), col("period_start")]
    watermark = _get_watermark(table, mark) or periods.start
    stop = periods.stop.isoformat()
    if table.exists() and watermark >= periods.stop:
        return _counts(table, group_columns, mark, watermark).drop("last_row_at")
    run = run_log.last() or {
        "run_no": 1,
        "start": watermark.isoformat(),
        "finished": True,
    }
    if run["finished"] or run["stop"] != stop:
        # Reuse the previous run's number if it wrote no rows.
        run_no = run["run_no"] + (run["start"] != watermark.isoformat())
        run = {
            "run_no": run_no,
            "start": watermark.isoformat(),
            "stop": stop,
            "finished": False,
        }
        run_log.add(run)

    periods = replace(periods, start=datetime.fromisoformat(run["start"]))
    metadata_columns = {
        "run_no": lit(run["run_no"]),
        "period_start": periods.start_of_period(),
    }
    for batch in periods.writes(df, watermark):
        _append_with_audit(
            table, query(batch.withColumns(metadata_columns)), group_columns, mark
        )
    run_log.add({**run, "finished": True})
    return _counts(table, group_columns, mark, periods.start).drop("last_row_at")


def _append_with_audit(
    table: StoredTable, df: DataFrame, group_columns: list[Column], mark: str
) -> None:
    table.append(df, mark=mark, widen=True)
    report = table.companion(PERIOD_REPORT_TABLE)
    report.append(
        _counts(
            table,
            group_columns,
            mark,
            _get_watermark(report, "last_row_at") or datetime.min,
        ),
        mark="last_row_at",
    )


def _counts(
    table: StoredTable, group_columns: list[Column], mark: str, after: datetime
) -> DataFrame:
    last_row_at = F.max(mark).cast("timestamp_ntz").alias("last_row_at")
    new_rows = table.read().filter(col(mark) > timestamp_ntz_literal(after))
    return new_rows.groupBy(*group_columns).agg(
        count("*").alias("rows_appended"), last_row_at
    )


def _get_watermark(table: StoredTable, column: str) -> datetime | None:
    """Return the table's high watermark as a datetime, even if the column is still of date type."""
    watermark = table.high_water_mark(column)
    return watermark and datetime.fromisoformat(str(watermark))
