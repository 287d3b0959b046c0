"""Copies of raw tables: a backfill by period and a sorted snapshot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewledger.loads.periods import PERIODS_PER_WRITE, Periods, insert_by_period
from crewledger.operators.layout import file_position_hash, sort_for_write
from crewledger.plans.run import Run
from crewledger.sources.raw import declared_schema

DEFAULT_BACKFILL_START = datetime(2022, 7, 1)
DEFAULT_BACKFILL_STOPS = (datetime(2023, 7, 1), datetime(2024, 7, 1))


def status_backfill_by_period(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start: datetime = DEFAULT_BACKFILL_START,
    stops: Sequence[datetime] = DEFAULT_BACKFILL_STOPS,
    period: str = "week",
    full_refresh: bool = False,
    periods_per_write: int = PERIODS_PER_WRITE,
) -> DataFrame:
    """Backfill the status log with one run per stop time, each resuming from the stored data, and return the table.

    Rows are tagged with the ``run_no`` that appended them. Per-period counts go to the companion ``period_report``.
    """
    run = Run(spark, source_dir, output_dir)
    table = run.table("status_backfill_by_period")
    status_changes = run.sources.read_as_found(
        "status_changes", declared_schema("status_changes").names
    )
    for run_no, stop in enumerate(stops, start=1):
        periods = Periods("date_created", start, stop, period, periods_per_write)
        insert_by_period(
            table,
            status_changes.withColumn("run_no", lit(run_no)),
            periods,
            full_refresh and run_no == 1,
        )
    return table.read()


def source_snapshot_copy(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    source: str = "activity_log",
    sort_by: Sequence[str] = ("user_id", "date_created"),
) -> DataFrame:
    """Publish an unchanged snapshot of a raw table, sorted for a different access pattern, and return it."""
    run = Run(spark, source_dir, output_dir)
    snapshot = run.table(f"{source}_snapshot")
    snapshot.replace(
        sort_for_write(run.sources.read_as_found(source), sort_by, file_position_hash())
    )
    return snapshot.read()
