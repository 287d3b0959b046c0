"""Weekly billing summary per contributor, loaded incrementally from the earliest records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crewledger.functions.numbers import rounded_mean
from crewledger.loads.copies import DEFAULT_BACKFILL_START
from crewledger.loads.periods import PERIODS_PER_WRITE, Periods, summarise_by_period
from crewledger.plans.run import Run
from crewledger.vocabulary import DEFAULT_RUN_TIME

BILLING_SUMMARY_TABLE = "billing_summary"


def summarise_lines(lines: DataFrame) -> DataFrame:
    """Aggregate invoice lines by period and user, preserving the data types of units and dollar amounts."""
    return lines.groupBy("run_no", "period_start", "user_id").agg(
        count("*").alias("line_count"),
        F.max("date_created").alias("last_requested"),
        F.max("units").alias("max_units"),
        rounded_mean("dollar_amount", lines.schema["dollar_amount"].dataType).alias(
            "mean_dollars"
        ),
    )


def billing_summary_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    start: datetime = DEFAULT_BACKFILL_START,
    period: str = "week",
    periods_per_write: int = PERIODS_PER_WRITE,
) -> DataFrame:
    """Load the weekly billing summary up to the run time, widening its types to match the source, and return it.

    Each line takes its timestamp and user from its invoice; lines without an invoice are dropped.
    """
    run = Run(spark, source_dir, output_dir, run_time)
    invoices = run.sources.read_as_found(
        "invoices", ["invoice_id", "user_id", "date_created"]
    )
    lines = run.sources.read_as_found(
        "invoice_lines", ["invoice_id", "units", "dollar_amount"]
    )
    table = run.table(BILLING_SUMMARY_TABLE)
    periods = Periods("date_created", start, run_time, period, periods_per_write)
    summarise_by_period(
        table,
        lines.join(invoices, "invoice_id"),
        periods,
        summarise_lines,
        mark="last_requested",
    )
    return table.read()
