"""Invoice reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count_if, posexplode

from crewledger.functions.dates import (
    MONTHS_PER_UNIT,
    count_period_boundaries,
    month_start,
    period_end,
    add_interval,
)
from crewledger.functions.numbers import null_safe_sum
from crewledger.operators.columns import columns_except
from crewledger.operators.histogram import Number, histogram
from crewledger.operators.union import union_tables
from crewledger.sources.raw import Sources
from crewledger.vocabulary import is_paid

SPAN_UNITS = ("hour", "day", "week", "month", "quarter", "year")


def invoice_amount_histogram(
    spark: SparkSession,
    source_dir: str,
    low: Number = 50,
    high: Number = 2050,
    buckets: int = 20,
) -> DataFrame:
    """Return an equal-width histogram of invoice payments, including empty and out-of-range buckets."""
    return histogram(
        Sources(spark, source_dir).read("invoices"), "amount_paid", low, high, buckets
    ).select(
        "bucket_no",
        col("lower_bound").cast("decimal(12,2)"),
        col("upper_bound").cast("decimal(12,2)"),
        col("value_count").alias("invoice_count"),
        col("value_total").alias("total_amount"),
    )


def invoice_calendar_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice's age in calendar boundaries crossed, period end dates, due date and outstanding amount."""
    invoices_df = Sources(spark, source_dir).read("invoices")
    return invoices_df.select(
        "invoice_id",
        *(
            count_period_boundaries(unit, "date_created", "date_updated").alias(
                f"span_{unit}s"
            )
            for unit in SPAN_UNITS
        ),
        *(
            period_end(unit, "start_date").alias(f"{unit}_end")
            for unit in MONTHS_PER_UNIT
        ),
        add_interval("date_created", 1, "month").alias("due_at"),
        null_safe_sum("amount_authorized", -col("amount_paid"))
        .cast("decimal(13,2)")
        .alias("open_amount"),
    )


def monthly_invoicer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the paid contributors retained, gained and lost month over month.

    Each payment is exploded into its own month and the next, so a single aggregation yields the intersection and
    both set differences for every month.
    """
    month = month_start("start_date")
    paid_df = (
        Sources(spark, source_dir)
        .read("invoices")
        .filter(is_paid() & col("start_date").isNotNull())
    )
    exploded_df = paid_df.select(
        "user_id",
        posexplode(array(month, add_months(month, 1))).alias(
            "months_ago", "invoice_month"
        ),
    )
    in_current_month = col("now")
    in_previous_month = col("before")
    return (
        exploded_df.groupBy("invoice_month", "user_id")
        .agg(
            (F.min("months_ago") == 0).alias("now"),
            (F.max("months_ago") == 1).alias("before"),
        )
        .groupBy("invoice_month")
        .agg(
            count_if(in_current_month).alias("invoicers"),
            count_if(in_current_month & in_previous_month).alias("kept"),
            count_if(in_current_month & ~in_previous_month).alias("gained"),
            count_if(~in_current_month).alias("lost"),
        )
        .filter(col("invoicers") > 0)
    )


def union_matching_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union all non-backup invoice tables, dropping large columns. Tables and schemas are discovered at runtime."""
    tables = Sources(spark, source_dir).matching("INVOICE%", exclude="%backup")
    union_df = union_tables(
        tables, exclude=["invoice_events", "description"], types={"units": "bigint"}
    )
    keys = ["source_table", "invoice_id", "line_id"]
    leading_cols = [
        *keys,
        *(
            name
            for name in tables["invoices"].columns
            if name in union_df.columns and name not in keys
        ),
    ]
    return union_df.select(*leading_cols, *columns_except(union_df, leading_cols))
