"""Billing anomaly detection: implausible amounts of work billed by one user across all of their projects."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from crewledger.functions.dates import count_period_boundaries
from crewledger.functions.numbers import truncate_divide
from crewledger.marts.fraud.logins import REVIEW_DAYS, review_start_date
from crewledger.operators.ordered import with_next
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.vocabulary import DEFAULT_RUN_TIME

MINUTES_PER_DAY = 24 * 60
LONG_DAY_MINUTES = 12 * 60


def _minutes_before_bitmask(minute_column: str, hour: int) -> Column:
    """Return a bitmask of the minutes in ``hour`` that precede the minute of day in ``minute_column``."""
    num_bits = greatest(lit(0), least(col(minute_column) - 60 * hour, lit(60))).cast(
        "int"
    )
    return call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1


@model("invoice_lines", "assignments", RUN_TIME, table="overbilled_days")
def find_long_days(
    lines: DataFrame, assignments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the days in the review window on which a user billed twelve hours or more.

    Distinct minutes are tracked in 24 hourly bitmasks, which aggregate before the shuffle and avoid a per-user sort.
    """
    review_start = review_start_date(run_time)
    start_minute, end_minute = (
        count_period_boundaries("minute", review_start, column)
        for column in ("work_start", "work_end")
    )
    recent_lines = lines.filter(
        ~col("is_special")
        & col("work_start").isNotNull()
        & (col("work_end") > review_start)
    )
    intervals = recent_lines.select(
        "assignment_id",
        greatest(start_minute, lit(0)).alias("start"),
        least(end_minute, lit(REVIEW_DAYS * MINUTES_PER_DAY)).alias("end"),
    )
    day_offsets = sequence(
        truncate_divide("start", MINUTES_PER_DAY),
        truncate_divide(col("end") - 1, MINUTES_PER_DAY),
    )
    day_start_minute = col("day") * MINUTES_PER_DAY
    clipped_bounds = {
        "start": greatest(col("start") - day_start_minute, lit(0)),
        "end": least(col("end") - day_start_minute, lit(MINUTES_PER_DAY)),
    }
    billed_minutes = F.sum(col("end") - col("start"))
    hourly_bitmasks = (
        bit_or(
            _minutes_before_bitmask("end", hour)
            - _minutes_before_bitmask("start", hour)
        )
        for hour in range(24)
    )
    return (
        intervals.filter(col("start") < col("end"))
        .join(assignments.select("assignment_id", "user_id"), "assignment_id")
        .withColumn("day", explode(day_offsets))
        .withColumns(clipped_bounds)
        .groupBy(
            "user_id", date_add(review_start, col("day").cast("int")).alias("work_date")
        )
        .agg(
            billed_minutes.alias("billed_minutes"),
            count("*").alias("line_count"),
            (billed_minutes - sum(map(bit_count, hourly_bitmasks))).alias(
                "overlap_minutes"
            ),
        )
        .filter(col("billed_minutes") >= LONG_DAY_MINUTES)
    )


@model("invoice_lines", "assignments", RUN_TIME)
def count_overlapping_spans(
    lines: DataFrame, assignments: DataFrame, run_time: datetime
) -> DataFrame:
    """Count each user's recent work intervals that overlap their next one, regardless of the day's billed total."""
    duration_minutes = count_period_boundaries("minute", "work_start", "work_end")
    recent_lines = lines.filter(
        ~col("is_special")
        & (col("work_start") >= review_start_date(run_time))
        & (duration_minutes > 0)
    )
    intervals = recent_lines.join(assignments, "assignment_id").select(
        "user_id", "line_id", "work_start", "work_end"
    )
    overlaps_next = col("work_end") > col("next.work_start")
    overlapping = with_next(
        intervals,
        ["user_id"],
        ["work_start", "line_id"],
        ["work_start"],
        where=overlaps_next,
    )
    return overlapping.groupBy("user_id").agg(count("*").alias("overlapping_spans"))


@model("invoices", RUN_TIME)
def compare_invoice_sizes(invoices: DataFrame, run_time: datetime) -> DataFrame:
    """Return each user's largest invoice amount since the start of the review window and their largest before it."""
    is_recent = col("date_created") >= review_start_date(run_time)
    amount = col("amount_authorized")
    return invoices.groupBy("user_id").agg(
        F.max(when(is_recent, amount)).alias("top_recent_invoice"),
        F.max(when(~is_recent & (amount > 0), amount)).alias("top_earlier_invoice"),
    )


def overbilled_days(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the days in the last 45 on which a user billed twelve hours or more, with the double-billed minutes."""
    return Run(spark, source_dir, run_time=run_time).compute(find_long_days)
