"""Running counts of ready workers over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, when

from crewledger.functions.dates import date_ago, timestamp_ntz_literal, month_start
from crewledger.marts.readiness.events import is_gain, record_events
from crewledger.operators.timeline import daily_balance, running_balance
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.vocabulary import DEFAULT_RUN_TIME

CALENDAR_MONTHS = 3


@model(
    record_events,
    table="readiness_balance_daily",
    checks=[not_null("project_id", "event_date")],
)
def balance_by_day(events: DataFrame) -> DataFrame:
    events_with_date = events.withColumn("event_date", to_date("date_created"))
    return running_balance(
        events_with_date, ["project_id", "locale_id"], "event_date", is_gain()
    )


@model(record_events, table="readiness_balance_monthly")
def balance_by_month(events: DataFrame) -> DataFrame:
    events_with_month = events.withColumn("event_month", month_start("date_created"))
    return running_balance(events_with_month, ["project_id"], "event_month", is_gain())


@model(record_events, RUN_TIME)
def fill_calendar(events: DataFrame, run_time: datetime) -> DataFrame:
    return daily_balance(
        events,
        ["project_id"],
        day=to_date("date_created"),
        change=when(is_gain(), 1).otherwise(-1),
        first=date_ago(run_time, CALENDAR_MONTHS, "month"),
        end=to_date(timestamp_ntz_literal(run_time)),
    )


def readiness_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily gains, losses and the running count of ready workers, by project and locale."""
    return Run(spark, source_dir).compute(balance_by_day)


def readiness_balance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly gains, losses and the running count of ready workers, by project."""
    return Run(spark, source_dir).compute(balance_by_month)


def readiness_calendar(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each project's daily count of ready workers for the last three months, including days with no events."""
    return Run(spark, source_dir, run_time=run_time).compute(fill_calendar)
