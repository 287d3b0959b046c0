"""Roster of contributors per project, based on client-reported hours."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, max_by

from crewledger.functions.dates import week_start
from crewledger.marts.dimensions.projects import label_projects
from crewledger.marts.invoicing.lines import MILLIS_PER_HOUR
from crewledger.marts.lookups import locales
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.vocabulary import USER_PROJECT_KEY, has_assignment_status

# Timesheets reported on or before this date are unreliable.
REPORT_CUTOFF_DATE = date(2021, 9, 5)
FIRST_WEEKDAY = calendar.SATURDAY
EXCLUDED_STATUSES = ("REJECTED", "QUALIFYING", "APPLICATION_RECEIVED")


@model("assignments")
def total_hours(assignments: DataFrame) -> DataFrame:
    """Sum hours by user, project and external username, and add the latest week's hours across all their usernames."""
    weekly = (
        assignments.select(*USER_PROJECT_KEY, inline("timesheets"))
        .filter(col("report_date") > lit(REPORT_CUTOFF_DATE))
        .groupBy(
            *USER_PROJECT_KEY,
            "external_user",
            week_start("completion_date", FIRST_WEEKDAY).alias("week"),
        )
        .agg(F.sum("millis").alias("millis"))
    )
    hours = F.sum("millis") / MILLIS_PER_HOUR
    latest_week = (
        weekly.groupBy(*USER_PROJECT_KEY, "week")
        .agg(hours.alias("hours"))
        .groupBy(*USER_PROJECT_KEY)
        .agg(
            F.max("week").alias("week_start"),
            max_by("hours", "week").alias("week_hours"),
        )
        .filter(col("week_start").isNotNull())
    )
    totals = weekly.groupBy(*USER_PROJECT_KEY, "external_user").agg(
        hours.alias("total_hours")
    )
    return totals.join(hint_no_broadcast(latest_week), list(USER_PROJECT_KEY))


@model(
    "assignments",
    total_hours,
    "contributors",
    label_projects,
    "lookups",
    table="work_roster",
    checks=[not_null(*USER_PROJECT_KEY)],
)
def draw_up_roster(
    assignments: DataFrame,
    hours: DataFrame,
    contributors: DataFrame,
    project_labels: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    return (
        skew_join(
            assignments.filter(~has_assignment_status(*EXCLUDED_STATUSES)),
            hint_no_broadcast(hours),
            USER_PROJECT_KEY,
            "inner",
        )
        .join(
            hint_no_broadcast(contributors.select("user_id", "email", "country")),
            "user_id",
        )
        .join(project_labels, "project_id")
        .join(locales(lookups), "locale_id", "left")
        .select(
            "assignment_id",
            "external_user",
            *USER_PROJECT_KEY,
            "assignment_status",
            "email",
            "country",
            col("locale_country").alias("project_country"),
            col("language_code").alias("project_language"),
            "work_mode",
            "vertical",
            "week_start",
            "week_hours",
            "total_hours",
        )
    )


def work_roster(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the work roster with latest-week and total hours. Weeks start on Saturday."""
    return Run(spark, source_dir, output_dir).publish(draw_up_roster)
