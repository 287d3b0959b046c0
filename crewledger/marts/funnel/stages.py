"""Funnel stage flags and milestone timestamps for each assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_date, when

from crewledger.functions.numbers import flag
from crewledger.functions.text import ascii_upper
from crewledger.marts.invoicing.lines import date_payments, get_paid_user_projects
from crewledger.marts.lookups import filter_by_kind
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.operators.union import union_by_name
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import (
    APPLICANT_STATUSES,
    APPLIED_STATUSES,
    ASSIGNMENT_STATUSES,
    HIRED_STATUSES,
    SCREENED_STATUSES,
    STAFF_STATUSES,
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
    has_account_status,
    has_assignment_status,
)

STAGES = ("registered", "applied", "screened", "qualified", "ready")
ASSIGNMENT_COLUMNS = (
    "assignment_id",
    *USER_PROJECT_LOCALE_KEY,
    "country",
    "registration_date",
)
FLAG_COLUMNS = (
    *ASSIGNMENT_COLUMNS,
    "user_status",
    "assignment_status",
    *STAGES,
    "invoiced",
)
MILESTONES = (
    "registered_at",
    "applied_at",
    "screened_at",
    "active_at",
    "qualified_at",
    "qualified_revoked_at",
    "ready_at",
    "ready_revoked_at",
)


@model("assignments", "contributors", "lookups")
def enter_funnel(
    assignments: DataFrame, contributors: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the funnel's base population: assignments of non-staff contributors with a valid country code."""
    countries = filter_by_kind(lookups, "country").select(
        ascii_upper("code").alias("country")
    )
    eligible_contributors = (
        contributors.filter(~has_account_status(*STAFF_STATUSES))
        .select("user_id", "user_status", ascii_upper("country").alias("country"))
        .join(countries, "country", "left_semi")
    )
    return assignments.select(
        "assignment_id",
        *USER_PROJECT_LOCALE_KEY,
        "assignment_status",
        "date_created",
        "date_updated",
        "application_date",
        "screened_date",
        "active_date",
        to_date("date_created").alias("registration_date"),
    ).join(hint_no_broadcast(eligible_contributors), "user_id")


@model("status_changes", "assignments")
def date_statuses(status_changes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the latest timestamp of each funnel status per user and project, in one pass over both tables.

    ``logged_*`` columns come from the status log. ``assigned_*`` columns hold the latest creation time of the
    assignments currently in that status.
    """

    def latest_status_timestamp(source_col: str, status: str) -> Column:
        return F.max(when(col(source_col) == status, col("date_created"))).alias(
            f"{source_col}_{status.lower()}"
        )

    logged_statuses = status_changes.filter(col("project_id").isNotNull()).select(
        *USER_PROJECT_KEY, "date_created", col("new_status").alias("logged")
    )
    assignment_statuses = assignments.filter(
        has_assignment_status("ACTIVE", "REVOKED")
    ).select(
        *USER_PROJECT_KEY, "date_created", col("assignment_status").alias("assigned")
    )
    return (
        union_by_name([logged_statuses, assignment_statuses])
        .groupBy(*USER_PROJECT_KEY)
        .agg(
            *(
                latest_status_timestamp("logged", status)
                for status in (
                    "APPLICATION_RECEIVED",
                    "QUALIFYING",
                    "ACTIVE",
                    "REVOKED",
                )
            ),
            *(
                latest_status_timestamp("assigned", status)
                for status in ("ACTIVE", "REVOKED")
            ),
            F.max(when(col("assigned").isNull(), col("date_created"))).alias(
                "logged_any"
            ),
        )
    )


def with_stage_flags(funnel: DataFrame, payments: DataFrame) -> DataFrame:
    """Add a 0/1 flag for each stage and for ``invoiced``. Reaching a stage implies all earlier stages."""
    is_applicant = has_account_status(*APPLICANT_STATUSES)
    passed_qualification = has_assignment_status("ACTIVE") | (
        has_assignment_status("REVOKED") & col("active_date").isNotNull()
    )
    stage_conditions = {
        "registered": has_account_status(*APPLICANT_STATUSES, "ON_HOLD")
        & has_assignment_status(*ASSIGNMENT_STATUSES),
        "applied": is_applicant & has_assignment_status(*APPLIED_STATUSES),
        "screened": is_applicant & has_assignment_status(*SCREENED_STATUSES),
        "qualified": is_applicant & passed_qualification,
        "ready": has_account_status(*HIRED_STATUSES) & passed_qualification,
        "invoiced": col("invoiced"),
    }
    funnel_with_invoiced = skew_join(
        funnel, hint_no_broadcast(get_paid_user_projects(payments)), USER_PROJECT_KEY
    )
    return funnel_with_invoiced.withColumns(
        {stage: flag(condition) for stage, condition in stage_conditions.items()}
    )


def with_milestones(funnel: DataFrame, status_dates: DataFrame) -> DataFrame:
    """Add the ``MILESTONES`` columns. The status log has gaps, so its timestamps are coalesced with assignment dates."""
    is_applicant = has_account_status(*APPLICANT_STATUSES)
    is_hired = has_account_status(*HIRED_STATUSES)
    return skew_join(
        funnel, hint_no_broadcast(status_dates), USER_PROJECT_KEY
    ).withColumns(
        {
            "registered_at": col("date_created"),
            "applied_at": coalesce("application_date", "logged_application_received"),
            "screened_at": coalesce("screened_date", "logged_qualifying"),
            "active_at": coalesce("logged_active", "active_date"),
            "qualified_at": when(
                is_applicant, coalesce("logged_active", "assigned_active")
            ),
            "qualified_revoked_at": when(
                is_applicant, coalesce("logged_revoked", "assigned_revoked")
            ),
            "ready_at": when(is_hired, col("logged_active")),
            "ready_revoked_at": when(is_hired, col("logged_revoked")),
        }
    )


@model(enter_funnel, date_payments, table="lifecycle_fact")
def flag_stages(funnel: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the stage flag columns of the lifecycle fact table."""
    return with_stage_flags(funnel, payments).select(*FLAG_COLUMNS)


@model(enter_funnel, date_statuses, table="lifecycle_fact")
def date_milestones(funnel: DataFrame, status_dates: DataFrame) -> DataFrame:
    """Build the milestone columns of the lifecycle fact table."""
    return with_milestones(funnel, status_dates).select(
        "assignment_id", *USER_PROJECT_KEY, *MILESTONES
    )


def funnel_stage_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flags for the recruiting stages that each assignment has reached."""
    return Run(spark, source_dir).compute(flag_stages)


def funnel_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the recruiting milestone timestamps for each assignment."""
    return Run(spark, source_dir).compute(date_milestones)
