"""Invoicing history by contributor and project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from crewledger.marts.invoicing.lines import book_lines
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.operators.ordered import with_previous
from crewledger.operators.union import union_by_name
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import USER_PROJECT_KEY, USER_PROJECT_LOCALE_KEY, is_paid


@model(
    "assignments",
    book_lines,
    "status_changes",
    table="user_project_history",
    checks=[not_null(*USER_PROJECT_KEY)],
)
def trace_assignments(
    assignments: DataFrame, lines: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Enrich assignments with the first and last invoice period and latest revocation per user and project.

    Invoice periods and revocations are aggregated together, so assignments are joined only once.
    """
    revocations = status_changes.filter(col("new_status") == "REVOKED").select(
        *USER_PROJECT_KEY, "date_created"
    )
    history = (
        union_by_name([lines.select(*USER_PROJECT_KEY, "start_date"), revocations])
        .groupBy(*USER_PROJECT_KEY)
        .agg(
            F.min("start_date").alias("first_invoice"),
            F.max("start_date").alias("last_invoice"),
            F.max("date_created").alias("last_revoked_at"),
        )
    )
    return skew_join(assignments, hint_no_broadcast(history), USER_PROJECT_KEY).select(
        "assignment_id",
        *USER_PROJECT_LOCALE_KEY,
        "assignment_status",
        "first_invoice",
        "last_invoice",
        "last_revoked_at",
    )


@model(book_lines, table="project_activity")
def sequence_projects(lines: DataFrame) -> DataFrame:
    """Aggregate payment dates and add the previous project and period, both per user and across all users.

    User-project pairs are ordered by their last invoice period.
    """
    paid_at, paid_period = (
        when(is_paid(), col(column)) for column in ("requested_at", "start_date")
    )
    locale_activity = materialize(
        lines.filter(col("user_id").isNotNull() & col("project_id").isNotNull())
        .groupBy(*USER_PROJECT_LOCALE_KEY)
        .agg(
            F.min(paid_at).alias("first_paid_at"),
            F.max(paid_at).alias("last_paid_at"),
            F.max(paid_period).alias("last_paid_period"),
            F.max("start_date").alias("period"),
        ),
        "activity_by_locale",
    )

    user_projects = locale_activity.groupBy(*USER_PROJECT_KEY).agg(
        F.max("period").alias("period")
    )
    period_order = asc_nulls_last("period")
    lag_columns = ["project_id", "period"]
    user_lag = with_previous(
        user_projects,
        ["user_id"],
        [period_order, "project_id"],
        lag_columns,
        name="own",
    )
    global_lag = with_previous(
        user_projects,
        [],
        [period_order, *USER_PROJECT_KEY],
        lag_columns,
        name="overall",
    )

    return (
        locale_activity.join(hint_no_broadcast(user_lag), list(USER_PROJECT_KEY))
        .join(hint_no_broadcast(global_lag), list(USER_PROJECT_KEY))
        .select(
            *USER_PROJECT_LOCALE_KEY,
            "first_paid_at",
            "last_paid_at",
            "last_paid_period",
            col("own.project_id").alias("previous_project"),
            col("own.period").alias("previous_period"),
            col("overall.project_id").alias("overall_previous_project"),
            col("overall.period").alias("overall_previous_period"),
        )
    )


def user_project_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every assignment with its first and last invoice period and its latest revocation."""
    return Run(spark, source_dir).compute(trace_assignments)


def project_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return first and last payment dates per contributor, project and locale, with the previously invoiced project."""
    return Run(spark, source_dir).compute(sequence_projects)
