"""Lifecycle fact tables: all stages that each assignment has reached, and a snapshot of its current stage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.functions.numbers import flag
from crewledger.marts.funnel.stages import (
    FLAG_COLUMNS,
    ASSIGNMENT_COLUMNS,
    MILESTONES,
    date_statuses,
    enter_funnel,
    with_milestones,
    with_stage_flags,
)
from crewledger.marts.invoicing.lines import date_payments
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.plans.model import RUN_TIME, model, sorted_writer
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    LIVE_STATUSES,
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
    WORKING_STATUSES,
    has_account_status,
    has_assignment_status,
    to_business_time,
)


@model("activity_log")
def date_last_visits(activity_log: DataFrame) -> DataFrame:
    """Return the timestamps of each user's last activity and last successful login."""
    return activity_log.groupBy("user_id").agg(
        F.max("date_created").alias("last_seen_at"),
        F.max(when(col("login_result") == "SUCCESS", col("date_created"))).alias(
            "last_login_at"
        ),
    )


@model(
    enter_funnel,
    date_statuses,
    date_payments,
    date_last_visits,
    RUN_TIME,
    table="lifecycle_fact",
)
def assemble_lifecycle(
    funnel: DataFrame,
    status_dates: DataFrame,
    payments: DataFrame,
    visits: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the lifecycle fact. Inputs are pre-aggregated by join key to avoid fan-out across a user's assignments."""
    payments = materialize(payments, "payments")
    funnel_with_visits = skew_join(funnel, hint_no_broadcast(visits), "user_id")
    funnel_with_stages = with_stage_flags(
        with_milestones(funnel_with_visits, status_dates), payments
    )
    return skew_join(
        funnel_with_stages, hint_no_broadcast(payments), USER_PROJECT_LOCALE_KEY
    ).select(
        *FLAG_COLUMNS,
        *MILESTONES,
        "last_seen_at",
        "first_paid_at",
        "last_paid_at",
        datediff(timestamp_ntz_literal(run_time), "last_seen_at").alias(
            "days_since_seen"
        ),
        datediff(timestamp_ntz_literal(run_time), "date_updated").alias(
            "days_since_update"
        ),
        to_business_time(run_time).alias("loaded_at"),
    )


@model(
    assemble_lifecycle,
    table="lifecycle_fact_sorted",
    store=sorted_writer("project_id", "locale_id"),
)
def copy_by_project(lifecycle: DataFrame) -> DataFrame:
    """Return the lifecycle fact unchanged; the writer sorts it for queries that filter by project and locale."""
    return lifecycle


@model(
    enter_funnel,
    date_statuses,
    "status_changes",
    date_last_visits,
    table="lifecycle_snapshot",
)
def place_in_stage(
    funnel: DataFrame,
    status_dates: DataFrame,
    status_changes: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Flag at most one current stage per assignment and drop assignments with no stage timestamp."""
    activated_users = (
        status_changes.filter(
            col("project_id").isNull() & (col("new_status") == "ACTIVE")
        )
        .select("user_id", lit(True).alias("was_activated"))
        .distinct()
    )
    stage_conditions = {
        "registered": has_assignment_status("REGISTERED")
        & has_account_status(*LIVE_STATUSES, "ON_HOLD"),
        "applied": has_assignment_status("APPLICATION_RECEIVED")
        & has_account_status(*LIVE_STATUSES),
        "screened": has_assignment_status("QUALIFYING", "EXAM_SCHEDULED")
        & has_account_status(*LIVE_STATUSES),
        "qualified": has_assignment_status("ACTIVE")
        & has_account_status("CONTRACT_PENDING"),
        "ready": has_assignment_status("ACTIVE")
        & has_account_status(*WORKING_STATUSES),
    }
    ready_since = when(col("assigned_active").isNotNull(), col("logged_any")).otherwise(
        col("logged_active")
    )
    stage_timestamps = {
        "registered_at": when(stage_conditions["registered"], col("date_created")),
        "applied_at": when(stage_conditions["applied"], col("application_date")),
        "screened_at": when(stage_conditions["screened"], col("screened_date")),
        "qualified_at": when(
            has_account_status("CONTRACT_PENDING"), col("logged_active")
        ),
        "ready_at": when(
            has_account_status(*WORKING_STATUSES) | col("was_activated"), ready_since
        ),
    }
    assignments = skew_join(
        skew_join(funnel, hint_no_broadcast(activated_users), "user_id"),
        hint_no_broadcast(visits),
        "user_id",
    )
    return (
        skew_join(assignments, hint_no_broadcast(status_dates), USER_PROJECT_KEY)
        .select(
            *ASSIGNMENT_COLUMNS,
            *(
                flag(condition).alias(stage)
                for stage, condition in stage_conditions.items()
            ),
            *(timestamp.alias(name) for name, timestamp in stage_timestamps.items()),
            "last_login_at",
        )
        .dropna(how="all", subset=list(stage_timestamps))
    )


def lifecycle_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish each assignment's stages, milestones, last activity, payment dates and recency, plus a sorted copy."""
    return Run(spark, source_dir, output_dir, run_time).publish(
        assemble_lifecycle, copy_by_project
    )


def lifecycle_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each assignment's current stage and that stage's date."""
    return Run(spark, source_dir, output_dir).publish(place_in_stage)
