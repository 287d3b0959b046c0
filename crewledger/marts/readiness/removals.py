"""Contributors removed from projects, used to review the screening process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.marts.invoicing.lines import date_payments, get_paid_user_projects
from crewledger.operators.joins import (
    skew_join,
    left_join_skewed_right,
    hint_no_broadcast,
)
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import USER_PROJECT_KEY

REMOVED_STATUSES = ("REVOKED", "REJECTED", "EXAM_FAILED")
REMOVAL_COLUMNS = (
    "change_id",
    "assignment_id",
    *USER_PROJECT_KEY,
    "new_status",
    "reason",
    "removed_at",
    "registered_at",
    "active_date",
    "revoked_date",
    "revoked_reason",
)


@model("status_changes")
def find_removals(status_changes: DataFrame) -> DataFrame:
    """Return deduplicated removals with the user's latest activation time on that project, if any."""
    project_changes = status_changes.filter(col("project_id").isNotNull())
    activations = (
        project_changes.filter(col("new_status") == "ACTIVE")
        .groupBy(*USER_PROJECT_KEY)
        .agg(F.max("date_created").alias("last_activated_at"))
    )
    removals = project_changes.filter(
        col("new_status").isin(*REMOVED_STATUSES)
    ).withColumnRenamed("date_created", "removed_at")
    return skew_join(
        removals.distinct(), hint_no_broadcast(activations), USER_PROJECT_KEY
    )


def _join_assignments(removals: DataFrame, assignments: DataFrame) -> DataFrame:
    return left_join_skewed_right(
        removals,
        assignments.withColumnRenamed("date_created", "registered_at"),
        USER_PROJECT_KEY,
    )


@model(find_removals, "assignments", date_payments, table="removals_after_active")
def list_late_removals(
    removals: DataFrame, assignments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return removals after the latest activation. ``invoiced`` is true or null, never false."""
    late_removals = _join_assignments(
        removals.filter(col("removed_at") > col("last_activated_at")), assignments
    )
    return skew_join(
        late_removals,
        hint_no_broadcast(get_paid_user_projects(payments)),
        USER_PROJECT_KEY,
    ).select(*REMOVAL_COLUMNS, "invoiced")


@model(find_removals, "assignments", table="removals_never_active")
def list_early_removals(removals: DataFrame, assignments: DataFrame) -> DataFrame:
    return _join_assignments(
        removals.filter(col("last_activated_at").isNull()), assignments
    ).select(*REMOVAL_COLUMNS)


def removals_after_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return removals after the user's latest activation on the project, flagging users who were ever paid for it."""
    return Run(spark, source_dir).compute(list_late_removals)


def removals_never_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return removals of users who were never activated on the project."""
    return Run(spark, source_dir).compute(list_early_removals)
