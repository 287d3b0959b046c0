"""Reports on assignment statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    count,
    sort_array,
    struct,
)

from crewledger.functions.lists import format_list
from crewledger.operators.joins import skew_join
from crewledger.operators.reshape import pivot_columns
from crewledger.sources.raw import Sources
from crewledger.vocabulary import LOG_ORDER_COLUMNS, USER_PROJECT_KEY

COUNTED_STATUSES = ("REGISTERED", "QUALIFYING", "REJECTED", "ACTIVE", "REVOKED")
DETAILED_STATUSES = ("ACTIVE", "REVOKED")


def status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot each project's assignments by status into assignment counts, distinct users and maximum rates."""
    status_col = "assignment_status"
    assignments = Sources(spark, source_dir).read("assignments")
    per_user = assignments.groupBy("project_id", status_col, "user_id").agg(
        count("*").alias("assignments"), F.max("effective_rate").alias("top_rate")
    )
    return per_user.groupBy("project_id").agg(
        *pivot_columns(
            status_col, COUNTED_STATUSES, F.sum, "assignments", otherwise=0, prefix="n_"
        ),
        *pivot_columns(status_col, DETAILED_STATUSES, suffix="_users"),
        *pivot_columns(
            status_col, DETAILED_STATUSES, F.max, "top_rate", suffix="_top_rate"
        ),
    )


def status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status history per user and project as ordered, truncated and distinct lists.

    ``journey`` is the project history with the account's first status prepended and its last status appended. Those two
    are aggregated from the account log; only the project statuses, which the output needs in full, are collected.
    """
    status_changes = (
        Sources(spark, source_dir)
        .read("status_changes")
        .filter(col("new_status").isNotNull())
    )
    log_entry = struct(*LOG_ORDER_COLUMNS, "new_status")
    account_statuses = (
        status_changes.filter(col("project_id").isNull())
        .groupBy("user_id")
        .agg(
            F.min(log_entry).new_status.alias("first_status"),
            F.max(log_entry).new_status.alias("last_status"),
        )
    )
    project_statuses = (
        status_changes.filter(col("project_id").isNotNull())
        .groupBy(*USER_PROJECT_KEY)
        .agg(sort_array(collect_set(log_entry)).new_status.alias("statuses"))
    )
    journey = concat(array("first_status"), "statuses", array("last_status"))
    return skew_join(project_statuses, account_statuses, "user_id").select(
        *USER_PROJECT_KEY,
        array_join("statuses", ",").alias("status_path"),
        array_join(F.slice("statuses", 1, 2), ",").alias("first_two"),
        format_list(sort_array(array_distinct("statuses"))).alias("distinct_statuses"),
        array_contains("statuses", "ACTIVE").alias("ever_active"),
        array_compact(journey).alias("journey"),
    )
