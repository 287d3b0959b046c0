"""Funnel metrics aggregated by project and locale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from crewledger.marts.funnel.lifecycle import assemble_lifecycle, place_in_stage
from crewledger.marts.funnel.stages import STAGES, flag_stages
from crewledger.marts.invoicing.lines import book_lines
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.operators.union import union_by_name
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import (
    USER_PROJECT_LOCALE_KEY,
    has_account_status,
    has_assignment_status,
    is_enabled,
)

GRAIN = ("project_id", "locale_id")

# The start and end milestone columns for each duration metric.
DURATIONS = {
    "days_to_apply": ("registered_at", "applied_at"),
    "days_to_screen": ("applied_at", "screened_at"),
    "days_to_qualify": ("screened_at", "qualified_at"),
    "days_to_ready": ("qualified_at", "ready_at"),
    "days_to_first_pay": ("ready_at", "first_paid_at"),
}


def _stage_totals() -> list[Column]:
    return [
        F.max("registration_date").alias("registration_date"),
        F.max("country").alias("country"),
        *(F.sum(stage).alias(stage) for stage in STAGES),
    ]


@model(assemble_lifecycle, table="funnel_totals")
def total_stages_reached(lifecycle: DataFrame) -> DataFrame:
    """Count the assignments that reached each stage. ``invoiced`` counts distinct paid users instead."""
    paid_user_count = count_distinct(
        when(col("last_paid_at").isNotNull(), col("user_id"))
    )
    return lifecycle.groupBy(*GRAIN).agg(
        *_stage_totals(), paid_user_count.alias("invoiced")
    )


@model(place_in_stage, table="snapshot_funnel_totals")
def total_current_stages(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(*GRAIN).agg(*_stage_totals())


@model(assemble_lifecycle, table="stage_durations")
def average_durations(lifecycle: DataFrame) -> DataFrame:
    """Average the calendar days between milestones, ignoring assignments that lack either timestamp."""
    return lifecycle.groupBy(*GRAIN).agg(
        *(
            avg(datediff(end, start)).alias(name)
            for name, (start, end) in DURATIONS.items()
        )
    )


@model(flag_stages, "projects", table="conversion_counts")
def count_people_per_stage(stage_flags: DataFrame, projects: DataFrame) -> DataFrame:
    """Count distinct users per stage for enabled projects.

    Pre-aggregates by user because six distinct counts would expand every row six times.
    """
    measures = (*STAGES, "invoiced")
    return (
        stage_flags.groupBy(*GRAIN, "country", "user_id")
        .agg(*(F.max(measure).alias(measure) for measure in measures))
        .groupBy(*GRAIN, "country")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .join(projects.filter(is_enabled()).select("project_id"), "project_id")
    )


@model("assignments", "contributors", book_lines, table="active_vs_invoiced")
def compare_active_with_invoiced(
    assignments: DataFrame, contributors: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count active users and the subset with an invoice line of any status in the same project and locale."""
    active_keys = assignments.filter(has_assignment_status("ACTIVE")).select(
        *USER_PROJECT_LOCALE_KEY, lit(True).alias("active")
    )
    invoiced_keys = lines.filter(col("locale_id").isNotNull()).select(
        *USER_PROJECT_LOCALE_KEY, lit(True).alias("billed")
    )
    active_workers = (
        union_by_name([active_keys, invoiced_keys])
        .groupBy(*USER_PROJECT_LOCALE_KEY)
        .agg(bool_or("active").alias("active"), bool_or("billed").alias("billed"))
        .filter("active")
    )
    active_accounts = contributors.filter(has_account_status("ACTIVE")).select(
        "user_id", "country"
    )
    return (
        skew_join(
            active_workers, hint_no_broadcast(active_accounts), "user_id", "inner"
        )
        .groupBy(*GRAIN, "country")
        .agg(count("*").alias("active_users"), count("billed").alias("invoiced_users"))
    )


def funnel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of assignments that have reached each stage, by project and locale."""
    return Run(spark, source_dir).compute(total_stages_reached)


def snapshot_funnel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of assignments currently in each stage, by project and locale."""
    return Run(spark, source_dir).compute(total_current_stages)


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average days between consecutive milestones, by project and locale."""
    return Run(spark, source_dir).compute(average_durations)


def conversion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct user counts per stage, by enabled project, locale and country."""
    return Run(spark, source_dir).compute(count_people_per_stage)


def active_vs_invoiced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of active users and how many of them have invoiced, by project, locale and country."""
    return Run(spark, source_dir).compute(compare_active_with_invoiced)
