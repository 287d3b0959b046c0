"""Warehouse job definitions and entry points.

Each entry point takes a directory of raw tables, an output directory and a run time. It writes the job's tables, runs
their data quality checks, and returns one row of metrics per table, computed from the written data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.loads import access, headcount, ip_feeds, landing
from crewledger.marts.campaigns import attribution
from crewledger.marts.dimensions import contributors, locales, projects, quizzes, teams
from crewledger.marts.fraud import (
    billing,
    consistency,
    flags,
    logins,
    lookalikes,
    sharing,
    signals,
    summary,
)
from crewledger.marts.funnel import lifecycle
from crewledger.marts.funnel import summaries as funnel_summaries
from crewledger.marts.invoicing import history, lines
from crewledger.marts.invoicing import summaries as invoicing_summaries
from crewledger.marts.onboarding import attempts, steps
from crewledger.marts.readiness import balances, events, removals
from crewledger.marts.recruiting import candidates, profiles, roster, targets
from crewledger.operators.union import union_tables
from crewledger.plans.model import Model
from crewledger.plans.run import Run
from crewledger.plans.warehouse import Job, Warehouse
from crewledger.vocabulary import DEFAULT_RUN_TIME

USER_COUNT_METRIC = "count(DISTINCT user_id)"
READY_COUNT_METRIC = "sum(ready)"
PAID_CAMPAIGN_METRIC = "count_if(campaign_source = 'Paid')"

INVOICING = Job(
    "invoicing_mart_run",
    {
        lines.price_lines: "sum(amount)",
        invoicing_summaries.summarise_requests: "sum(request_count)",
        invoicing_summaries.count_paid_requests: "sum(paid_count)",
        invoicing_summaries.average_invoicers: "sum(whole_invoicers)",
        invoicing_summaries.total_malicious_payments: "sum(malicious_amount)",
    },
)

FUNNEL = Job(
    "funnel_mart_run",
    {
        lifecycle.assemble_lifecycle: READY_COUNT_METRIC,
        lifecycle.copy_by_project: READY_COUNT_METRIC,
        lifecycle.place_in_stage: READY_COUNT_METRIC,
        funnel_summaries.total_stages_reached: READY_COUNT_METRIC,
        funnel_summaries.total_current_stages: READY_COUNT_METRIC,
        funnel_summaries.average_durations: "count(days_to_first_pay)",
        history.sequence_projects: "count(previous_project)",
    },
)

RECRUITING = Job(
    "recruiting_mart_run",
    {
        events.record_events: USER_COUNT_METRIC,
        balances.balance_by_day: None,
        balances.balance_by_month: None,
        funnel_summaries.count_people_per_stage: None,
        funnel_summaries.compare_active_with_invoiced: None,
        history.trace_assignments: USER_COUNT_METRIC,
        candidates.list_candidates: USER_COUNT_METRIC,
        candidates.list_reachable_assignments: USER_COUNT_METRIC,
        candidates.spell_out_attributes: USER_COUNT_METRIC,
        targets.total_targets: None,
        candidates.list_languages: USER_COUNT_METRIC,
        candidates.list_opt_outs: USER_COUNT_METRIC,
        attribution.classify_channels: USER_COUNT_METRIC,
        steps.time_qualification: USER_COUNT_METRIC,
        steps.time_registration: USER_COUNT_METRIC,
        steps.summarise_registrations: USER_COUNT_METRIC,
        attempts.number_attempts: USER_COUNT_METRIC,
        removals.list_late_removals: USER_COUNT_METRIC,
        removals.list_early_removals: USER_COUNT_METRIC,
    },
    unreported=[candidates.stage_enabled_assignments, targets.list_targets],
)

FRAUD = Job(
    "fraud_mart_run",
    {
        logins.rate_logins: "count(quality_id)",
        logins.profile_addresses: "count_if(needs_review)",
        sharing.pair_by_address: "count_if(matched_status = 'TERMINATED')",
        summary.list_committed_amounts: "sum(amount)",
    },
)

DIMENSIONS = Job(
    "dimension_mart_run",
    {
        contributors.describe_contributors: "count(last_login)",
        **dict.fromkeys(projects.HIERARCHY_MODELS.values(), "count(parent_id)"),
        locales.describe_locales: "count(country_name)",
        quizzes.link_questions: "count(question_id)",
        projects.label_projects: f"count_if(vertical = '{projects.DEFAULT_LABEL}')",
        contributors.list_employees: "count(employee_name)",
    },
    report_names=dict.fromkeys(
        projects.HIERARCHY_MODELS.values(), "project_customer_client_dims"
    ),
)

CAMPAIGNS = Job(
    "campaign_mart_run",
    {
        attribution.attribute_signups: PAID_CAMPAIGN_METRIC,
        attribution.attribute_ready_workers: PAID_CAMPAIGN_METRIC,
        attribution.attribute_invoices: PAID_CAMPAIGN_METRIC,
    },
)

LANDING = Job(
    "landing_master_load",
    dict.fromkeys(landing.MASTER_LOADS),
    unreported=[landing.compare_row_counts],
    report_names=dict.fromkeys(landing.MASTER_LOADS, "landing_master_load"),
)

SCREENING = Job(
    "fraud_screening_run",
    {
        signals.group_duplicates: "sum(group_size)",
        lookalikes.match_addresses: "sum(other_users)",
        lookalikes.match_tickets: "sum(other_users)",
        signals.measure_exposure: "sum(slots)",
        consistency.check_consistency: "count_if(zone_mismatch)",
        billing.find_long_days: "sum(billed_minutes)",
        flags.raise_flags: "sum(num_flags)",
    },
    unreported=[signals.summarise_ratings, lookalikes.match_quiz_histories],
)


def _single_model_job(model: Model, hourly: bool = False) -> Job:
    return Job(model.table, {model: None}, hourly=hourly)


REGULAR_JOBS = (
    INVOICING,
    FUNNEL,
    RECRUITING,
    FRAUD,
    DIMENSIONS,
    CAMPAIGNS,
    _single_model_job(ip_feeds.screen_ratings),
    _single_model_job(ip_feeds.screen_checks),
    LANDING,
    _single_model_job(headcount.count_active, hourly=True),
    _single_model_job(headcount.count_qualifying, hourly=True),
    _single_model_job(access.find_last_access),
    _single_model_job(roster.draw_up_roster),
)
# These jobs run only on demand.
OPTIONAL_JOBS = (
    SCREENING,
    _single_model_job(profiles.profile_candidates),
    _single_model_job(teams.describe_teams),
)
JOBS = {job.name: job for job in (*REGULAR_JOBS, *OPTIONAL_JOBS)}


@dataclass(frozen=True)
class Schedule:
    """Run times for a refresh. Hourly jobs run at each of ``hourly_times``, or at ``run_time`` if there are none."""

    run_time: datetime
    hourly_times: Sequence[datetime] = ()


DEFAULT_SCHEDULE = Schedule(DEFAULT_RUN_TIME, headcount.DEFAULT_HOURLY_RUNS)


def open_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> Warehouse:
    return Warehouse(Run(spark, source_dir, output_dir, run_time), JOBS.values())


def invoicing_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the invoice line fact table and its four summary tables."""
    return open_warehouse(spark, source_dir, output_dir, run_time).run_job(INVOICING)


def funnel_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the lifecycle fact tables, the re-sorted copy and the funnel summaries. None has data quality checks."""
    return (
        open_warehouse(spark, source_dir, output_dir, run_time)
        .run_job(FUNNEL)
        .drop("failures")
    )


def recruiting_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    only: Sequence[str] = (),
) -> DataFrame:
    """Write the readiness, onboarding and candidate tables, or just those in ``only`` and their downstream tables."""
    warehouse = open_warehouse(spark, source_dir, output_dir, run_time)
    if only:
        warehouse.rebuild(only)
    else:
        warehouse.run_job(RECRUITING)
    user_count = col("control_total").cast("bigint").alias("user_count")
    return warehouse.report(RECRUITING).select(
        "table_name", "row_count", user_count, "failures"
    )


def fraud_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the login, IP address, shared-IP pair and payment tables for fraud review."""
    return open_warehouse(spark, source_dir, output_dir, run_time).run_job(FRAUD)


def fraud_screening_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the fraud signals from accounts, tickets, logins and invoices, and the flags derived from them."""
    run = Run(spark, source_dir, output_dir, run_time)
    report = Warehouse(run, JOBS.values()).run_job(SCREENING)
    user_counts = {
        table: run.table(table).read().selectExpr(f"{USER_COUNT_METRIC} AS user_count")
        for table in SCREENING.tables
    }
    return report.join(
        union_tables(user_counts, source_column="table_name"), "table_name"
    ).select(
        "table_name", "row_count", "user_count", col("control_total").cast("bigint")
    )


def dimension_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the employee dimension and fully rebuild all other dimensions."""
    return open_warehouse(spark, source_dir, output_dir, run_time).run_job(DIMENSIONS)


def campaign_mart_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the campaign attribution tables for sign-ups, workers and invoices."""
    return open_warehouse(spark, source_dir, output_dir, run_time).run_job(CAMPAIGNS)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
    jobs: Sequence[Job] = REGULAR_JOBS,
    priority_jobs: Sequence[Job] = (INVOICING,),
) -> DataFrame:
    """Refresh ``jobs`` (all regular jobs by default) and return the row count of each job's tables.

    Jobs that are also in ``priority_jobs`` (invoicing by default) go first, in a separate run. A second run then
    resumes solely from the state recorded in the output directory, as after any restart: it skips the completed
    jobs and runs the rest.
    """
    run = Run(spark, source_dir, output_dir, schedule.run_time)
    if first_run_jobs := [job for job in jobs if job in priority_jobs]:
        Warehouse(run, JOBS.values()).refresh(first_run_jobs, schedule.hourly_times)
    restarted = open_warehouse(spark, source_dir, run.output_dir, schedule.run_time)
    return restarted.refresh(jobs, schedule.hourly_times).select(
        "job_name", "table_name", "row_count"
    )
