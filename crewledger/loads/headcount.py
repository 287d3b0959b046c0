"""Hourly headcounts. Each run overwrites the counts for its business date, so the latest hour's counts are kept."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    to_date,
    unix_date,
    when,
)

from crewledger.functions.dates import hour_start, timestamp_ntz_literal, add_interval
from crewledger.functions.text import surrogate_key
from crewledger.loads.modes import upsert_from_watermark
from crewledger.marts.lookups import locales, filter_by_kind
from crewledger.operators.joins import hint_no_broadcast
from crewledger.plans.model import RUN_TIME, Model, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import (
    WORKING_STATUSES,
    has_account_status,
    has_assignment_status,
    to_business_time,
)

# The last three runs before the default run time. The second falls just after midnight in the business time zone.
DEFAULT_HOURLY_RUNS = (
    datetime(2024, 6, 29, 20, 15),
    datetime(2024, 6, 30, 7, 15),
    datetime(2024, 7, 1, 0, 15),
)

GROUP_KEYS = ("project_id", "user_country", "locale_id", "to_locale_id")
ENRICHED_GROUP_COLUMNS = (
    "project_id",
    "user_country",
    "locale_id",
    "locale_country",
    "locale_lang",
    "to_locale_id",
    "to_locale_country",
    "to_locale_lang",
)


def _upsert_business_date(table: StoredTable, counts: DataFrame) -> None:
    upsert_from_watermark(
        table, counts, ["unique_key"], unix_date("fact_date"), "fact_date"
    )


@model("contributors", "lookups", RUN_TIME)
def find_hired_workers(
    contributors: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the working contributors who started before the run's hour, with their three-letter country code."""
    has_started = least("first_hired_at", "job_offer_start_at") < hour_start(
        timestamp_ntz_literal(run_time)
    )
    countries = filter_by_kind(lookups, "country").selectExpr(
        "code AS country", "code_3 AS user_country"
    )
    workers = contributors.filter(has_account_status(*WORKING_STATUSES) & has_started)
    return workers.join(countries, "country", "left").select("user_id", "user_country")


def _enrich_counts(
    counts: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Add locale attributes and surrogate keys. A run reports on the previous hour and uses that hour's date."""
    for prefix in ("", "to_"):
        locale_lookup = locales(lookups).select(
            "locale_id", "locale_country", "language_code"
        )
        locale_lookup = locale_lookup.toDF(
            f"{prefix}locale_id", f"{prefix}locale_country", f"{prefix}locale_lang"
        )
        counts = counts.join(locale_lookup, f"{prefix}locale_id", "left")
    fact_time = to_business_time(run_time)
    fact_date = to_date(add_interval(fact_time, -1, "hour"))
    return counts.select(
        surrogate_key(*ENRICHED_GROUP_COLUMNS, fact_date).alias("unique_key"),
        surrogate_key(*ENRICHED_GROUP_COLUMNS).alias("project_locale_key"),
        *ENRICHED_GROUP_COLUMNS,
        fact_date.alias("fact_date"),
        fact_time.alias("fact_time"),
        "headcount",
    )


@model(
    "assignments",
    find_hired_workers,
    "lookups",
    RUN_TIME,
    table="active_headcount_hourly",
    store=_upsert_business_date,
    checks=[not_null("project_id")],
)
def count_active(
    assignments: DataFrame, workers: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Count active assignments for a single run."""
    active = assignments.filter(
        has_assignment_status("ACTIVE")
        & (col("active_date") < hour_start(timestamp_ntz_literal(run_time)))
    )
    counts = (
        active.join(hint_no_broadcast(workers), "user_id")
        .groupBy(*GROUP_KEYS)
        .agg(count("*").alias("headcount"))
    )
    return _enrich_counts(counts, lookups, run_time)


@model(
    "assignments",
    find_hired_workers,
    "projects",
    "lookups",
    RUN_TIME,
    table="qualifying_headcount_hourly",
    store=_upsert_business_date,
)
def count_qualifying(
    assignments: DataFrame,
    workers: DataFrame,
    projects: DataFrame,
    lookups: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Count workers who are qualifying or failed the exam, for a single run. Search projects qualify by exam only."""
    in_progress_status = when(
        col("project_type") == "SEARCH", "EXAM_SCHEDULED"
    ).otherwise("QUALIFYING")
    counts = (
        assignments.filter(
            has_assignment_status("QUALIFYING", "EXAM_SCHEDULED", "EXAM_FAILED")
        )
        .join(
            projects.select("project_id", in_progress_status.alias("in_progress")),
            "project_id",
        )
        .filter(
            has_assignment_status("EXAM_FAILED")
            | (col("assignment_status") == col("in_progress"))
        )
        .join(hint_no_broadcast(workers), "user_id")
        .groupBy(*GROUP_KEYS)
        .agg(count_distinct("user_id").alias("headcount"))
    )
    return _enrich_counts(counts, lookups, run_time)


def _run_hourly(
    run: Run, headcount_model: Model, run_times: Sequence[datetime]
) -> DataFrame:
    for run_time in run_times:
        run.at(run_time).publish(headcount_model)
    return run.table(headcount_model.table).read()


def active_headcount_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_HOURLY_RUNS,
) -> DataFrame:
    """Upsert each run's active headcount by project, country and locale pair, and return the table."""
    return _run_hourly(Run(spark, source_dir, output_dir), count_active, run_times)


def qualifying_headcount_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_HOURLY_RUNS,
) -> DataFrame:
    """Upsert each run's qualifying headcount by project, country and locale pair, and return the table."""
    return _run_hourly(Run(spark, source_dir, output_dir), count_qualifying, run_times)
