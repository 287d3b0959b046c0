"""The contributor and employee dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    substring,
)

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.functions.lists import latest_element
from crewledger.functions.text import full_name
from crewledger.loads.modes import upsert_from_watermark
from crewledger.marts.fraud.summary import RISK_COLUMNS, add_risk_indicators
from crewledger.marts.lookups import hourly_pay_rates, locales
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import hint_shuffle_hash
from crewledger.operators.layout import sort_for_write
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null, unique
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import DEFAULT_RUN_TIME, to_business_time

EMPLOYEE_TEAM = "PROJECT_MANAGER"
DEFAULT_EARLIER_EMPLOYEE_RUNS = (datetime(2024, 1, 1),)

ACCOUNT_COLUMNS = (
    "user_id",
    "contributor_name",
    "email",
    "country",
    "user_status",
    "tenant",
    "payee_code",
    "termination_reason",
    "date_created",
    "days_in_status",
)
PERSONAL_COLUMNS = (
    "age",
    "gender",
    "primary_locale",
    "language_code",
    "dialect",
    "locale_country",
    "spoken_fluency",
    "written_fluency",
    "is_unsubscribed",
)


@model("assignments")
def latest_recruitment_opt_outs(assignments: DataFrame) -> DataFrame:
    """Return each user's latest recruitment email opt-out status across all of their assignments."""
    preferences = assignments.select(
        "user_id", "assignment_id", posexplode("opt_outs").alias("position", "choice")
    )
    newest_first = [
        desc_nulls_last("choice.date_updated"),
        desc("assignment_id"),
        desc("position"),
    ]
    latest = top_n_per_key(
        preferences.filter(col("choice.mail_type") == "RECRUITMENT"),
        ["user_id"],
        newest_first,
    )
    return latest.select("user_id", "choice.is_unsubscribed")


def _build_contributor_dimension(
    contributors: DataFrame, opt_outs: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Enrich contributors. Arrays are reduced to their latest element per row; other inputs are reduced pre-join."""
    primary_language = latest_element(
        "languages",
        "date_created",
        lambda entry: (entry.is_primary == 1) & (entry.language_status == "ACTIVE"),
    )
    primary_locale = coalesce("primary_locale", "locale_code")
    return (
        contributors.withColumns(
            {
                "profile": latest_element("profiles", "date_created"),
                "language": primary_language,
            }
        )
        .join(hint_shuffle_hash(opt_outs), "user_id", "left")
        .join(
            locales(lookups), col("language.locale_code") == col("locale_code"), "left"
        )
        .withColumns(
            {
                "contributor_name": full_name(),
                "days_in_status": datediff(
                    timestamp_ntz_literal(run_time), "date_updated"
                ),
                "age": col("profile.age"),
                "gender": col("profile.gender"),
                "primary_locale": primary_locale,
                "language_code": substring(primary_locale, 1, 3),
                "dialect": substring(primary_locale, 5, 3),
                "spoken_fluency": col("language.spoken_fluency"),
                "written_fluency": col("language.written_fluency"),
            }
        )
    )


@model(
    "contributors",
    latest_recruitment_opt_outs,
    "lookups",
    RUN_TIME,
    table="contributor_dim",
)
def describe_persons(
    contributors: DataFrame, opt_outs: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the contributor dimension columns that do not depend on the activity log or invoices."""
    return _build_contributor_dimension(
        contributors, opt_outs, lookups, run_time
    ).select(*ACCOUNT_COLUMNS, *PERSONAL_COLUMNS)


def _overwrite_contributors(table: StoredTable, dimension: DataFrame) -> None:
    """Overwrite the table, materializing first so the sort's sampling pass does not run the upstream joins twice."""
    table.replace(
        sort_for_write(materialize(dimension, "unsorted"), ["date_created", "user_id"])
    )


@model(
    add_risk_indicators,
    latest_recruitment_opt_outs,
    "lookups",
    RUN_TIME,
    table="contributor_dim",
    store=_overwrite_contributors,
    checks=[not_null("user_id"), unique("user_id")],
)
def describe_contributors(
    contributors: DataFrame, opt_outs: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the contributor dimension, with one row per account."""
    return (
        _build_contributor_dimension(contributors, opt_outs, lookups, run_time)
        .join(
            hourly_pay_rates(lookups, "country", "country_pay_rate"), "country", "left"
        )
        .select(
            *ACCOUNT_COLUMNS,
            "last_login",
            *PERSONAL_COLUMNS,
            "country_pay_rate",
            *RISK_COLUMNS
        )
    )


def _upsert_employees(table: StoredTable, employees: DataFrame) -> None:
    upsert_from_watermark(
        table, employees, ["user_id"], KeyRanges("user_id"), "loaded_at"
    )


@model("contributors", RUN_TIME, table="employee_dim_load", store=_upsert_employees)
def list_employees(contributors: DataFrame, run_time: datetime) -> DataFrame:
    """Return current project managers. The table is upserted, so former ones remain for facts that reference them."""
    return contributors.filter(array_contains("team_types", EMPLOYEE_TEAM)).select(
        "user_id",
        full_name().alias("employee_name"),
        lit(EMPLOYEE_TEAM).alias("employee_role"),
        to_business_time(run_time).alias("loaded_at"),
    )


def contributor_dim(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the wide contributor dimension: profile, language, email preference, pay rate and fraud indicators."""
    return Run(spark, source_dir, output_dir, run_time).publish(describe_contributors)


def employee_dim_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    earlier_runs: Sequence[datetime] = DEFAULT_EARLIER_EMPLOYEE_RUNS,
) -> DataFrame:
    """Upsert the project managers and return the table.

    ``earlier_runs`` are backfilled first, each using the accounts created before its run time.
    """
    run = Run(spark, source_dir, output_dir, run_time)
    for backfill_time in sorted(time for time in earlier_runs if time < run_time):
        existing_accounts = run.sources.read("contributors").filter(
            col("date_created") < timestamp_ntz_literal(backfill_time)
        )
        list_employees.store(
            run.table(list_employees.table),
            list_employees(existing_accounts, backfill_time),
        )
    return run.publish(list_employees)
