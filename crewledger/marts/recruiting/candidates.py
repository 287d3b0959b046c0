"""Recruiting candidates. A contributor is reachable if they have an open account and a login in the last six months."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from crewledger.functions.dates import timestamp_ago
from crewledger.functions.numbers import or_zero
from crewledger.marts.invoicing.lines import price_lines
from crewledger.marts.invoicing.summaries import filter_recent_requests
from crewledger.marts.lookups import locales
from crewledger.operators.joins import (
    skew_join,
    left_join_skewed_right,
    hint_no_broadcast,
)
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    REACHABLE_STATUSES,
    USER_PROJECT_KEY,
    USER_PROJECT_LOCALE_KEY,
    has_account_status,
    is_enabled,
    is_paid,
)

LOGIN_MONTHS = 6
# These email types are not project-specific.
GENERAL_EMAIL_TYPES = ("RECRUITMENT", "PROJECT_OPERATIONAL")


def is_recent_login(run_time: datetime) -> Column:
    return (col("activity_type") == "LOGIN") & (
        col("date_created") >= timestamp_ago(run_time, LOGIN_MONTHS, "month")
    )


@model("activity_log", RUN_TIME)
def date_recent_logins(activity_log: DataFrame, run_time: datetime) -> DataFrame:
    """Return each user's latest login attempt, successful or not, within the lookback window."""
    logins = activity_log.filter(is_recent_login(run_time))
    return logins.groupBy("user_id").agg(F.max("date_created").alias("last_login"))


@model("contributors", date_recent_logins)
def find_reachable(contributors: DataFrame, logins: DataFrame) -> DataFrame:
    accounts = contributors.filter(has_account_status(*REACHABLE_STATUSES)).join(
        hint_no_broadcast(logins), "user_id"
    )
    return accounts.select(
        "user_id",
        "email",
        "country",
        "user_status",
        "date_updated",
        "languages",
        "last_login",
    )


@model("assignments", "projects", table="enabled_assignments")
def stage_enabled_assignments(assignments: DataFrame, projects: DataFrame) -> DataFrame:
    """Stage all assignments to enabled projects for reuse by the downstream models."""
    enabled_projects = projects.filter(is_enabled()).select(
        "project_id", "project_name", "project_type"
    )
    return assignments.join(enabled_projects, "project_id").select(
        "assignment_id",
        *USER_PROJECT_LOCALE_KEY,
        "project_name",
        "project_type",
        "assignment_status",
        col("date_updated").alias("last_project_update"),
        "custom_attributes",
        "opt_outs",
    )


@model(price_lines, RUN_TIME)
def summarise_recent_earnings(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate recent payment requests (invoice lines submitted together) by user, project and locale."""
    requests = (
        filter_recent_requests(lines, run_time)
        .groupBy(
            *USER_PROJECT_LOCALE_KEY,
            "user_country",
            "start_date",
            "requested_at",
            "invoice_status",
            "rate_type",
        )
        .agg(F.sum("amount").alias("amount"))
    )
    paid_amount = when(is_paid(), col("amount"))
    return requests.groupBy(*USER_PROJECT_LOCALE_KEY).agg(
        count_if(is_paid()).alias("paid_requests"),
        count_if(col("invoice_status") != "REJECTED").alias("unrejected_requests"),
        (F.sum(paid_amount).cast("double") / count(paid_amount)).alias(
            "avg_paid_amount"
        ),
    )


@model(
    find_reachable,
    stage_enabled_assignments,
    summarise_recent_earnings,
    table="candidate_list",
)
def list_candidates(
    reachable: DataFrame, assignments: DataFrame, earnings: DataFrame
) -> DataFrame:
    distinct_assignments = assignments.select(
        *USER_PROJECT_LOCALE_KEY, "assignment_status", "project_name"
    ).distinct()
    return skew_join(
        left_join_skewed_right(reachable, distinct_assignments, "user_id"),
        hint_no_broadcast(earnings),
        USER_PROJECT_LOCALE_KEY,
    ).select(
        *USER_PROJECT_LOCALE_KEY,
        "assignment_status",
        "email",
        "country",
        "user_status",
        "last_login",
        "project_name",
        or_zero("paid_requests").alias("paid_requests"),
        or_zero("unrejected_requests").alias("unrejected_requests"),
        "avg_paid_amount",
    )


@model(stage_enabled_assignments, find_reachable, table="active_enabled_assignments")
def list_reachable_assignments(
    assignments: DataFrame, reachable: DataFrame
) -> DataFrame:
    return skew_join(
        assignments, hint_no_broadcast(reachable), "user_id", "inner"
    ).select(
        "assignment_id",
        *USER_PROJECT_LOCALE_KEY,
        "project_name",
        "project_type",
        "assignment_status",
        "user_status",
        col("date_updated").alias("last_user_update"),
        "last_project_update",
    )


@model(stage_enabled_assignments, find_reachable, table="attribute_values")
def spell_out_attributes(assignments: DataFrame, reachable: DataFrame) -> DataFrame:
    """Explode enabled custom attributes and concatenate their three typed values; normally only one is set."""
    attribute = col("attribute")
    enabled_attributes = assignments.select(
        "assignment_id",
        *USER_PROJECT_KEY,
        posexplode("custom_attributes").alias("attribute_no", "attribute"),
    ).filter(attribute.is_disabled == 0)
    boolean_text = when(attribute.boolean_value == 1, "True").when(
        attribute.boolean_value != 1, "False"
    )
    return skew_join(
        enabled_attributes,
        hint_no_broadcast(reachable.select("user_id")),
        "user_id",
        "left_semi",
    ).select(
        "assignment_id",
        "attribute_no",
        *USER_PROJECT_KEY,
        "attribute.attribute_name",
        "attribute.string_value",
        boolean_text.alias("boolean_text"),
        "attribute.numeric_value",
        concat_ws(
            "", attribute.string_value, boolean_text, attribute.numeric_value
        ).alias("attribute_value"),
    )


@model(find_reachable, "lookups", table="recent_user_languages")
def list_languages(reachable: DataFrame, lookups: DataFrame) -> DataFrame:
    """Explode each contributor's languages, deduplicating the array first to avoid a shuffle."""
    skill_fields = ("locale_code", "spoken_fluency", "written_fluency", "is_primary")
    skills = transform(
        "languages",
        lambda language: struct(
            *(language[field].alias(field) for field in skill_fields)
        ),
    )
    return (
        reachable.select("user_id", "country", inline_outer(array_distinct(skills)))
        .join(locales(lookups), "locale_code", "left")
        .select(
            "user_id",
            *skill_fields,
            "country",
            "locale_id",
            "locale_name",
            "language_code",
            "locale_country",
        )
    )


@model(stage_enabled_assignments, table="project_opt_outs")
def list_opt_outs(assignments: DataFrame) -> DataFrame:
    label = concat(col("project_id").cast("string"), lit(" - "), "project_name")
    return (
        assignments.select("user_id", label.alias("project_label"), inline("opt_outs"))
        .filter(
            (col("is_unsubscribed") == 1) & ~col("mail_type").isin(*GENERAL_EMAIL_TYPES)
        )
        .select("user_id", "project_label", "mail_type")
    )


def candidate_list(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return reachable contributors with their enabled projects and recent earnings on each."""
    return Run(spark, source_dir, run_time=run_time).compute(list_candidates)


def active_enabled_assignments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage all assignments to enabled projects and publish those of reachable contributors."""
    return Run(spark, source_dir, output_dir, run_time).publish(
        list_reachable_assignments, stage_enabled_assignments
    )


def attribute_values(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the typed custom attributes of reachable contributors, each as a searchable string."""
    return Run(spark, source_dir, run_time=run_time).compute(spell_out_attributes)


def recent_user_languages(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the languages and fluency levels of reachable contributors."""
    return Run(spark, source_dir, run_time=run_time).compute(list_languages)


def project_opt_outs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the email opt-outs that apply to enabled projects."""
    return Run(spark, source_dir).compute(list_opt_outs)
