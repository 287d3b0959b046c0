"""Campaign attribution for sign-ups, ready workers and invoices."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, when

from crewledger.functions.dates import (
    SECONDS_PER_UNIT,
    epoch_seconds_to_date,
    timestamp_ntz_literal,
)
from crewledger.marts.funnel.stages import flag_stages
from crewledger.marts.invoicing.lines import book_lines
from crewledger.marts.lookups import filter_by_kind
from crewledger.operators.joins import skew_join, hint_no_broadcast
from crewledger.operators.series import repeat_rows
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.vocabulary import STAFF_STATUSES, USER_PROJECT_KEY, has_account_status

SIGNUP_EVENT = "VerifyEmailSuccess"
PAID, NOT_PAID = "Paid", "Not Paid"
# Since CHANNELS_START_DATE, digital campaigns are tagged with this marker followed by the campaign name.
DIGITAL_CAMPAIGN = "%Campaign_%"
CHANNELS_START_DATE = date(2022, 8, 15)
INVOICES_START_TIME = datetime(2022, 1, 1)


def _filter_signup_events(web_events: DataFrame) -> DataFrame:
    return web_events.filter(col("event_name") == SIGNUP_EVENT)


@model(
    "web_events",
    "lookups",
    table="signup_attribution",
    checks=[not_null("distinct_id")],
)
def attribute_signups(web_events: DataFrame, lookups: DataFrame) -> DataFrame:
    paid_campaigns = filter_by_kind(lookups, "paid_campaign").select(
        col("code").alias("utm_campaign"), lit(PAID).alias("paid")
    )
    unpaid_source = when(col("utm_campaign").isNull(), "No Campaign").otherwise(
        "Others"
    )
    return (
        _filter_signup_events(web_events)
        .join(paid_campaigns, "utm_campaign", "left")
        .select(
            "distinct_id",
            "user_id",
            epoch_seconds_to_date("epoch_seconds").alias("signup_date"),
            "utm_campaign",
            "utm_content",
            coalesce("paid", unpaid_source).alias("campaign_source"),
        )
    )


@model("web_events", table="acquisition_channels")
def classify_channels(web_events: DataFrame) -> DataFrame:
    is_digital = col("utm_campaign").like(DIGITAL_CAMPAIGN)
    channel = when(is_digital, "Digital Acquisition").otherwise("Organic Acquisition")
    start_epoch_seconds = (
        unix_date(lit(CHANNELS_START_DATE)).cast("bigint") * SECONDS_PER_UNIT["day"]
    )
    tracked_signups = _filter_signup_events(web_events).filter(
        col("epoch_seconds") >= start_epoch_seconds
    )
    return tracked_signups.select("user_id", channel.alias("acquisition")).distinct()


def _with_campaign_source(conversions: DataFrame, signups: DataFrame) -> DataFrame:
    """Return one row per conversion and campaign source of its user, with the sign-up count as ``signups``.

    Users with no tracked sign-up default to one unpaid sign-up. Sign-ups are aggregated before the join, so each
    user has at most two rows regardless of duplicate tracking events.
    """
    campaign_source = (
        when(col("campaign_source") == PAID, PAID)
        .otherwise(NOT_PAID)
        .alias("campaign_source")
    )
    signup_counts = signups.groupBy("user_id", campaign_source).agg(
        count("*").alias("signups")
    )
    return skew_join(conversions, hint_no_broadcast(signup_counts), "user_id").fillna(
        {"campaign_source": NOT_PAID, "signups": 1}
    )


@model(flag_stages, attribute_signups, table="ready_by_campaign")
def attribute_ready_workers(stage_flags: DataFrame, signups: DataFrame) -> DataFrame:
    """Return one row per ready assignment and sign-up of its user."""
    ready_assignments = stage_flags.filter(col("ready") == 1).select(
        "assignment_id", *USER_PROJECT_KEY, "registration_date"
    )
    return repeat_rows(
        _with_campaign_source(ready_assignments, signups), "signups"
    ).select(*ready_assignments.columns, "campaign_source")


@model(book_lines, "contributors", attribute_signups, table="invoices_by_campaign")
def attribute_invoices(
    lines: DataFrame, contributors: DataFrame, signups: DataFrame
) -> DataFrame:
    worker_invoices = (
        lines.filter(
            (col("requested_at") >= timestamp_ntz_literal(INVOICES_START_TIME))
            & col("project_id").isNotNull()
        )
        .select(
            "invoice_id", *USER_PROJECT_KEY, col("start_date").alias("invoice_month")
        )
        .distinct()
        .join(
            hint_no_broadcast(
                contributors.filter(~has_account_status(*STAFF_STATUSES))
            ),
            "user_id",
            "left_semi",
        )
    )
    attributed = _with_campaign_source(worker_invoices, signups)
    return attributed.select(
        "invoice_id", "project_id", "user_id", "campaign_source", "invoice_month"
    )


def signup_attribution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish verified sign-ups, each attributed to a paid campaign, another campaign or no campaign."""
    return Run(spark, source_dir, output_dir).publish(attribute_signups)


def acquisition_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify signed-up users as digital or organic acquisitions based on the campaign name."""
    return Run(spark, source_dir).compute(classify_channels)


def ready_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute ready workers to paid or unpaid campaign sources."""
    return Run(spark, source_dir).compute(attribute_ready_workers)


def invoices_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label invoices by whether the worker was acquired through a paid campaign."""
    return Run(spark, source_dir).compute(attribute_invoices)
