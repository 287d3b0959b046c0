"""Aggregations over the invoice line fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    struct,
    when,
)

from crewledger.functions.dates import timestamp_ago, date_ago, month_label, month_start
from crewledger.functions.numbers import or_zero, truncate_divide
from crewledger.marts.invoicing.lines import price_lines
from crewledger.operators.joins import left_join_skewed_right, hint_no_broadcast
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    STAFF_STATUSES,
    USER_PROJECT_LOCALE_KEY,
    has_account_status,
    is_enabled,
    is_malicious,
    is_paid,
)

RECENT_MONTHS = 3
PAY_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def filter_recent_requests(lines: DataFrame, run_time: datetime) -> DataFrame:
    return lines.filter(
        col("requested_at") > timestamp_ago(run_time, RECENT_MONTHS, "month")
    )


@model(price_lines, "contributors", "projects", RUN_TIME, table="invoicing_activity")
def summarise_requests(
    lines: DataFrame, contributors: DataFrame, projects: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate each contributor's recent payment requests. Lines with the same ``requested_at`` form one request."""
    grain = [*USER_PROJECT_LOCALE_KEY, "invoice_status", "rate_type"]
    requests = (
        filter_recent_requests(lines, run_time)
        .groupBy(*grain, "requested_at")
        .agg(
            (F.sum("worked_hours") + F.sum("units")).alias("quantity"),
            F.sum("amount").alias("amount"),
        )
    )
    summary = requests.groupBy(*grain).agg(
        avg("quantity").alias("avg_quantity"),
        (F.sum("amount").cast("double") / count("amount")).alias("avg_amount"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        count("*").alias("request_count"),
    )
    enriched_summary = materialize(
        summary.join(
            projects.select("project_id", "project_name"), "project_id", "left"
        ),
        "requests",
    )
    return left_join_skewed_right(
        contributors.select("user_id", "country"), enriched_summary, "user_id"
    ).select(
        *grain,
        "country",
        "project_name",
        "avg_quantity",
        "avg_amount",
        "first_request",
        "last_request",
        or_zero("request_count").alias("request_count"),
    )


@model(price_lines, "contributors", RUN_TIME, table="paid_invoice_counts")
def count_paid_requests(
    lines: DataFrame, contributors: DataFrame, run_time: datetime
) -> DataFrame:
    """Count distinct recent paid requests, regardless of how many lines each contains."""
    return (
        filter_recent_requests(lines, run_time)
        .filter(is_paid() & col("project_id").isNotNull())
        .groupBy(*USER_PROJECT_LOCALE_KEY)
        .agg(count_distinct(struct("requested_at", "rate_type")).alias("paid_count"))
        .join(hint_no_broadcast(contributors.select("user_id", "country")), "user_id")
        .select(*USER_PROJECT_LOCALE_KEY, "country", "paid_count")
    )


@model(price_lines, "contributors", "projects", RUN_TIME, table="monthly_invoicers")
def average_invoicers(
    lines: DataFrame, contributors: DataFrame, projects: DataFrame, run_time: datetime
) -> DataFrame:
    """Average the recent monthly counts of distinct non-staff users who invoiced, excluding months with none."""
    grain = ["project_id", "user_country", "locale_id"]
    monthly_counts = (
        lines.filter(col("start_date") >= date_ago(run_time, RECENT_MONTHS, "month"))
        .join(projects.filter(is_enabled()), "project_id", "left_semi")
        .join(
            hint_no_broadcast(
                contributors.filter(~has_account_status(*STAFF_STATUSES))
            ),
            "user_id",
            "left_semi",
        )
        .groupBy(*grain, month_start("start_date"))
        .agg(count_distinct("user_id").alias("invoicers"))
    )
    return monthly_counts.groupBy(*grain).agg(
        avg("invoicers").alias("mean_invoicers"),
        truncate_divide(F.sum("invoicers"), count("*")).alias("whole_invoicers"),
    )


@model(price_lines, "contributors", table="monthly_malicious_payments")
def total_malicious_payments(lines: DataFrame, contributors: DataFrame) -> DataFrame:
    """Sum each project's monthly payments and the amount paid to malicious accounts in a single aggregation."""
    malicious_users = contributors.filter(is_malicious()).select(
        "user_id", lit(True).alias("malicious")
    )
    return (
        lines.filter(is_paid())
        .dropna(subset=["amount", "project_id", "client_id", "start_date"])
        .join(malicious_users, "user_id", "left")
        .groupBy(
            "project_id",
            month_start("start_date").alias("payment_month"),
            "project_type",
            "client_id",
        )
        .agg(
            F.sum("amount").alias("total_amount"),
            count("malicious").alias("malicious_lines"),
            F.sum(when(col("malicious"), col("amount"))).alias("malicious_amount"),
        )
        .filter(col("malicious_lines") > 0)
        .withColumn("payment_month", month_label("payment_month"))
    )


@model(price_lines)
def estimate_pay_times(lines: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ``days_to_pay`` per client.

    Mergeable sketches allow map-side aggregation, which avoids skew when one client has most of the lines.
    """
    quantiles = percentile_approx(
        "days_to_pay", list(PAY_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lines.filter(is_paid() & col("days_to_pay").isNotNull())
        .groupBy("client_id")
        .agg(
            count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PAY_TIME_QUANTILES)
            ),
        )
    )


def invoicing_activity(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the last three months of invoicing activity for every contributor, including those with no invoices."""
    return Run(spark, source_dir, run_time=run_time).compute(summarise_requests)


def paid_invoice_counts(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each contributor's paid request count for the last three months, by project and locale."""
    return Run(spark, source_dir, run_time=run_time).compute(count_paid_requests)


def monthly_invoicers(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the average monthly number of invoicing contributors, by enabled project, country and locale."""
    return Run(spark, source_dir, run_time=run_time).compute(average_invoicers)


def monthly_malicious_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's monthly payment total and the amount paid to accounts terminated as malicious."""
    return Run(spark, source_dir).compute(total_malicious_payments)


def approx_days_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of the days taken to pay an invoice line, per client."""
    return Run(spark, source_dir).compute(estimate_pay_times)
