"""Invoice line fact table, with one row per invoice line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, datediff, lit, when

from crewledger.functions import ColumnOrName, as_column
from crewledger.functions.dates import count_period_boundaries
from crewledger.functions.numbers import or_zero, truncate_divide
from crewledger.operators.joins import hint_no_broadcast
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.vocabulary import USER_PROJECT_KEY, USER_PROJECT_LOCALE_KEY, is_paid

MILLIS_PER_HOUR = 3_600_000


def _when_line_type(standard: ColumnOrName, special: ColumnOrName) -> Column:
    return when(col("is_special"), as_column(special)).otherwise(as_column(standard))


def _enrich_invoice_lines(
    lines: DataFrame,
    invoices: DataFrame,
    assignments: DataFrame,
    *extra_invoice_columns: Column,
) -> DataFrame:
    """Join lines to their invoice headers and assignments, and resolve each line's user, project and locale.

    Standard lines take the user and project from their assignment. Special lines take the user from their invoice
    and keep their own ``project_id``.
    """
    invoice_headers = invoices.select(
        "invoice_id",
        "invoice_status",
        "start_date",
        "end_date",
        col("date_created").alias("requested_at"),
        col("user_id").alias("invoice_user_id"),
        *extra_invoice_columns,
    )
    assignment_rates = assignments.select(
        "assignment_id",
        "locale_id",
        "effective_rate",
        col("user_id").alias("assigned_user_id"),
        col("project_id").alias("assigned_project_id"),
    )
    resolved_keys = {
        "user_id": _when_line_type("assigned_user_id", "invoice_user_id"),
        "project_id": _when_line_type("assigned_project_id", "project_id"),
    }
    lines_with_rates = lines.join(
        hint_no_broadcast(assignment_rates), "assignment_id", "left"
    )
    return lines_with_rates.join(
        hint_no_broadcast(invoice_headers), "invoice_id", "left"
    ).withColumns(resolved_keys)


@model("invoice_lines", "invoices", "assignments", table="invoice_line_fact")
def book_lines(
    lines: DataFrame, invoices: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Build the fact table's key, status and date columns that need no join to projects or contributors."""
    return _enrich_invoice_lines(lines, invoices, assignments).select(
        "line_id",
        "invoice_id",
        *USER_PROJECT_LOCALE_KEY,
        "invoice_status",
        "start_date",
        "requested_at",
    )


@model(
    "invoice_lines",
    "invoices",
    "assignments",
    "projects",
    "contributors",
    table="invoice_line_fact",
    checks=[not_null("invoice_id")],
)
def price_lines(
    lines: DataFrame,
    invoices: DataFrame,
    assignments: DataFrame,
    projects: DataFrame,
    contributors: DataFrame,
) -> DataFrame:
    """Calculate line amounts from the project's rate type, or from ``dollar_amount`` for special lines.

    Amounts stay decimal and the division by 60 comes last, so only the final rounding to cents affects the result.
    """
    submissions = F.filter(
        "invoice_events", lambda event: event.event_type == "SUBMITTED"
    )
    enriched_lines = _enrich_invoice_lines(
        lines,
        invoices.withColumn("submitted_at", array_max(submissions.date_created)).join(
            hint_no_broadcast(contributors.select("user_id", "country")),
            "user_id",
            "left",
        ),
        assignments,
        col("submitted_at"),
        col("country").alias("user_country"),
        datediff("date_updated", "end_date").alias("days_to_pay"),
    ).join(
        projects.select("project_id", "client_id", "project_type", "rate_type"),
        "project_id",
        "left",
    )

    worked_minutes = or_zero(
        count_period_boundaries("minute", "work_start", "work_end")
    )
    standard_amount = (
        when(col("rate_type") == "HOURLY", col("effective_rate") * worked_minutes / 60)
        .when(col("rate_type") == "PIECERATE", col("effective_rate") * col("units"))
        .otherwise(0)
    )
    return enriched_lines.select(
        "line_id",
        "invoice_id",
        "user_id",
        "user_country",
        "project_id",
        "locale_id",
        "client_id",
        "project_type",
        "invoice_status",
        "start_date",
        "end_date",
        "requested_at",
        _when_line_type("rate_type", "special_type").alias("rate_type"),
        _when_line_type(
            worked_minutes / 60, truncate_divide("millis", MILLIS_PER_HOUR)
        ).alias("worked_hours"),
        _when_line_type(or_zero("units"), lit(None)).alias("units"),
        _when_line_type("effective_rate", "special_rate").alias("effective_rate"),
        _when_line_type(F.round(standard_amount, 2), "dollar_amount")
        .cast("decimal(18,2)")
        .alias("amount"),
        "days_to_pay",
        "submitted_at",
    )


@model(book_lines)
def date_payments(lines: DataFrame) -> DataFrame:
    """Return the first and last request timestamps of paid lines per user, project and locale."""
    return (
        lines.filter(
            is_paid() & col("user_id").isNotNull() & col("project_id").isNotNull()
        )
        .groupBy(*USER_PROJECT_LOCALE_KEY)
        .agg(
            F.min("requested_at").alias("first_paid_at"),
            F.max("requested_at").alias("last_paid_at"),
        )
    )


def get_paid_user_projects(payments: DataFrame) -> DataFrame:
    """Return the distinct user-project pairs with a payment in any locale, with ``invoiced`` set to true."""
    return (
        payments.select(*USER_PROJECT_KEY).distinct().withColumn("invoiced", lit(True))
    )


def invoice_line_fact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every invoice line with its amount and its invoice, project and contributor attributes."""
    return Run(spark, source_dir, output_dir).publish(price_lines)
