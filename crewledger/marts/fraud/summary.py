"""Financial exposure and fraud indicators per contributor."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from crewledger.functions.text import contains_any
from crewledger.marts.fraud.logins import profile_addresses, review_start_date
from crewledger.marts.lookups import get_listed_ips
from crewledger.marts.recruiting.candidates import is_recent_login
from crewledger.operators.joins import hint_shuffle_hash, hint_no_broadcast
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.vocabulary import DEFAULT_RUN_TIME, has_account_status, is_paid

# Keywords that classify a note as an audit outcome or as suspected fraud.
AUDIT_KEYWORDS = ("integrity_audit", "integrity_cleared", "integrity_terminated")
FRAUD_KEYWORDS = ("fraud", "suspicious", "cheat")

RISK_COLUMNS = (
    "ips_45d",
    "amount_45d",
    "audit_note",
    "audit_at",
    "fraud_note",
    "fraud_note_at",
    "high_risk_rows",
    "review_rows",
    "review_reasons",
)


@model("invoices", "contributors", table="paid_or_approved_amounts")
def list_committed_amounts(invoices: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return the distinct paid or approved amounts. Approved invoices are included even if their amount is null."""
    is_approved = col("invoice_status") == "APPROVED"
    return (
        invoices.filter(is_approved | (is_paid() & col("amount_paid").isNotNull()))
        .select(
            "user_id",
            "invoice_status",
            col("start_date").alias("invoice_date"),
            when(is_approved, col("amount_authorized"))
            .otherwise(col("amount_paid"))
            .alias("amount"),
        )
        .distinct()
        .join(
            hint_no_broadcast(contributors.select("user_id", "payee_code")), "user_id"
        )
    )


def _latest_note(keywords: Sequence[str]) -> Column:
    """Return the latest note containing any keyword. Null timestamps sort oldest; ties go to the greatest text."""
    matching_notes = F.filter(
        "notes", lambda note: contains_any(note.note_text, keywords)
    )
    return array_max(
        transform(
            matching_notes, lambda note: struct(note.date_created, note.note_text)
        )
    )


def is_suspicious() -> Column:
    """Return whether an account is suspended or has a note containing a fraud keyword. Never null."""
    return has_account_status("SUSPENDED") | _latest_note(FRAUD_KEYWORDS).isNotNull()


@model("activity_log", "lookups", RUN_TIME, table="contributor_visits")
def summarise_visits(
    activity_log: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute each user's ``ips_45d`` and ``last_login``. Uncounted IPs are nulled first to reduce the shuffle."""
    listed_ips = get_listed_ips(lookups).distinct().withColumn("is_listed", lit(True))
    is_unlisted = col("ip_address").isNotNull() & col("is_listed").isNull()
    recent_unlisted_ip = when(
        is_unlisted & (col("date_created") >= review_start_date(run_time)),
        col("ip_address"),
    )
    return (
        activity_log.join(listed_ips, "ip_address", "left")
        .groupBy("user_id", recent_unlisted_ip.alias("counted_address"))
        .agg(
            bool_or(is_unlisted).alias("has_address"),
            F.max(when(is_recent_login(run_time), col("date_created"))).alias(
                "last_login"
            ),
        )
        .groupBy("user_id")
        .agg(
            when(bool_or("has_address"), count("counted_address")).alias("ips_45d"),
            F.max("last_login").alias("last_login"),
        )
    )


@model(
    "contributors",
    summarise_visits,
    list_committed_amounts,
    profile_addresses,
    RUN_TIME,
)
def add_risk_indicators(
    contributors: DataFrame,
    visits: DataFrame,
    amounts: DataFrame,
    profile: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Add ``last_login`` and ``RISK_COLUMNS`` to contributors. Join inputs are pre-aggregated to one row per user."""
    review_start = review_start_date(run_time)
    amount_totals = (
        amounts.filter(col("invoice_date") >= review_start)
        .groupBy("user_id")
        .agg(F.sum("amount").alias("amount_45d"))
    )
    # Each reason is a country pair, so a user's collected set is bounded by the number of countries.
    reasons = sort_array(collect_set("review_reason"))
    risk_stats = profile.groupBy("user_id").agg(
        count_if("high_risk").alias("high_risk_rows"),
        count_if("needs_review").alias("review_rows"),
        when(count("review_reason") > 0, array_join(reasons, ",")).alias(
            "review_reasons"
        ),
    )
    with_latest_notes = contributors.withColumns(
        {"audit": _latest_note(AUDIT_KEYWORDS), "fraud": _latest_note(FRAUD_KEYWORDS)}
    )
    return (
        with_latest_notes.join(hint_shuffle_hash(visits), "user_id", "left")
        .join(hint_shuffle_hash(amount_totals), "user_id", "left")
        .join(hint_shuffle_hash(risk_stats), "user_id", "left")
        .withColumns(
            {
                "audit_note": col("audit.note_text"),
                "audit_at": col("audit.date_created"),
                "fraud_note": col("fraud.note_text"),
                "fraud_note_at": col("fraud.date_created"),
            }
        )
    )


def paid_or_approved_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the paid or approved amounts for each contributor and payment account, for fraud review."""
    return Run(spark, source_dir).compute(list_committed_amounts)


def contributor_risk_summary(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each contributor's recent IP count and invoice total, latest audit and fraud notes, and review reasons."""
    return (
        Run(spark, source_dir, run_time=run_time)
        .compute(add_risk_indicators)
        .select("user_id", *RISK_COLUMNS)
    )
