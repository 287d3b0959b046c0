"""Fraud flags and per-category scores on the wide contributor dimension."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    when,
)

from crewledger.functions.numbers import null_safe_sum, flag, holds
from crewledger.marts.dimensions.contributors import describe_contributors
from crewledger.marts.fraud.billing import (
    compare_invoice_sizes,
    count_overlapping_spans,
    find_long_days,
)
from crewledger.marts.fraud.consistency import check_consistency
from crewledger.marts.fraud.logins import measure_travel, profile_addresses
from crewledger.marts.fraud.lookalikes import (
    match_addresses,
    match_quiz_histories,
    match_tickets,
)
from crewledger.marts.fraud.signals import (
    MATCH_KINDS,
    group_duplicates,
    measure_exposure,
    summarise_ratings,
    time_look_alikes,
)
from crewledger.operators.reshape import pivot_columns
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.quality.rules import unique
from crewledger.vocabulary import DEFAULT_RUN_TIME

# Flags and their SQL conditions, grouped by category. A condition that evaluates to null does not set its flag.
FLAGS = {
    "duplicates": {
        "same_phone": "others_with_phone > 0",
        "same_payee": "others_with_payee > 0",
        "same_email": "others_with_email > 0",
        "tumbling_email": "others_with_email_stem > others_with_email",
        "tumbling_name": "seconds_to_name <= 7 * 24 * 3600",
        "same_sound_and_house": "others_with_name_sound > 0",
        "similar_address": "others_with_similar_address > 0",
        "same_photo": "others_with_photo > 0",
        "same_resume": "others_with_resume > 0",
    },
    "geography": {
        "country_mismatch": "ip_mismatch",
        "high_risk_country": "ip_high_risk",
        "zone_mismatch": "zone_mismatch",
        "high_risk_zone": "zone_high_risk",
        "cheaper_country": "lowest_ip_pay_rate < country_pay_rate",
        "impossible_travel": "impossible_moves > 0",
        "first_login_vpn": "first_ip_vpn",
    },
    "productivity": {
        "long_days": "long_days > 0",
        "overlapping_work": "overlapping_spans > 0",
        "excessive_invoice": "top_recent_invoice > 3 * top_earlier_invoice",
    },
    "ip_collusion": {
        "half_ips_malicious": "pct_ips_malicious >= 50",
        "half_ips_suspicious": "pct_ips_suspicious >= 50",
        "half_ips_live": "pct_ips_live >= 50",
        "half_ips_same_project": "pct_ips_same_project >= 50",
        "same_hours_as_others": "pct_hours_shared >= 25",
        "same_hours_as_malicious": "pct_hours_malicious >= 10",
        "same_hours_as_foreigners": "pct_hours_other_country >= 10",
    },
    "other_collusion": {
        "same_quiz_history": "others_with_quiz_history > 0",
        "similar_quiz_history": "others_with_similar_quizzes > 0",
        "similar_tickets": "others_with_similar_ticket > 0",
    },
    "profile": {
        "many_locales": "locale_count >= 10",
        "many_languages": "language_count >= 10",
        "many_ips": "ips_45d >= 10",
        "bot_logins": "bot_status_logins > 0",
        "fraud_note": "fraud_note IS NOT NULL",
        "foreign_resume": "NOT greatest(email_in_resume, first_name_in_resume, last_name_in_resume, phone_in_resume)",
    },
}
# Minimum flag count for each risk level, highest first.
RISK_LEVELS = {"HIGH": 6, "MEDIUM": 3, "LOW": 1, "NONE": 0}


@model(
    "contributors",
    "assignments",
    group_duplicates,
    match_addresses,
    match_tickets,
    match_quiz_histories,
    measure_travel,
    summarise_ratings,
    find_long_days,
    count_overlapping_spans,
)
def count_findings(
    contributors: DataFrame,
    assignments: DataFrame,
    duplicates: DataFrame,
    addresses: DataFrame,
    tickets: DataFrame,
    quizzes: DataFrame,
    moves: DataFrame,
    ratings: DataFrame,
    long_days: DataFrame,
    overlaps: DataFrame,
) -> DataFrame:
    """Return one row per contributor with the counts used by the flags, filling missing counts with 0."""
    language_count = array_size(array_distinct(array_compact("languages.locale_code")))
    duplicate_counts = pivot_columns(
        "match_kind", MATCH_KINDS, F.max, col("group_size") - 1, prefix="others_with_"
    )
    counts = _join_on_user_id(
        contributors.select(
            "user_id", language_count.cast("bigint").alias("language_count")
        ),
        assignments.groupBy("user_id").agg(
            count_distinct("locale_id").alias("locale_count")
        ),
        duplicates.groupBy("user_id").agg(*duplicate_counts),
        addresses.select(
            "user_id", col("other_users").alias("others_with_similar_address")
        ),
        tickets.select(
            "user_id", col("other_users").alias("others_with_similar_ticket")
        ),
        quizzes.select(
            "user_id",
            col("other_users").alias("others_with_similar_quizzes"),
            "shared_quizzes",
        ),
        moves.groupBy("user_id").agg(count_if("impossible").alias("impossible_moves")),
        ratings.select("user_id", "bot_status_logins"),
        long_days.groupBy("user_id").agg(F.count("*").alias("long_days")),
        overlaps,
    )
    return counts.fillna(0)


@model(
    count_findings,
    check_consistency,
    measure_exposure,
    time_look_alikes,
    compare_invoice_sizes,
    profile_addresses,
)
def gather_measures(
    counts: DataFrame,
    consistency: DataFrame,
    exposure: DataFrame,
    timing: DataFrame,
    invoice_sizes: DataFrame,
    profile: DataFrame,
) -> DataFrame:
    """Return one row per contributor with all flag inputs that are not in the contributor dimension."""
    min_pay_rates = profile.groupBy("user_id").agg(
        F.min("ip_pay_rate").alias("lowest_ip_pay_rate")
    )
    return _join_on_user_id(
        counts, consistency, exposure, timing, invoice_sizes, min_pay_rates
    )


def _join_on_user_id(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, "user_id", "left"), dfs)


@model(
    describe_contributors,
    gather_measures,
    table="contributor_fraud_flags",
    checks=[unique("user_id")],
)
def raise_flags(dimension: DataFrame, measures: DataFrame) -> DataFrame:
    """Add a ``flag_*`` column per rule, the percentage of flags set per category, the flag count and a risk level."""
    flags = {
        f"flag_{name}": holds(expr(rule))
        for rules in FLAGS.values()
        for name, rule in rules.items()
    }
    flag_counts = {
        category: null_safe_sum(*(flag(f"flag_{name}") for name in rules))
        for category, rules in FLAGS.items()
    }
    scores = {
        f"{category}_score_pct": F.round(100 * count / len(FLAGS[category])).cast("int")
        for category, count in flag_counts.items()
    }
    risk_level = coalesce(
        *(
            when(col("num_flags") >= min_flags, name)
            for name, min_flags in RISK_LEVELS.items()
        )
    )
    return (
        dimension.join(measures, "user_id")
        .withColumns(flags)
        .withColumns({**scores, "num_flags": null_safe_sum(*flag_counts.values())})
        .withColumn("risk_level", risk_level)
    )


def contributor_fraud_flags(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the contributor dimension with fraud flags and a score for each category in ``FLAGS``."""
    return Run(spark, source_dir, run_time=run_time).compute(raise_flags)
