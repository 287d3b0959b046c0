"""Consistency checks of self-reported account details against resume, login and browser data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    exists,
    min_by,
    size,
    struct,
    trim,
    when,
)

from crewledger.functions.numbers import holds
from crewledger.functions.text import ascii_digits, ascii_lower
from crewledger.loads.ip_feeds import current_ratings
from crewledger.marts.fraud.logins import (
    DEFAULT_COUNTRY_RULES,
    CountryRules,
    rate_logins,
)
from crewledger.marts.lookups import country_codes, with_home_country
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.vocabulary import DEFAULT_RUN_TIME

RESUME_TEXT_COLUMNS = ("email", "first_name", "last_name")


def _in_resume(search_term: Column, resume: Column) -> Column:
    """Return whether the resume contains ``search_term``, or null if the term or ``resume_text`` is null or empty."""
    return when(
        (col("resume_text") != "") & (search_term != ""), resume.contains(search_term)
    )


def _build_mismatch_flags(
    prefix: str, is_mismatch: Column, rules: CountryRules
) -> list[Column]:
    has_low_pay_country = exists(
        f"{prefix}_countries", lambda country: country.isin(*rules.low_pay)
    )
    is_high_risk = (
        is_mismatch & has_low_pay_country & col("home_country").isin(*rules.high_pay)
    )
    return [
        holds(is_mismatch).alias(f"{prefix}_mismatch"),
        holds(is_high_risk).alias(f"{prefix}_high_risk"),
    ]


@model(
    "contributors",
    "account_details",
    "lookups",
    "zone_countries",
    current_ratings,
    rate_logins,
    table="account_consistency",
)
def check_consistency(
    contributors: DataFrame,
    details: DataFrame,
    lookups: DataFrame,
    zone_countries: DataFrame,
    ratings: DataFrame,
    logins: DataFrame,
    rules: CountryRules = DEFAULT_COUNTRY_RULES,
) -> DataFrame:
    """Return one row of checks per contributor. The collected country sets are bounded by the country code lookups."""
    first_rating = min_by(
        struct("country_code", "vpn"), struct("login_at", "quality_id")
    ).alias("first_rating")
    login_countries = (
        logins.join(country_codes(lookups, "ip_country"), "ip_country", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("ip_country").alias("ip_countries"))
    )
    countries_by_zone = (
        zone_countries.groupBy("zone_name")
        .agg(collect_set("country"))
        .toDF("browser_zone", "zone_countries")
    )
    home_country = col("home_country")
    return (
        with_home_country(contributors, lookups)
        .join(
            details.join(countries_by_zone, "browser_zone", "left"), "user_id", "left"
        )
        .join(ratings.groupBy("user_id").agg(first_rating), "user_id", "left")
        .join(login_countries, "user_id", "left")
        .select(
            "user_id",
            *(
                _in_resume(ascii_lower(trim(column)), ascii_lower("resume_text")).alias(
                    f"{column}_in_resume"
                )
                for column in RESUME_TEXT_COLUMNS
            ),
            _in_resume(ascii_digits("phone"), ascii_digits("resume_text")).alias(
                "phone_in_resume"
            ),
            home_country,
            col("first_rating.country_code").alias("first_ip_country"),
            col("first_rating.vpn").alias("first_ip_vpn"),
            *_build_mismatch_flags(
                "ip",
                exists("ip_countries", lambda country: country != home_country),
                rules,
            ),
            *_build_mismatch_flags(
                "zone",
                (size("zone_countries") > 0)
                & ~array_contains("zone_countries", home_country),
                rules,
            ),
        )
    )


def account_consistency(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Check each account's name and contact info against its resume, and its country against logins and time zone."""
    return Run(spark, source_dir, run_time=run_time).compute(check_consistency)
