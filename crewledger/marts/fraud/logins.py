"""Recent activity enriched with vendor IP quality ratings, and the IP risk profiles derived from it."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from crewledger.functions.dates import date_ago, elapsed_hours
from crewledger.functions.geo import UNITS_PER_MILE, great_circle_distance
from crewledger.functions.numbers import holds
from crewledger.loads.ip_feeds import current_ratings
from crewledger.marts.lookups import exclude_listed_ips, hourly_pay_rates
from crewledger.operators.joins import left_join_skewed_right, hint_shuffle_hash
from crewledger.operators.ordered import with_previous
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import DEFAULT_RUN_TIME

REVIEW_DAYS = 45
RECENT_DAYS = 6
MAX_TRAVEL_KMH = 900
PROFILE_GRAIN = ("user_id", "ip_address", "ip_country", "vpn", "bot_status")


@dataclass(frozen=True)
class CountryRules:
    """Country risk rules. An IP in a ``low_pay`` country is high risk for an account from a ``high_pay`` country."""

    high_pay: tuple[str, ...] = ("XA", "XB", "XC")
    low_pay: tuple[str, ...] = ("QM", "QN", "QO", "QP")
    always_reviewed: tuple[str, ...] = ("QT",)


DEFAULT_COUNTRY_RULES = CountryRules()


def review_start_date(run_time: datetime) -> Column:
    """Return the start date of the fraud review window."""
    return date_ago(run_time, REVIEW_DAYS, "day")


@model("activity_log", "lookups", RUN_TIME, table="recent_logins")
def recent_activity(
    activity_log: DataFrame, lookups: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the log rows in the review window, excluding listed IPs. The result may contain duplicates."""
    recent = activity_log.filter(col("date_created") >= review_start_date(run_time))
    return exclude_listed_ips(recent, lookups).select(
        "log_id", "user_id", "ip_address", "date_created"
    )


@model(
    "activity_log",
    "lookups",
    current_ratings,
    RUN_TIME,
    table="recent_logins",
    checks=[not_null("log_id", "user_id")],
)
def rate_logins(
    activity_log: DataFrame, lookups: DataFrame, ratings: DataFrame, run_time: datetime
) -> DataFrame:
    """Left join deduplicated recent activity to its IP quality ratings, giving one row per log row and rating."""
    login_ratings = ratings.select(
        col("login_id").alias("log_id"),
        "quality_id",
        col("ip_address").alias("rated_ip"),
        "country_code",
        "active_vpn",
        "vpn",
        "tor",
        "is_proxy",
        "bot_status",
    )
    activity = recent_activity(activity_log, lookups, run_time).distinct()
    return left_join_skewed_right(activity, login_ratings, "log_id").select(
        "log_id",
        "quality_id",
        "user_id",
        "ip_address",
        "date_created",
        "rated_ip",
        coalesce("country_code", lit("")).alias("ip_country"),
        holds("active_vpn").alias("active_vpn"),
        "vpn",
        "tor",
        "is_proxy",
        holds("bot_status").alias("bot_status"),
    )


@model(rate_logins, table="ip_risk_profile")
def count_address_uses(logins: DataFrame) -> DataFrame:
    """Aggregate the profile columns that depend only on logins: occurrences and first and last seen times."""
    return logins.groupBy(*PROFILE_GRAIN).agg(
        count("*").alias("occurrences"),
        F.min("date_created").alias("first_seen"),
        F.max("date_created").alias("last_seen"),
    )


def country_risk_flags(rules: CountryRules = DEFAULT_COUNTRY_RULES) -> list[Column]:
    """Return the risk columns that compare ``ip_country`` with the contributor's self-reported ``country``."""
    home_country = col("country")
    ip_country = col("ip_country")
    match = (
        when((home_country == "") | (ip_country == ""), "")
        .when(home_country == ip_country, "OK")
        .otherwise("Country Mismatch")
    )
    always_reviewed = holds(home_country.isin(*rules.always_reviewed))
    reason = (
        when(match != "OK", concat(ip_country, lit("/"), home_country))
        .when(always_reviewed, concat(lit("from "), home_country))
        .otherwise("")
    )
    return [
        match.alias("country_match"),
        holds(
            home_country.isin(*rules.high_pay) & ip_country.isin(*rules.low_pay)
        ).alias("high_risk"),
        ((match != "OK") | always_reviewed).alias("needs_review"),
        reason.alias("review_reason"),
    ]


@model("contributors")
def claimed_countries(contributors: DataFrame) -> DataFrame:
    return contributors.select("user_id", "country")


@model(
    rate_logins,
    claimed_countries,
    "lookups",
    RUN_TIME,
    table="ip_risk_profile",
    checks=[not_null("user_id")],
)
def profile_addresses(
    logins: DataFrame,
    homes: DataFrame,
    lookups: DataFrame,
    run_time: datetime,
    rules: CountryRules = DEFAULT_COUNTRY_RULES,
) -> DataFrame:
    """Aggregate usage per IP and flag risk against the contributor's self-reported country."""
    ip_usage = count_address_uses(logins)
    is_recent = col("last_seen") >= date_ago(run_time, RECENT_DAYS, "day")
    return (
        ip_usage.join(hint_shuffle_hash(homes), "user_id", "left")
        .join(
            hourly_pay_rates(lookups, "ip_country", "ip_pay_rate"), "ip_country", "left"
        )
        .select(
            *ip_usage.columns,
            when(is_recent, "Recent").otherwise("Stale").alias("recency"),
            (is_recent & col("bot_status")).alias("recent_bot"),
            *country_risk_flags(rules),
            "ip_pay_rate",
        )
    )


@model(current_ratings)
def measure_travel(ratings: DataFrame) -> DataFrame:
    """Compute the distance and elapsed time between each user's consecutive geolocated logins."""
    geolocated = ratings.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    lag_columns = ["quality_id", "login_at", "latitude", "longitude"]
    login_pairs = with_previous(
        materialize(geolocated.select("user_id", *lag_columns), "located_logins"),
        ["user_id"],
        ["login_at", "quality_id"],
        lag_columns,
        where=col("previous").isNotNull(),
    )
    miles = great_circle_distance(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    km = miles * UNITS_PER_MILE["km"]
    hours = elapsed_hours("previous.login_at", "login_at")
    return login_pairs.select(
        "quality_id",
        "user_id",
        "login_at",
        col("previous.quality_id").alias("previous_quality_id"),
        miles.alias("miles"),
        km.alias("km"),
        hours.alias("elapsed_hours"),
        (km > MAX_TRAVEL_KMH * hours).alias("impossible"),
    )


def recent_logins(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the last 45 days of activity with IP quality ratings, excluding internal and known suspicious IPs."""
    return Run(spark, source_dir, output_dir, run_time).publish(rate_logins)


def ip_risk_profile(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each contributor's recent IPs with recency, country mismatch, risk and review flags."""
    return Run(spark, source_dir, run_time=run_time).compute(profile_addresses)


def login_travel_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distance between each contributor's consecutive geolocated logins, flagging impossible travel."""
    return Run(spark, source_dir).compute(measure_travel)
