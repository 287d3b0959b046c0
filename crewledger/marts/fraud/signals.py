"""Per-account metrics used by the fraud flags and the scoring model.

Shared attributes are detected by counting each group and joining the count back to its members, never by generating
pairs, so the cost stays linear however many accounts share a phone number or an address.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_sort,
    avg,
    bool_or,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    soundex,
    struct,
    transform,
    trim,
    when,
)

from crewledger.functions.dates import count_period_boundaries, period_number
from crewledger.functions.numbers import flag, holds
from crewledger.functions.text import ascii_digits, ascii_lower, ascii_upper, part
from crewledger.loads.ip_feeds import SIGNAL_COLUMNS, current_ratings
from crewledger.marts.fraud.logins import review_start_date
from crewledger.marts.fraud.lookalikes import ADDRESS_BLOCKING_KEYS, normalize_address
from crewledger.marts.fraud.summary import is_suspicious
from crewledger.marts.lookups import exclude_listed_ips, with_home_country
from crewledger.operators.joins import skew_join
from crewledger.operators.ordered import with_previous
from crewledger.operators.reshape import melt, pivot_columns
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    LIVE_STATUSES,
    has_account_status,
    is_malicious,
)

MATCH_KINDS = (
    "phone",
    "payee",
    "email",
    "email_stem",
    "name",
    "name_sound",
    "quiz_history",
    "photo",
    "resume",
)
# Match types for which the time between account creations is also a signal.
TIMED_MATCH_KINDS = ("email_stem", "name")
MIN_QUIZ_HISTORY = 3
LOCATION_COLUMNS = ("ip_address", "kind", "detail")
ACCOUNT_KINDS = ("malicious", "suspicious", "live")


def _match_keys() -> dict[str, Column]:
    """Return the match key expression for each of the ``MATCH_KINDS``. Null and empty keys never match."""
    email = lower(trim("email"))
    # Strip dots, digits and the +tag, which are easy ways to create many variants of one email address.
    email_stem = nullif(
        regexp_replace(part(part(email, "@", 1), "+", 1), "[.0-9]", ""), lit("")
    )
    first, last = (
        nullif(lower(trim(name)), lit("")) for name in ("first_name", "last_name")
    )
    valid_attempts = F.filter(
        "quiz_attempts",
        lambda attempt: attempt.quiz_id.isNotNull() & attempt.score.isNotNull(),
    )
    quiz_results = array_sort(
        transform(
            valid_attempts,
            lambda attempt: concat_ws(":", attempt.quiz_id, attempt.score),
        )
    )
    # Soundex codes have low cardinality and collide in a large table, so the address blocking keys must match too.
    address_key = concat(
        *(
            concat(nullif(normalize_address()[name], lit("")), lit(" "))
            for name in ADDRESS_BLOCKING_KEYS
        )
    )
    return {
        "phone": ascii_digits("phone"),
        "payee": col("payee_code"),
        "email": email,
        "email_stem": concat(email_stem, lit("@"), part(email, "@", 2)),
        "name": least(concat(first, lit(" "), last), concat(last, lit(" "), first)),
        "name_sound": concat(address_key, soundex(first), lit(" "), soundex(last)),
        "quiz_history": when(
            array_size(quiz_results) >= MIN_QUIZ_HISTORY, array_join(quiz_results, ",")
        ),
        "photo": ascii_lower(trim("photo_hash")),
        "resume": ascii_lower(trim("resume_hash")),
    }


@model("contributors", "account_details", table="duplicate_accounts")
def group_duplicates(contributors: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per account and ``match_kind`` with a shared key. ``group_id`` is the group's lowest user ID."""
    key_columns = [key.alias(kind) for kind, key in _match_keys().items()]
    accounts = contributors.join(details, "user_id", "left")
    account_keys = melt(
        accounts.select("user_id", *key_columns),
        ["user_id"],
        name_column="match_kind",
        value_column="key",
    )
    account_keys = materialize(account_keys.filter(col("key") != ""), "traits")
    groups = (
        account_keys.groupBy("match_kind", "key")
        .agg(F.min("user_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    members = skew_join(account_keys, groups, ["match_kind", "key"], "inner")
    return members.select("user_id", "match_kind", "group_id", "group_size")


@model(group_duplicates, "contributors")
def time_look_alikes(duplicates: DataFrame, contributors: DataFrame) -> DataFrame:
    """Compute each account's smallest creation time gap, in seconds, to an account with the same email stem or name."""
    members = duplicates.filter(col("match_kind").isin(*TIMED_MATCH_KINDS))
    members = members.join(contributors.select("user_id", "date_created"), "user_id")
    order_by = ["date_created", "user_id"]
    consecutive_pairs = with_previous(
        members,
        ["match_kind", "group_id"],
        order_by,
        order_by,
        where=col("previous").isNotNull(),
    )
    gaps = consecutive_pairs.select(
        explode(array("user_id", "previous.user_id")).alias("user_id"),
        "match_kind",
        count_period_boundaries(
            "second", "previous.date_created", "date_created"
        ).alias("seconds"),
    )
    min_gap_columns = pivot_columns(
        "match_kind", TIMED_MATCH_KINDS, F.min, col("seconds"), prefix="seconds_to_"
    )
    return gaps.groupBy("user_id").agg(*min_gap_columns)


@model(current_ratings, "contributors", table="ip_quality_summary")
def summarise_ratings(ratings: DataFrame, contributors: DataFrame) -> DataFrame:
    """Aggregate all-time vendor login ratings per user. A country mismatch counts only if both countries are known."""
    home_country, ip_country = (
        nullif(ascii_upper(name), lit("")) for name in ("country", "country_code")
    )
    return (
        ratings.join(contributors.select("user_id", "country"), "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rated_logins"),
            count_distinct("ip_address").alias("rated_addresses"),
            *(count_if(signal).alias(f"{signal}_logins") for signal in SIGNAL_COLUMNS),
            count_if(home_country != ip_country).alias("abroad_logins"),
            avg("fraud_score").alias("mean_fraud_score"),
            F.max("fraud_score").alias("max_fraud_score"),
            min_by(holds("vpn"), struct("login_at", "quality_id")).alias(
                "first_login_vpn"
            ),
        )
    )


@model("activity_log", "lookups", "contributors", RUN_TIME)
def list_presences(
    activity_log: DataFrame,
    lookups: DataFrame,
    contributors: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row per user and ``LOCATION_COLUMNS`` key: an IP, a recent (IP, hour) or a recent (IP, project)."""
    is_recent = col("date_created") >= review_start_date(run_time)
    details = {
        "address": lit(0).cast("bigint"),
        "hour": when(is_recent, period_number("hour", "date_created")),
        "project": when(is_recent, col("project_id")),
    }
    account_flags = (
        is_malicious().alias("malicious"),
        is_suspicious().alias("suspicious"),
        has_account_status(*LIVE_STATUSES).alias("live"),
    )
    accounts = with_home_country(contributors, lookups).select(
        "user_id", "home_country", *account_flags
    )
    return (
        exclude_listed_ips(activity_log, lookups)
        .withColumns({"recent": is_recent, **details})
        .unpivot(["user_id", "ip_address", "recent"], list(details), "kind", "detail")
        .filter(col("detail").isNotNull())
        .groupBy("user_id", *LOCATION_COLUMNS)
        .agg(bool_or("recent").alias("recent"))
        .join(accounts, "user_id", "left")
        .withColumn("live", col("live") & col("recent"))
        .withColumns({kind: flag(kind) for kind in ACCOUNT_KINDS})
    )


@model(list_presences)
def count_company(presences: DataFrame) -> DataFrame:
    """For each location with multiple users, count users by account type and flag differing home countries."""
    totals = [F.sum(kind).alias(f"{kind}_users") for kind in ACCOUNT_KINDS]
    countries_differ = (F.min("home_country") != F.max("home_country")).alias(
        "countries_differ"
    )
    return (
        presences.groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("users"), *totals, countries_differ)
        .filter(col("users") > 1)
    )


@model(list_presences, count_company, table="shared_ip_exposure")
def measure_exposure(presences: DataFrame, company: DataFrame) -> DataFrame:
    """Compute how much of each user's recent activity came from shared IPs.

    ``pct_ips_*`` are the percentages of the user's recent IPs that another malicious or suspicious account ever used,
    that another live account used recently, or from which another user recently viewed the same project.
    ``slots`` counts the user's recent (IP, hour) pairs, and ``pct_hours_*`` are the percentages of those shared with
    any other account, a malicious account, or an account with a different home country.
    """
    is_ip, is_hour, is_project = (
        col("kind") == kind for kind in ("address", "hour", "project")
    )
    is_shared = col("users").isNotNull()
    has_other_malicious, has_other_suspicious, has_other_live = (
        col(f"{kind}_users") > col(kind) for kind in ACCOUNT_KINDS
    )
    has_other_country = col("countries_differ") & col("home_country").isNotNull()

    def percent(count: Column, of: Column) -> Column:
        return 100 * count / count_if(of)

    same_project_ip_count = count_distinct(
        when(is_project & is_shared, col("ip_address"))
    )
    return (
        skew_join(presences.filter("recent"), company, LOCATION_COLUMNS)
        .groupBy("user_id")
        .agg(
            percent(count_if(is_ip & has_other_malicious), of=is_ip).alias(
                "pct_ips_malicious"
            ),
            percent(count_if(is_ip & has_other_live), of=is_ip).alias("pct_ips_live"),
            percent(same_project_ip_count, of=is_ip).alias("pct_ips_same_project"),
            percent(count_if(is_hour & is_shared), of=is_hour).alias(
                "pct_hours_shared"
            ),
            percent(count_if(is_hour & has_other_malicious), of=is_hour).alias(
                "pct_hours_malicious"
            ),
            percent(count_if(is_ip & has_other_suspicious), of=is_ip).alias(
                "pct_ips_suspicious"
            ),
            percent(count_if(is_hour & has_other_country), of=is_hour).alias(
                "pct_hours_other_country"
            ),
            count_if(is_hour).alias("slots"),
        )
    )


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of accounts sharing a phone number, payment account, email, name, quiz history, photo or resume."""
    return Run(spark, source_dir).compute(group_duplicates)


def ip_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's counts of rated VPN, Tor, proxy, bot and foreign logins, with fraud score statistics."""
    return Run(spark, source_dir).compute(summarise_ratings)


def shared_ip_exposure(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the percentage of each user's recent IPs and hours shared with other accounts, by account type."""
    return Run(spark, source_dir, run_time=run_time).compute(measure_exposure)
