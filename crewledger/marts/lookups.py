"""Lookup table helpers. The tables are small and static, so Spark auto-broadcasts them based on file size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from crewledger.functions.lists import latest_element
from crewledger.functions.text import ascii_upper

# IP addresses on these lists cannot be used to identify a contributor.
IP_LIST_KINDS = ("internal_ip", "suspicious_ip")


def filter_by_kind(lookups: DataFrame, *kinds: str) -> DataFrame:
    return lookups.filter(col("kind").isin(*kinds))


def country_codes(lookups: DataFrame, country_col: str) -> DataFrame:
    return filter_by_kind(lookups, "country").select(col("code").alias(country_col))


def with_home_country(contributors: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``home_country``: the code matching the trimmed, uppercased ``country``, or null if there is no match."""
    join_condition = ascii_upper(trim("country")) == col("home_country")
    return contributors.join(
        country_codes(lookups, "home_country"), join_condition, "left"
    )


def locales(lookups: DataFrame) -> DataFrame:
    return filter_by_kind(lookups, "locale").select(
        col("lookup_id").alias("locale_id"),
        col("code").alias("locale_code"),
        col("display_name").alias("locale_name"),
        "language_code",
        col("country_code").alias("locale_country"),
    )


def hourly_pay_rates(lookups: DataFrame, country_col: str, rate_col: str) -> DataFrame:
    """Return each country's latest nationwide hourly rate, using the given output column names."""
    latest_rate = latest_element(
        "pay_rates",
        "date_updated",
        lambda entry: (entry.rate_type == "HOURLY") & entry.province.isNull(),
    )
    return filter_by_kind(lookups, "country").select(
        col("code").alias(country_col), latest_rate.pay_rate.alias(rate_col)
    )


def get_listed_ips(lookups: DataFrame) -> DataFrame:
    """Return internal and suspicious IP addresses. An address appears once for each list it is on."""
    return filter_by_kind(lookups, *IP_LIST_KINDS).select(
        col("code").alias("ip_address")
    )


def exclude_listed_ips(activity_log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Drop log rows with a null user, or with a null, internal or suspicious IP address."""
    non_null_activity = activity_log.filter(
        col("user_id").isNotNull() & col("ip_address").isNotNull()
    )
    return non_null_activity.join(get_listed_ips(lookups), "ip_address", "left_anti")
