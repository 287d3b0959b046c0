"""Shared-IP analysis: account pairs, rings, and hop distance to the nearest malicious account."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from crewledger.marts.fraud.logins import recent_activity
from crewledger.marts.lookups import exclude_listed_ips
from crewledger.operators.graph import connected_members, nearest_sources
from crewledger.operators.joins import skew_join, hint_no_broadcast, salted_join
from crewledger.operators.union import union_tables
from crewledger.plans.model import model
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.vocabulary import (
    DEFAULT_RUN_TIME,
    LIVE_STATUSES,
    has_account_status,
    is_malicious,
)


@model(recent_activity, "activity_log", "contributors", table="shared_ip_pairs")
def pair_by_address(
    recent: DataFrame, activity_log: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Pair each recent user of an IP with its recent live users and with any malicious user who ever used it.

    The output contains every pair, so it is inherently large for a hot IP; salting spreads that work across tasks.
    If counts are enough, use ``contributor_fraud_flags`` or ``shared_ip_rings``, which do not generate pairs.
    """
    users = materialize(
        recent.select("ip_address", "user_id").distinct(), "address_users"
    )
    live_users = users.join(
        hint_no_broadcast(contributors.filter(has_account_status(*LIVE_STATUSES))),
        "user_id",
        "left_semi",
    )
    malicious_users = activity_log.join(
        contributors.filter(is_malicious()), "user_id", "left_semi"
    ).select(*users.columns)
    matches = union_tables(
        {"NOT TERMINATED": live_users, "TERMINATED": malicious_users.distinct()},
        source_column="matched_status",
    )
    matches = matches.select(
        "ip_address", col("user_id").alias("matched_user_id"), "matched_status"
    )
    pairs = salted_join(users, materialize(matches, "matches"), "ip_address")
    return pairs.filter(col("user_id") != col("matched_user_id"))


@model("activity_log", "lookups")
def address_users(activity_log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return all-time (user, IP) pairs, excluding listed IPs. The result is not deduplicated."""
    return exclude_listed_ips(activity_log, lookups).select("user_id", "ip_address")


@model(address_users, "contributors")
def find_rings(uses: DataFrame, contributors: DataFrame) -> DataFrame:
    return with_ring_stats(
        connected_members(uses, "user_id", "ip_address", shorten_first=True),
        contributors,
    )


def with_ring_stats(members: DataFrame, contributors: DataFrame) -> DataFrame:
    """Add the ring size and known malicious member count to a two-column (user ID, ring ID) DataFrame."""
    malicious_users = contributors.filter(is_malicious()).select(
        "user_id", lit(True).alias("malicious")
    )
    members = materialize(members.toDF("user_id", "ring_id"), "ring_members")
    ring_stats = (
        members.join(malicious_users, "user_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_size"), count("malicious").alias("malicious_members")
        )
    )
    return skew_join(members, ring_stats, "ring_id", "inner").select(
        "user_id", *ring_stats.columns
    )


@model(address_users, "contributors")
def count_hops(uses: DataFrame, contributors: DataFrame) -> DataFrame:
    malicious_users = contributors.filter(is_malicious()).select("user_id")
    return nearest_sources(
        uses, "user_id", "ip_address", malicious_users
    ).withColumnRenamed("source", "nearest_user_id")


def shared_ip_pairs(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return contributors who share an IP with a live account or with one terminated as malicious."""
    return Run(spark, source_dir, run_time=run_time).compute(pair_by_address)


def shared_ip_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rings of accounts transitively connected by shared IPs, with known malicious member counts."""
    return Run(spark, source_dir).compute(find_rings)


def hops_to_malicious(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of shared-IP hops from each account to the nearest one terminated as malicious."""
    return Run(spark, source_dir).compute(count_hops)
