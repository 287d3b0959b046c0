"""Loads for the two vendor IP feeds: quality ratings per login, and checks on workers identified by email."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, when

from crewledger.functions.parsing import parse_digits, feed_time
from crewledger.loads.modes import append_after_watermark, split_feed_batches
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import left_join_skewed_right
from crewledger.operators.merges import keep_latest_by
from crewledger.operators.union import union_by_name
from crewledger.plans.model import TableWriter, model
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null, unique
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable

REJECTED = "rejected"
# For duplicate vendor keys, keep the row that landed last, regardless of event time.
LANDING_ORDER_COLUMNS = ("batch_no", "arrival_id")
SIGNAL_COLUMNS = ("vpn", "active_vpn", "tor", "is_proxy", "bot_status")
TIMESTAMP_COLUMNS = ("created_at", "login_at")
# Columns that must be non-null for a row to be loaded, by feed.
REQUIRED_COLUMNS = {
    "quality": (*TIMESTAMP_COLUMNS, "quality_id", "login_id", "user_id"),
    "check": ("created_at", "ip_address"),
}


def _validate_feed(feed: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's raw rows with the first applicable ``reject_reason``, which is null for valid rows."""
    required = REQUIRED_COLUMNS[feed_name]
    reasons = [when(col(name).isNull(), f"{name} is missing") for name in required]
    reasons += [
        when(feed_time(name).isNull(), f"{name} is not a valid time")
        for name in required
        if name in TIMESTAMP_COLUMNS
    ]
    return feed.filter(col("feed_name") == feed_name).withColumn(
        "reject_reason", coalesce(*reasons)
    )


def _filter_accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(col("reject_reason").isNull())


def _filter_rejected(screened: DataFrame) -> DataFrame:
    return screened.filter(col("reject_reason").isNotNull())


def quarantine_rejects(table: StoredTable, screened: DataFrame) -> None:
    """Upsert the raw rejected rows and their reasons into the quarantine table, so that each is stored once."""
    table.companion(REJECTED).upsert(
        _filter_rejected(screened), ["arrival_id"], KeyRanges("arrival_id"), widen=True
    )


def _load_batches(table: StoredTable, screened: DataFrame, store: TableWriter) -> None:
    quarantine_rejects(table, screened)
    for batch in split_feed_batches(screened, "batch_no"):
        store(table, batch)


def get_latest_ratings(screened: DataFrame) -> DataFrame:
    """Return the latest accepted row per vendor key, with parsed values and the ``LANDING_ORDER_COLUMNS``."""
    parsed = _filter_accepted(screened).select(
        "quality_id",
        feed_time("created_at").alias("created_at"),
        feed_time("login_at").alias("login_at"),
        "login_id",
        "user_id",
        "ip_address",
        "country_code",
        "isp",
        "latitude",
        "longitude",
        parse_digits("fraud_score", 3, "int").alias("fraud_score"),
        *SIGNAL_COLUMNS,
        *LANDING_ORDER_COLUMNS,
    )
    return top_n_per_key(
        parsed, ["quality_id"], [desc(column) for column in LANDING_ORDER_COLUMNS]
    )


def store_ratings(table: StoredTable, screened: DataFrame) -> None:
    """Upsert the latest ratings. The write is idempotent and independent of load order."""
    ratings = get_latest_ratings(screened)
    table.upsert(
        ratings,
        ["quality_id"],
        KeyRanges("quality_id"),
        keep_latest_by(*LANDING_ORDER_COLUMNS),
        widen=True,
    )


@model(
    "ip_feed",
    table="ip_quality_load",
    store=partial(_load_batches, store=store_ratings),
    follows="ip_feed",
    checks=[unique("quality_id"), not_null(*REQUIRED_COLUMNS["quality"])],
)
def screen_ratings(feed: DataFrame) -> DataFrame:
    """Validate the quality feed, which is then loaded batch by batch."""
    return _validate_feed(feed, "quality")


@model("ip_feed", table="ip_quality_load")
def current_ratings(feed: DataFrame) -> DataFrame:
    """Return the rows that the quality table contains once all batches are loaded."""
    return get_latest_ratings(screen_ratings(feed))


def parse_checks(screened: DataFrame) -> DataFrame:
    return _filter_accepted(screened).select(
        "arrival_id",
        "user_id",
        "batch_no",
        feed_time("created_at").alias("created_at"),
        "ip_address",
        "email",
        "vendor",
        "check_status",
    )


def _append_checks(table: StoredTable, screened: DataFrame) -> None:
    append_after_watermark(table, parse_checks(screened), "created_at")


def _load_checks(table: StoredTable, screened: DataFrame) -> None:
    """Load checks by batch. Materializing runs the email join once; sorting lets each batch skip the others' rows."""
    _load_batches(
        table,
        materialize(screened.sortWithinPartitions("batch_no"), "checks"),
        _append_checks,
    )


@model(
    "ip_feed",
    "contributors",
    table="ip_check_load",
    store=_load_checks,
    follows="ip_feed",
)
def screen_checks(feed: DataFrame, contributors: DataFrame) -> DataFrame:
    """Validate the check feed and join accepted rows to accounts on exact email, giving one row per match."""
    screened = _validate_feed(feed, "check").select(
        "arrival_id",
        "batch_no",
        "created_at",
        "ip_address",
        "email",
        "vendor",
        "check_status",
        "reject_reason",
    )
    matched = left_join_skewed_right(
        _filter_accepted(screened).drop("reject_reason"),
        contributors.select("email", "user_id"),
        "email",
    )
    return matched.unionByName(_filter_rejected(screened), allowMissingColumns=True)


@model("ip_feed")
def list_rejects(feed: DataFrame) -> DataFrame:
    screened = union_by_name(
        _validate_feed(feed, feed_name) for feed_name in REQUIRED_COLUMNS
    )
    return _filter_rejected(screened).select(
        "arrival_id", "feed_name", "batch_no", "reject_reason"
    )


def ip_quality_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and upsert the IP-quality feed's new files, batch by batch, and return the table."""
    return (
        Run(spark, source_dir, output_dir)
        .publish(screen_ratings)
        .drop(*LANDING_ORDER_COLUMNS)
    )


def ip_check_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the rows of each new IP-check batch that are above the table's high-water mark, and return the table."""
    return Run(spark, source_dir, output_dir).publish(screen_checks)


def ip_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rejected rows of both feeds with their reasons, for reporting back to the vendors."""
    return Run(spark, source_dir).compute(list_rejects)
