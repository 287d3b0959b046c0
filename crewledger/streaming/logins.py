"""Streaming hourly login counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from crewledger.functions.dates import hour_start, period_number, utc_to_local
from crewledger.functions.numbers import holds
from crewledger.plans.run import Run
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable
from crewledger.streaming.sink import write_stream_to_table
from crewledger.vocabulary import BUSINESS_TIMEZONE

SEEN_LOGINS = "seen_logins"


def recount_hours(counts: StoredTable, logins: DataFrame, number: int | None) -> None:
    """Store a micro-batch of logins and recompute the affected hours from all stored logins.

    Each login must count exactly once, even if late or duplicated, so a watermark cannot bound the streaming
    state. Logins are stored in a table instead. Duplicates share the same timestamp, so that table is partitioned
    by day, and each batch reads and rewrites only the partitions that its rows fall in.
    """
    seen_table = counts.companion(SEEN_LOGINS)
    incoming = materialize(logins.distinct(), "arrived_logins")
    day_partition = period_number("day", "hour_start")
    logins_to_count = incoming
    if seen_table.exists():
        affected_hours = incoming.select("hour_start").distinct()
        logins_to_count = seen_table.read_partitions_of(incoming, day_partition).join(
            affected_hours, "hour_start", "left_semi"
        )
        logins_to_count = logins_to_count.unionByName(incoming).distinct()
    seen_table.upsert(incoming, ["log_id"], day_partition, delivery=number)

    business_date = to_date(utc_to_local("hour_start", BUSINESS_TIMEZONE)).alias(
        "business_date"
    )
    hourly_counts = logins_to_count.groupBy("hour_start", business_date).agg(
        count("*").alias("logins"),
        count_if("failed").alias("failed_logins"),
        count_distinct("user_id").alias("user_count"),
    )
    counts.upsert(
        hourly_counts,
        ["hour_start"],
        period_number("month", "hour_start"),
        delivery=number,
    )


def stream_hourly_logins(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact login, failure and user counts per hour and business date, handling late and duplicate rows."""
    run = Run(spark, source_dir, output_dir)
    logins = run.sources.stream("activity_log").filter(col("activity_type") == "LOGIN")
    logins = logins.select(
        "log_id",
        "user_id",
        hour_start("date_created").alias("hour_start"),
        holds(col("login_result") == "FAILURE").alias("failed"),
    )
    return write_stream_to_table(
        run.table("stream_hourly_logins"), logins, recount_hours, interval
    )
