"""Streaming ingestion of vendor feeds. Progress is tracked by file, not event time, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.loads.ip_feeds import (
    LANDING_ORDER_COLUMNS,
    screen_checks,
    screen_ratings,
    quarantine_rejects,
    store_ratings,
    parse_checks,
)
from crewledger.plans.run import Run
from crewledger.sources.stored import StoredTable
from crewledger.streaming.sink import write_stream_to_table


def stream_ip_check_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append the IP-check feed exactly once, matching rows to accounts by email."""
    run = Run(spark, source_dir, output_dir)

    def append_batch(
        table: StoredTable, batch_df: DataFrame, batch_id: int | None
    ) -> None:
        validated_df = screen_checks(batch_df, run.sources.read("contributors"))
        quarantine_rejects(table, validated_df)
        table.append(parse_checks(validated_df).drop("batch_no"), batch_id)

    return write_stream_to_table(
        run.table("stream_ip_check_append"),
        run.sources.stream("ip_feed"),
        append_batch,
        interval,
    )


def stream_ip_quality_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert new and corrected rows into the IP-quality table. The result does not depend on read order."""
    run = Run(spark, source_dir, output_dir)

    def upsert_batch(
        table: StoredTable, validated_df: DataFrame, _: int | None
    ) -> None:
        quarantine_rejects(table, validated_df)
        store_ratings(table, validated_df)

    feed = screen_ratings(run.sources.stream("ip_feed"))
    return write_stream_to_table(
        run.table("stream_ip_quality_upsert"), feed, upsert_batch, interval
    ).drop(*LANDING_ORDER_COLUMNS)
