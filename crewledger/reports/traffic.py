"""Reports on the sign-up site's web events and on the activity log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    to_date,
    when,
    xxhash64,
)

from crewledger.functions.dates import epoch_seconds_to_date, month_start
from crewledger.functions.numbers import or_zero
from crewledger.functions.urls import url_host, url_parameter, url_path
from crewledger.operators.columns import column_names_except
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.reshape import column_names, frequent_values, pivot_columns
from crewledger.operators.union import union_by_name
from crewledger.plans.run import Run
from crewledger.sources.raw import Sources

# HyperLogLog sketches with 2**15 buckets have a standard error of 0.6 percent.
SKETCH_BITS = 15


def deduplicate_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest row per ``insert_id``. All other columns break ties, so the result is deterministic."""
    events = Sources(spark, source_dir).read("web_events")
    tie_breakers = map(
        asc_nulls_last, column_names_except(events, ["insert_id", "epoch_seconds"])
    )
    return top_n_per_key(events, ["insert_id"], [desc("epoch_seconds"), *tie_breakers])


def url_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events and distinct visitors by the host, path and ``utm_source`` of the page URL."""
    events = Sources(spark, source_dir).read("web_events")
    return events.groupBy(
        url_host("page_url").alias("url_host"),
        url_path("page_url").alias("url_path"),
        url_parameter("page_url", "utm_source").alias("utm_source"),
    ).agg(
        count("*").alias("event_count"), count_distinct("distinct_id").alias("visitors")
    )


def discovered_value_pivot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, top: int = 20
) -> DataFrame:
    """Write monthly event counts pivoted on the ``top`` most frequent campaigns, and return them in long format."""
    run = Run(spark, source_dir, output_dir)
    events = run.sources.read("web_events")
    campaigns = frequent_values(events, "utm_campaign", top)

    pivot_table = run.table("campaign_events_by_month")
    month = month_start(epoch_seconds_to_date("epoch_seconds")).alias("event_month")
    counts = pivot_columns("utm_campaign", campaigns, prefix="n_")
    pivot_table.replace(
        events.groupBy(month).agg(*counts)
        if counts
        else events.select(month).distinct()
    )

    pivot_names = column_names(campaigns, prefix="n_")
    cells = arrays_zip(lit(campaigns), array(*pivot_names), lit(pivot_names)).cast(
        "array<struct<utm_campaign: string, event_count: bigint, column_name: string>>"
    )
    return (
        pivot_table.read()
        .select("event_month", posexplode(cells).alias("position", "cell"))
        .select("event_month", (col("position") + 1).alias("value_rank"), "cell.*")
    )


def approx_activity_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct users and IP addresses per day, per month and overall.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the monthly and overall estimates.
    """

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS
        )

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    activity_log = Sources(spark, source_dir).read("activity_log")
    daily = activity_log.groupBy(to_date("date_created").alias("day")).agg(
        count("*").alias("rows"),
        build_sketch("user_id").alias("users"),
        build_sketch("ip_address").alias("addresses"),
    )
    periods = create_map(
        lit("day"), "day", lit("month"), month_start("day"), lit("all"), lit(None)
    )
    default_total_row = spark.range(1).select(lit("all").alias("grain"))
    return (
        union_by_name(
            [
                daily.select("*", explode(periods).alias("grain", "period_start")),
                default_total_row,
            ]
        )
        .groupBy("grain", "period_start")
        .agg(
            or_zero(F.sum("rows")).alias("row_count"),
            estimate_distinct("users").alias("approx_users"),
            estimate_distinct("addresses").alias("approx_addresses"),
        )
    )
