"""Last access time per project and user, preserved beyond the activity log's retention period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.operators.joins import hint_no_broadcast
from crewledger.plans.model import model, upsert_writer
from crewledger.plans.run import Run
from crewledger.quality.rules import not_null, unique

# The [start, end) windows of the log that successive runs read.
DEFAULT_LOG_WINDOWS = (
    (datetime.min, datetime(2024, 6, 1)),
    (datetime(2024, 5, 1), datetime.max),
)


@model(
    "activity_log",
    "projects",
    "contributors",
    table="last_access_load",
    store=upsert_writer("user_id", "project_id"),
    checks=[not_null("unique_key"), unique("unique_key")],
)
def find_last_access(
    activity_log: DataFrame, projects: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Return the latest view per known project and user. The log is aggregated before names are joined to it."""
    return (
        activity_log.filter(
            (col("activity_type") == "PROJECT_VIEW") & col("user_id").isNotNull()
        )
        .groupBy("project_id", "user_id")
        .agg(F.max("date_created").alias("last_access"))
        .join(projects.select("project_id", "project_name"), "project_id")
        .join(
            hint_no_broadcast(contributors.select("user_id", "email")),
            "user_id",
            "left",
        )
        .select(
            "project_id",
            "user_id",
            concat_ws("-", "project_id", "user_id").alias("unique_key"),
            "project_name",
            "email",
            "last_access",
        )
    )


def last_access_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    log_windows: Sequence[tuple[datetime, datetime]] = DEFAULT_LOG_WINDOWS,
) -> DataFrame:
    """Upsert the last access per project and user from each log window, and return the table."""
    run = Run(spark, source_dir, output_dir)
    table = run.table(find_last_access.table)
    activity_log, projects, contributors = map(run.sources.read, find_last_access.reads)
    for start, end in log_windows:
        window_events = activity_log.filter(
            (col("date_created") >= timestamp_ntz_literal(start))
            & (col("date_created") < timestamp_ntz_literal(end))
        )
        find_last_access.store(
            table, find_last_access(window_events, projects, contributors)
        )
    run.check(find_last_access)
    return table.read()
