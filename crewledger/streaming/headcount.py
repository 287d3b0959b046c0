"""Streaming headcount of ready workers per project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from crewledger.functions.numbers import flag
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.joins import skew_join
from crewledger.operators.merges import add_up, keep_latest_by
from crewledger.plans.run import Run
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable
from crewledger.streaming.sink import write_stream_to_table
from crewledger.vocabulary import LOG_ORDER_COLUMNS, USER_PROJECT_KEY, WORKING_STATUSES

CURRENT_STATUSES = "current_statuses"
COUNT_COLUMNS = ("members", "active_members", "ready_members")


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    return top_n_per_key(
        statuses, USER_PROJECT_KEY, [desc(column) for column in LOG_ORDER_COLUMNS]
    )


def _headcount_deltas(statuses: DataFrame, sign: int) -> DataFrame:
    """Return each member's signed contribution to the project counts. Requires all current statuses of each user."""
    is_account_level = col("project_id").isNull()
    status = col("new_status")
    working_users = statuses.filter(
        is_account_level & status.isin(*WORKING_STATUSES)
    ).select("user_id", lit(True).alias("working"))
    indicators = (
        lit(1),
        flag(status == "ACTIVE"),
        flag((status == "ACTIVE") & col("working")),
    )
    return skew_join(
        statuses.filter(~is_account_level), working_users, "user_id"
    ).select(
        "project_id",
        *(
            (indicator * sign).alias(name)
            for name, indicator in zip(COUNT_COLUMNS, indicators, strict=True)
        )
    )


def apply_status_changes(
    counts: StoredTable, status_changes: DataFrame, number: int | None
) -> None:
    """Update the project counts with the deltas for the users affected by a micro-batch.

    Current statuses are stored in a table rather than in per-user streaming state, so an account with many
    projects cannot overload a single task. They are written last to keep replays idempotent: until that write,
    a replay computes the same deltas, and the counts table tracks whether it has already applied the batch.
    """
    status_table = counts.companion(CURRENT_STATUSES)
    if status_table.version().contains(number):
        return
    valid_changes = status_changes.filter(col("new_status").isNotNull()).select(
        *USER_PROJECT_KEY, "new_status", *LOG_ORDER_COLUMNS
    )
    incoming = materialize(_get_latest_statuses(valid_changes), "arrived_statuses")
    if status_table.exists():
        partition_rows = status_table.read_partitions_of(incoming, KeyRanges("user_id"))
        affected_statuses = skew_join(
            partition_rows,
            incoming.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        previous = materialize(affected_statuses, "touched_statuses")
        deltas = _headcount_deltas(
            _get_latest_statuses(previous.unionByName(incoming)), 1
        ).unionByName(_headcount_deltas(previous, -1))
    else:
        deltas = _headcount_deltas(incoming, 1)
    project_deltas = deltas.groupBy("project_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    counts.upsert(
        project_deltas, ["project_id"], KeyRanges("project_id"), add_up, number
    )
    status_table.upsert(
        incoming,
        USER_PROJECT_KEY,
        KeyRanges("user_id"),
        keep_latest_by(*LOG_ORDER_COLUMNS),
        number,
    )


def stream_ready_headcount(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain total, active and ready member counts per project as account and project statuses change."""
    run = Run(spark, source_dir, output_dir)
    changes = run.sources.stream("status_changes")
    return write_stream_to_table(
        run.table("stream_ready_headcount"), changes, apply_status_changes, interval
    )
