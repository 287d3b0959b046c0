"""Master tables for a second source system, which resends the full nested exam document on every change."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from crewledger.functions.dates import timestamp_ago
from crewledger.functions.text import surrogate_key
from crewledger.loads.modes import split_feed_batches
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.merges import keep_latest_by
from crewledger.operators.nested import child_rows, position_columns
from crewledger.operators.union import union_by_name
from crewledger.plans.model import RUN_TIME, model
from crewledger.plans.run import Run
from crewledger.quality.comparisons import equal_row_count
from crewledger.quality.report import with_passed_flag
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.scratch import materialize
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import DEFAULT_RUN_TIME

STAMP_LOOKBACK_DAYS = 10


@dataclass(frozen=True)
class NestingLevel:
    """A document level that maps to one table: the path of arrays to explode, and SQL expressions for its values."""

    name: str
    path: tuple[str, ...]
    payload: str
    score: str = "NULL"

    @property
    def key_columns(self) -> list[str]:
        return ["exam_id", *position_columns(len(self.path))]


NESTING_LEVELS = (
    NestingLevel("exam", (), "exam_status"),
    NestingLevel("rater", ("raters",), "element"),
    NestingLevel("phase", ("phases",), "element.phase_name"),
    NestingLevel("rater_score", ("phases", "rater_scores"), "element.rater"),
    NestingLevel(
        "score", ("phases", "rater_scores", "scores"), "element.metric", "element.score"
    ),
)
POSITION_COLUMNS = position_columns(max(len(level.path) for level in NESTING_LEVELS))


def flatten(level: NestingLevel, documents: DataFrame, run_time: datetime) -> DataFrame:
    """Flatten one nesting level into rows keyed by a hash of the document id and array positions."""
    return child_rows(
        documents.dropDuplicates(["exam_id", "load_no"]), level.path
    ).select(
        surrogate_key(*level.key_columns).alias("unique_key"),
        *level.key_columns,
        expr(level.payload).alias("payload"),
        expr(level.score).cast("double").alias("score"),
        "load_no",
        timestamp_ago(run_time, STAMP_LOOKBACK_DAYS, "day").alias("stamped_at"),
    )


def _load_master(table: StoredTable, rows: DataFrame) -> None:
    for batch in split_feed_batches(materialize(rows, "master_rows"), "load_no"):
        table.upsert(
            batch,
            ["unique_key"],
            KeyRanges("exam_id"),
            keep_latest_by("load_no", "stamped_at"),
            widen=True,
        )


_master = partial(
    model, "exam_batches", RUN_TIME, store=_load_master, follows="exam_batches"
)
MASTER_LOADS = tuple(
    _master(table=f"{level.name}_master")(partial(flatten, level))
    for level in NESTING_LEVELS
)


@model(
    "exam_batches", *MASTER_LOADS, table="landing_row_counts", follows="exam_batches"
)
def compare_row_counts(batches: DataFrame, *masters: DataFrame) -> DataFrame:
    """Reconcile master row counts with the latest documents. Upserts never delete, so shortened arrays mismatch."""
    latest_documents = top_n_per_key(batches, ["exam_id"], [desc("load_no")])
    row_counts = union_by_name(
        equal_row_count(master, child_rows(latest_documents, level.path)).withColumn(
            "table_name", lit(level.name)
        )
        for level, master in zip(NESTING_LEVELS, masters, strict=True)
    )
    return with_passed_flag(row_counts).select(
        "table_name",
        col("left_count").alias("master_rows"),
        col("right_count").alias("source_rows"),
        col("failures").alias("diff_count"),
        "passed",
    )


def landing_master_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert documents from all new files into the five master tables, check row counts, and return their rows."""
    run = Run(spark, source_dir, output_dir, run_time)
    run.publish(*MASTER_LOADS, compare_row_counts)
    return union_by_name(
        run.table(master.table).read().withColumn("table_name", lit(level.name))
        for level, master in zip(NESTING_LEVELS, MASTER_LOADS, strict=True)
    ).select(
        "table_name",
        "unique_key",
        "exam_id",
        *POSITION_COLUMNS,
        "payload",
        "score",
        "load_no",
    )


def check_landing_row_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile stored master row counts with the latest documents. Only missing master tables are loaded first."""
    run = Run(spark, source_dir, output_dir)
    if missing := [
        master for master in MASTER_LOADS if not run.table(master.table).exists()
    ]:
        run.publish(*missing)
    return compare_row_counts(
        run.sources.read("exam_batches"),
        *(run.table(master.table).read() for master in MASTER_LOADS),
    )
