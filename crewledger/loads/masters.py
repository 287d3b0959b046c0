"""Master copies of arbitrary source tables, with all their columns, maintained by upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, xxhash64
from pyspark.sql.types import IntegralType

from crewledger.functions.dates import timestamp_ago, add_interval
from crewledger.functions.text import surrogate_key
from crewledger.operators.dedupe import top_n_per_key
from crewledger.operators.union import union_tables
from crewledger.plans.concurrency import run_dag
from crewledger.plans.run import CHECK_REPORT, Run
from crewledger.quality.comparisons import equal_row_count
from crewledger.quality.report import with_passed_flag
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.stored import StoredTable
from crewledger.vocabulary import DEFAULT_RUN_TIME

LOOKBACK_DAYS = 10


@dataclass(frozen=True)
class SourceTable:
    """A source table to replicate, with its primary key columns and optional last-modified column."""

    name: str
    keys: tuple[str, ...]
    changed_at: str | None = None

    def master(self, run: Run) -> StoredTable:
        return run.table(f"{self.name}_master")


DEFAULT_TABLES = (
    SourceTable("status_changes", ("change_id",), "date_created"),
    SourceTable("process_steps", ("process_id", "step_id"), "date_updated"),
    SourceTable("invoice_lines", ("line_id",)),
)


def load_masters(
    run: Run,
    sources: Mapping[SourceTable, DataFrame],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert each source into its master, and return the master row count and source key count per ``table_name``.

    Rows that changed more than ``lookback_days`` before the master's high-water mark are skipped; rows without a
    change timestamp are always loaded. Stored rows get a hashed ``unique_key``, and ``stamped_at`` is set to the run
    time minus the lookback. A master's schema evolves with new columns and wider types, and nothing is ever deleted.
    """

    def load_table(table: SourceTable) -> None:
        master = table.master(run)
        source_df = sources[table]
        _validate_key_types(table, master, source_df)
        order_by = (
            [desc_nulls_last(table.changed_at)] if table.changed_at else table.keys
        )
        metadata_columns = {
            "unique_key": surrogate_key(*table.keys),
            "stamped_at": timestamp_ago(run.run_time, lookback_days, "day"),
        }
        updates = top_n_per_key(
            source_df.filter(
                _is_within_lookback(table, master, source_df, lookback_days)
            ),
            table.keys,
            order_by,
        )
        master.upsert(
            updates.withColumns(metadata_columns),
            table.keys,
            _choose_partitioning(table, source_df),
            mark=table.changed_at,
            widen=True,
        )
        row_counts = equal_row_count(
            master.read(), source_df.select(*table.keys).distinct()
        )
        master.companion(CHECK_REPORT).replace(
            with_passed_flag(row_counts.toDF("master_rows", "source_keys", "failures"))
        )

    run_dag(run.spark, dict.fromkeys(sources, ()), load_table)
    reports = {
        table.name: table.master(run).companion(CHECK_REPORT).read()
        for table in sources
    }
    return union_tables(reports, source_column="table_name")


def _is_within_lookback(
    table: SourceTable, master: StoredTable, source_df: DataFrame, lookback_days: int
) -> Column:
    watermark = master.high_water_mark(table.changed_at) if table.changed_at else None
    if watermark is None:
        return lit(True)
    changed_at = col(table.changed_at)
    has_timezone = dict(source_df.dtypes)[table.changed_at] == "timestamp"
    cutoff = add_interval(
        lit(watermark if has_timezone else str(watermark)), -lookback_days, "day"
    )
    return changed_at.isNull() | (changed_at >= cutoff)


def _validate_key_types(
    table: SourceTable, master: StoredTable, source_df: DataFrame
) -> None:
    """Reject key type changes except between integral types, whose identical string form preserves ``unique_key``."""
    stored_schema = master.read().schema if master.exists() else source_df.schema
    for key in table.keys:
        old_type = stored_schema[key].dataType
        new_type = source_df.schema[key].dataType
        if old_type != new_type and not (
            isinstance(old_type, IntegralType) and isinstance(new_type, IntegralType)
        ):
            raise ValueError(
                f"The key {key} of {table.name} is {new_type.simpleString()}, but was {old_type.simpleString()}"
            )


def _choose_partitioning(table: SourceTable, source_df: DataFrame) -> KeyRanges:
    is_integral = isinstance(source_df.schema[table.keys[0]].dataType, IntegralType)
    return KeyRanges(
        table.keys[0] if is_integral else xxhash64(surrogate_key(*table.keys))
    )


def master_table_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    tables: Sequence[SourceTable] = DEFAULT_TABLES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert the given source tables, with their current schemas, into master tables, and check the row counts."""
    run = Run(spark, source_dir, output_dir, run_time)
    return load_masters(
        run,
        {table: run.sources.read_as_found(table.name) for table in tables},
        lookback_days,
    )
