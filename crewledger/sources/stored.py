"""Versioned result tables on plain Parquet, with atomic commits.

Every write goes to a new directory named after its write ID. It becomes visible when a version record is added to the
table's commit log, so readers see the version either before or after a write, and a failed job leaves the previous
version intact. Files are never overwritten or deleted. A table supports one writer at a time.
"""

import posixpath
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from crewledger.operators.merges import Merge, incoming_wins
from crewledger.sources.files import Folder, Journal
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.scratch import materialize
from crewledger.sources.widening import widened

PARTITION_COLUMN = "partition_no"
WATERMARK_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "int": int,
    "bigint": int,
}

Partitioning = Column | KeyRanges


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    Attributes:
        writes: the write IDs of a replaced or appended table, as inclusive ``[first, last]`` ranges.
        partitions: for an upserted table, the ID of the write that holds each partition.
        layout: a description of the partitioning scheme.
        ranges: for a range-partitioned table, each range's lower bound and approximate maximum row count.
        delivery: the ID of the last committed batch.
        marks: the high-water mark (greatest value ever written) of each tracked column, as a string.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    last_write: int = 0
    writes: list[list[int]] = field(default_factory=list)
    partitions: dict[str, int] = field(default_factory=dict)
    layout: str | None = None
    ranges: dict[str, int] = field(default_factory=dict)
    delivery: int | None = None
    marks: dict[str, str] = field(default_factory=dict)

    def contains(self, delivery: int | None) -> bool:
        return (
            delivery is not None
            and self.delivery is not None
            and delivery <= self.delivery
        )


class StoredTable:
    """A versioned result table in its own directory.

    ``append`` and ``upsert`` take an optional increasing batch ID, ``delivery``, and skip batches that are already
    committed, which makes micro-batch replays idempotent. With ``mark``, they store that column's high-water
    mark in the version record. ``widen`` enables schema evolution (new columns and wider types); otherwise the
    incoming schema must match the table's.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._journal = Journal(spark, posixpath.join(self.path, "versions"))
        self._data = Folder(spark, posixpath.join(self.path, "data"))

    def companion(self, name: str) -> "StoredTable":
        """Return an auxiliary table stored under this one, such as its rejected rows or data quality report."""
        return StoredTable(self.spark, posixpath.join(self.path, name))

    def version(self) -> TableVersion:
        return TableVersion(**(self._journal.last() or {}))

    def exists(self) -> bool:
        return len(self._journal) > 0

    def read(self, changed_after: int = 0) -> DataFrame:
        """Read the current version, skipping partitions not modified after write ID ``changed_after``.

        Later writes do not affect the returned DataFrame.
        """
        current = self.version()
        return self._scan(
            current,
            [
                name
                for name, write_id in current.partitions.items()
                if write_id > changed_after
            ],
        )

    def read_partitions_of(
        self, rows: DataFrame, partitioning: Partitioning
    ) -> DataFrame:
        """Read the existing partitions that ``rows`` map to."""
        current = self.version()
        return self._scan(
            current,
            _affected_partitions(
                current, partitioning, _rows_per_partition(rows, partitioning, current)
            ),
        )

    def high_water_mark(self, column: str) -> Any:
        """Return a column's maximum, from the version record if tracked there, or None if there are no values."""
        current = self.version()
        if column in current.marks:
            column_type = StructType.fromJson(current.schema)[
                column
            ].dataType.simpleString()
            return WATERMARK_PARSERS[column_type](current.marks[column])
        return self.read().agg(F.max(column)).first()[0] if current.schema else None

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's entire contents with ``rows``."""
        current = self.version()
        write_id = self._write(current, rows)
        self._commit(
            TableVersion(
                current.number,
                rows.schema.jsonValue(),
                write_id,
                [[write_id, write_id]],
            )
        )

    def append(
        self,
        rows: DataFrame,
        delivery: int | None = None,
        mark: str | None = None,
        *,
        widen: bool = False,
    ) -> None:
        current = self.version()
        if current.contains(delivery):
            return
        rows = self._conform(rows, current, widen)
        write_id = self._write(current, rows)
        is_contiguous = current.writes and current.writes[-1][1] == write_id - 1
        writes = (
            [*current.writes[:-1], [current.writes[-1][0], write_id]]
            if is_contiguous
            else [*current.writes, [write_id] * 2]
        )
        self._commit(
            replace(self._after(current, write_id, rows, delivery, mark), writes=writes)
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning,
        merge: Merge = incoming_wins,
        delivery: int | None = None,
        *,
        mark: str | None = None,
        widen: bool = False,
    ) -> None:
        """Upsert ``rows`` on ``keys``. Incoming rows replace matching rows unless ``merge`` specifies another strategy.

        ``partitioning`` must derive from the keys: an integer expression, or ranges of one. Only affected partitions
        are read and rewritten, unless the partitioning has changed since the last upsert, which forces a full rewrite.
        """
        current, is_range_partitioned = self.version(), isinstance(
            partitioning, KeyRanges
        )
        if current.contains(delivery):
            return
        rows = self._conform(rows, current, widen)
        has_existing_data = bool(current.partitions or current.writes)
        if has_existing_data or is_range_partitioned:
            rows = materialize(rows, "incoming")
        if current.layout != _describe_partitioning(partitioning):
            current = replace(current, ranges={})
        incoming_counts = (
            _rows_per_partition(rows, partitioning, current)
            if has_existing_data or is_range_partitioned
            else Counter()
        )
        if (
            affected := _affected_partitions(current, partitioning, incoming_counts)
        ) or current.writes:
            existing_df = self._scan(
                replace(current, schema=rows.schema.jsonValue()), affected
            )
            rows = merge(existing_df, rows, keys).to(rows.schema)

        ranges = (
            dict(incoming_counts + Counter(current.ranges))
            if is_range_partitioned
            else {}
        )
        sizes_unknown = has_existing_data and not current.ranges
        if is_range_partitioned and (
            sizes_unknown
            or any(ranges[name] > partitioning.max_rows for name in incoming_counts)
        ):
            ranges |= partitioning.split(rows, ranges, table_rows=sum(ranges.values()))
        partitioned_df = rows.withColumn(
            PARTITION_COLUMN, _partition_name(partitioning, ranges)
        ).hint("rebalance", PARTITION_COLUMN)
        write_id = self._write(current, partitioned_df, PARTITION_COLUMN)

        entries = Folder(self.spark, self._data.join(str(write_id))).names()
        written = {
            name.partition("=")[2]: write_id
            for name in entries
            if name.startswith(PARTITION_COLUMN)
        }
        unchanged = {
            name: old_write_id
            for name, old_write_id in current.partitions.items()
            if name not in affected
        }
        new_version = self._after(current, write_id, rows, delivery, mark)
        self._commit(
            replace(
                new_version,
                writes=[],
                partitions=unchanged | written,
                layout=_describe_partitioning(partitioning),
                ranges=ranges,
            )
        )

    def _conform(
        self, rows: DataFrame, current: TableVersion, widen: bool
    ) -> DataFrame:
        if current.schema is None:
            return rows
        table_schema = StructType.fromJson(current.schema)
        if widen:
            return rows.to(widened(table_schema, rows.schema))
        expected_types = {
            column.name: column.dataType.simpleString() for column in table_schema
        }
        if expected_types != dict(rows.dtypes):
            raise ValueError(
                f"{self.path} has the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_types)

    def _scan(self, version: TableVersion, partitions: Iterable[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        data_dirs = [
            str(write_id)
            for first, last in version.writes
            for write_id in range(first, last + 1)
        ]
        data_dirs += [
            f"{version.partitions[n]}/{PARTITION_COLUMN}={n}"
            for n in partitions
            if n in version.partitions
        ]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *map(self._data.join, data_dirs)
        )

    def _write(
        self, current: TableVersion, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Write to the next unused directory, skipping any orphaned by failed jobs, and return the write ID."""
        write_id = next(
            number
            for number in count(current.last_write + 1)
            if not self._data.has(str(number))
        )
        rows.write.parquet(self._data.join(str(write_id)), partitionBy=partition_by)
        return write_id

    def _after(
        self,
        current: TableVersion,
        write_id: int,
        rows: DataFrame,
        delivery: int | None,
        mark: str | None,
    ) -> TableVersion:
        """Return ``current`` with the schema, write ID, batch ID and high-water mark updated for an incremental write."""
        marks = {}
        if parse := WATERMARK_PARSERS.get(dict(rows.dtypes).get(mark)):
            written_df = self.spark.read.schema(rows.schema).parquet(
                self._data.join(str(write_id))
            )
            values = {
                self.high_water_mark(mark),
                written_df.agg(F.max(mark)).first()[0],
            } - {None}
            # Reparse both values, because the previous high-water mark may have a narrower type.
            marks = (
                {mark: str(max(parse(str(value)) for value in values))}
                if values
                else {}
            )
        delivery = current.delivery if delivery is None else delivery
        return replace(
            current,
            schema=rows.schema.jsonValue(),
            last_write=write_id,
            delivery=delivery,
            marks=marks,
        )

    def _commit(self, version: TableVersion) -> None:
        self._journal.add(
            asdict(replace(version, number=version.number + 1)), version.number + 1
        )


def _partition_name(partitioning: Partitioning, ranges: Iterable[str]) -> Column:
    partition_id = (
        partitioning.start_of_range(ranges)
        if isinstance(partitioning, KeyRanges)
        else partitioning.cast("bigint")
    )
    return coalesce(partition_id.cast("string"), lit("none"))


def _rows_per_partition(
    rows: DataFrame, partitioning: Partitioning, version: TableVersion
) -> Counter[str]:
    return Counter(
        dict(
            rows.groupBy(_partition_name(partitioning, version.ranges))
            .count()
            .collect()
        )
    )


def _describe_partitioning(partitioning: Partitioning) -> str:
    return (
        f"ranges of {partitioning.key}"
        if isinstance(partitioning, KeyRanges)
        else str(partitioning)
    )


def _affected_partitions(
    version: TableVersion, partitioning: Partitioning, names: Iterable[str]
) -> set[str]:
    """Return the existing partitions among ``names``, or all existing partitions if the partitioning has changed."""
    existing = set(version.partitions)
    return (
        existing.intersection(names)
        if version.layout == _describe_partitioning(partitioning)
        else existing
    )
