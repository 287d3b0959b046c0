"""Helpers for building small raw tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from pathlib import Path
from typing import Any
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.scratch import new_scratch_path
from crewledger.sources.stored import StoredTable

Record = Mapping[str, Any]

TICK = timedelta(microseconds=1)
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build records from space-separated column names and tuples. Omitted trailing values are treated as null."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def add_source_file(
    source_dir: Path, table: str, records: Iterable[Record], schema: str | None = None
) -> None:
    """Append a Parquet file to a raw table. Columns missing from a record are written as null."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema or SCHEMAS[table]))
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def add_file_missing_column(source_dir: Path, table: str, column: str) -> None:
    """Append a single-row file that lacks a column of the declared schema."""
    add_source_file(source_dir, table, [{}])
    latest_file = max((source_dir / f"{table}.parquet").iterdir())
    pq.write_table(pq.read_table(latest_file).drop_columns(column), latest_file)


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the row data in test-owned Parquet files, preserving their footers, sizes and timestamps."""

    def overwrite(path: Path, content: bytes) -> None:
        file_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    original_contents = {
        (path := Path(unquote(urlparse(file).path))): path.read_bytes()
        for file in files
    }
    assert original_contents
    for path, content in original_contents.items():
        footer_size = pq.read_metadata(path).serialized_size + len(b"sizePAR1")
        overwrite(path, content[-footer_size:].rjust(len(content), b"\0"))
    yield
    for path, content in original_contents.items():
        overwrite(path, content)


def write_sources(source_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every raw table, leaving those not provided empty."""
    for table in SCHEMAS:
        add_source_file(source_dir, table, tables.get(table, ()))
    return str(source_dir)


def read_stored_table(output_dir: str, *path_parts: str) -> DataFrame:
    """Read a stored table or one of its companion tables."""
    return StoredTable(SparkSession.active(), str(Path(output_dir, *path_parts))).read()


@contextmanager
def stopping_at(
    table_name: str, commit: int = 1, just_after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or just after a table's nth commit, and assert that the block raises it."""
    original_commit = StoredTable._commit
    commit_counter = count(1)

    def commit_or_fail(table: StoredTable, *args: Any) -> None:
        should_fail = (
            Path(table.path).name == table_name and next(commit_counter) == commit
        )
        if just_after or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "_commit", commit_or_fail)
        yield


def rows_of(frame: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in frame.select(*(columns or ["*"])).collect())


def measure_rows_written(func: Callable[[], Any]) -> tuple[Any, int]:
    """Call ``func`` and return its result and the number of rows it wrote to new scratch directories."""
    scratch_root = Path(
        urlparse(new_scratch_path(SparkSession.active(), "unused")).path
    ).parent
    existing_dirs = set(scratch_root.glob("*"))
    result = func()
    files = (
        file
        for new_dir in set(scratch_root.glob("*")) - existing_dirs
        for file in new_dir.rglob("*.parquet")
    )
    return result, sum(pq.read_metadata(file).num_rows for file in files)


def capture_write_plans(func: Callable[[], Any]) -> dict[str, str]:
    """Call ``func`` and return the initial physical plan of each Parquet write, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_plan_and_write(
        writer: DataFrameWriter, path: str, **options: Any
    ) -> None:
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        func()
    return plans


def run_sql(query: str, source_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            files = str(path / "*.parquet" if path.is_dir() else path)
            conn.read_parquet(files, union_by_name=True).create_view(path.stem)
        result = conn.sql(query)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(frame: DataFrame, query: str, source_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query. Floats use a tolerance because summation order varies."""
    columns, expected = run_sql(query, source_dir)
    assert frame.dtypes == columns, f"{frame.dtypes} != {columns}"
    actual = [tuple(row) for row in frame.collect()]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _sort_key(row: Sequence[Any]) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
        for value in floats
    ]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def simulate_shuffle_loss(spark, java_rdd) -> None:
    """Simulate executor loss by unregistering half of the map outputs of each shuffle in an RDD's lineage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    location = spark_env.blockManager().shuffleServerId()
    for dependency in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        java_rdd.dependencies()
    ):
        if dependency.getClass().getSimpleName() == "ShuffleDependency":
            shuffle_id = dependency.shuffleId()
            num_tasks = dependency.rdd().getNumPartitions()
            for map_index in range(0, num_tasks, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, location)
            assert tracker.getNumAvailableOutputs(shuffle_id) == num_tasks // 2
        simulate_shuffle_loss(spark, dependency.rdd())
