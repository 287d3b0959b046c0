from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, inline, lit, regexp_extract, transform, xxhash64

from crewledger.operators.merges import add_up, incoming_wins, keep_latest_by
from crewledger.plans.model import upsert_writer
from crewledger.sources.files import Journal
from crewledger.sources.ranges import KeyRanges
from crewledger.sources.raw import MissingColumnsError, Sources
from crewledger.sources.scratch import materialize, get_shared_dir
from crewledger.sources.stored import StoredTable
from tests.support import add_source_file, add_file_missing_column, rows_of, unreadable


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table 100%"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "key int, version int"
    ).coalesce(1)


def test_read_fails_on_missing_column_nested_field_or_table(
    spark, sample_dir, tmp_path
):
    invoices_df = Sources(spark, sample_dir).read("invoices")
    events = transform("invoice_events", lambda event: event.dropFields("event_type"))
    invoices_df.drop("end_date").withColumn("invoice_events", events).write.parquet(
        str(tmp_path / "invoices.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="end_date, invoice_events.event_type"
    ):
        Sources(spark, str(tmp_path)).read("invoices")
    with pytest.raises(FileNotFoundError, match="projects"):
        Sources(spark, str(tmp_path)).read("projects")


@pytest.mark.parametrize("faulty", [0, 1, 2])
def test_read_fails_if_any_file_is_missing_a_column(spark, tmp_path, faulty):
    source_dir = tmp_path / "raw tables 100%"
    for file_index in range(3):
        if file_index == faulty:
            add_file_missing_column(source_dir, "invoice_lines", "work_end")
        else:
            add_source_file(source_dir, "invoice_lines", [{"line_id": file_index}])
            if file_index < faulty:
                Sources(spark, str(source_dir)).read("invoice_lines")
    with pytest.raises(MissingColumnsError, match="lacks work_end"):
        Sources(spark, str(source_dir)).read("invoice_lines")
    assert (
        "work_end"
        not in Sources(spark, str(source_dir))
        .read_intact_columns("invoice_lines")
        .columns
    )


def test_remote_files_are_validated_in_a_single_query(spark, tmp_path, remote_dir):
    for invoice_id in range(30):
        add_source_file(tmp_path, "invoices", [{"invoice_id": invoice_id}])
    add_file_missing_column(tmp_path, "invoices", "end_date")
    spark.sparkContext.addJobTag("footers")
    with pytest.raises(MissingColumnsError, match="lacks end_date"):
        Sources(spark, remote_dir).read("invoices")
    spark.sparkContext.removeJobTag("footers")
    assert (
        1
        <= len(spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag("footers"))
        <= 2
    )


@pytest.mark.parametrize(
    ("narrow", "wide", "both", "values"),
    [
        ("int", "bigint", "bigint", [-1, 2**40]),
        ("smallint", "float", "double", [7, 0.5]),
        ("int", "decimal(4,2)", "decimal(12,2)", [2**31 - 1, Decimal("0.25")]),
        (
            "decimal(6,1)",
            "decimal(4,3)",
            "decimal(8,3)",
            [Decimal("99999.9"), Decimal("0.001")],
        ),
        ("array<int>", "array<bigint>", "array<bigint>", [[1, None], [2**40]]),
    ],
)
def test_schema_merge_widens_to_a_common_type(
    spark, tmp_path, narrow, wide, both, values
):
    add_source_file(
        tmp_path, "notes", [{"id": 0, "value": values[0]}], f"id int, value {narrow}"
    )
    add_source_file(
        tmp_path,
        "notes",
        [{"id": 1, "VALUE": values[1], "extra": "x"}],
        f"extra string, VALUE {wide}, id int",
    )
    notes_df = Sources(spark, str(tmp_path)).read_as_found("notes")
    assert notes_df.dtypes == [("id", "int"), ("value", both), ("extra", "string")]
    assert sorted(notes_df.collect()) == [(0, values[0], None), (1, values[1], "x")]
    with pytest.raises(MissingColumnsError, match="lacks extra"):
        Sources(spark, str(tmp_path)).read_as_found("notes", ["id", "extra"])


def test_nested_fields_widen_only_when_lossless(spark, tmp_path):
    add_source_file(
        tmp_path, "notes", [{"parts": [{"n": 1}]}], "parts array<struct<n int>>"
    )
    add_source_file(
        tmp_path,
        "notes",
        [{"parts": [{"n": 2**60, "by": "a"}]}],
        "parts array<struct<by string, n bigint>>",
    )
    parts_df = (
        Sources(spark, str(tmp_path)).read_as_found("notes").select(inline("parts"))
    )
    assert rows_of(parts_df) == Counter([(1, None), (2**60, "a")])
    add_source_file(
        tmp_path, "notes", [{"parts": [{"n": 0.5}]}], "parts array<struct<n double>>"
    )
    with pytest.raises(
        ValueError, match="parts.n cannot be widened from bigint to hold double"
    ):
        Sources(spark, str(tmp_path)).read_as_found("notes")


def test_partition_column_is_read_from_directory_names(spark, sample_dir, tmp_path):
    feed_df = Sources(spark, sample_dir).read("ip_feed")
    feed_df.write.parquet(str(tmp_path / "ip_feed.parquet"), partitionBy="batch_no")
    for read in (Sources.read, Sources.read_as_found):
        assert rows_of(
            read(Sources(spark, str(tmp_path)), "ip_feed"), "batch_no"
        ) == rows_of(feed_df, "batch_no")


def test_tables_are_found_by_pattern(spark, tmp_path):
    for name in ("Invoices", "invoice_lines", "invoices_BACKUP", "old_invoices"):
        spark.range(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert set(
        Sources(spark, str(tmp_path)).matching("INVOICE%", exclude="%backup")
    ) == {"invoices", "invoice_lines"}


def test_materialize_writes_to_shared_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = Journal(spark, str(tmp_path))
    commit_log.add({"by": "first"}, number=1)
    with pytest.raises(FileExistsError):
        commit_log.add({"by": "second"}, number=1)
    assert commit_log.last() == {"by": "first"}


def test_reader_keeps_its_snapshot_after_replace(table, rows):
    table.replace(rows((1, 1)))
    snapshot_df = table.read()
    table.replace(rows((2, 2)))
    assert (rows_of(snapshot_df), rows_of(table.read())) == (
        Counter([(1, 1)]),
        Counter([(2, 2)]),
    )


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.append, upsert_writer("key")]
)
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows((1, 1)))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stop'), 2) AS version"
    )
    with pytest.raises(Exception, match="stop"):
        write(table, failing_df)
    assert rows_of(table.read()) == Counter([(1, 1)])


def make_versioned_df(spark, first_id: int, last_id: int, key_expr: str = "id"):
    return spark.range(first_id, last_id + 1).selectExpr(
        f"{key_expr} AS key", f"{last_id} AS version"
    )


def partition_sizes(table: StoredTable) -> list[int]:
    partition_no = regexp_extract("_metadata.file_path", "partition_no=([^/]+)", 1)
    return sorted(rows_of(table.read(), partition_no).values())


def test_upsert_does_not_read_or_rewrite_unaffected_key_ranges(spark, table):
    ranges = KeyRanges("key", max_rows=200)
    table.upsert(make_versioned_df(spark, 0, 999, "nullif(id, 0)"), ["key"], ranges)
    unaffected_files_df = (
        table.read().filter("key BETWEEN 150 AND 850").select("_metadata.file_path")
    )
    with unreadable(file for (file,) in rows_of(unaffected_files_df)):
        table.upsert(make_versioned_df(spark, 990, 1499), ["key"], ranges)
        table.upsert(make_versioned_df(spark, -5, 5, "nullif(id, 0)"), ["key"], ranges)
    assert rows_of(table.read()) == Counter(
        (key or None, 5 if key <= 5 else 999 if key < 990 else 1499)
        for key in range(-5, 1500)
    )


@pytest.mark.parametrize(
    "key", ["id", "xxhash64(id)", "if(id % 3 = 0, id, id * id * id * id)"]
)
def test_range_partitions_are_balanced_for_dense_and_sparse_keys(spark, table, key):
    for first_id, last_id in ((0, 299), (200, 4999), (5000, 5199), (4000, 11_999)):
        table.upsert(
            make_versioned_df(spark, first_id, last_id, key),
            ["key"],
            KeyRanges("key", max_rows=1000),
        )
    sizes = partition_sizes(table)
    assert (sum(sizes), table.read().select("key").distinct().count()) == (
        12_000,
        12_000,
    )
    assert 300 <= sizes[0] <= sizes[-1] <= 1000


def test_expression_range_partitions_split_as_they_grow(spark, table):
    for last_id in (299, 999, 999):
        table.upsert(
            make_versioned_df(spark, 0, last_id),
            ["key"],
            KeyRanges(xxhash64("key"), max_rows=100),
        )
    sizes = partition_sizes(table)
    assert sum(sizes) == 1000 and sizes[-1] <= 100


def test_hot_key_stays_in_one_partition_while_other_ranges_split(spark, table):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 1500, id) AS key", "id")
    for _ in range(2):
        table.upsert(skewed_df, ["key", "id"], KeyRanges("key", max_rows=400))
    *other_sizes, hot_size = partition_sizes(table)
    assert rows_of(table.read()) == rows_of(skewed_df)
    assert max(other_sizes) <= 400 and hot_size <= 1400


def test_table_is_repartitioned_when_partition_spec_changes(spark, table):
    key = col("key")
    layouts = {
        99: key % 3,
        9: KeyRanges("key", max_rows=40),
        4: KeyRanges(-key, max_rows=40),
        2: key % 2,
        1: -key % 5,
    }
    for last_id, partition_spec in layouts.items():
        table.upsert(make_versioned_df(spark, 0, last_id), ["key"], partition_spec)
        assert partition_sizes(table)[-1] <= 50
    assert rows_of(table.read(), "version") == {
        (99,): 90,
        (9,): 5,
        (4,): 2,
        (2,): 1,
        (1,): 2,
    }


@pytest.mark.parametrize(
    ("merge", "versions"),
    [(incoming_wins, [4, 6]), (keep_latest_by("version"), [5, 6]), (add_up, [9, 11])],
)
def test_upsert_merges_rows_with_equal_keys(table, rows, merge, versions):
    table.upsert(rows((0, 1), (1, 5), (2, 5)), ["key"], col("key") % 2, merge)
    table.upsert(rows((1, 4), (2, 6), (3, 1)), ["key"], col("key") % 2, merge)
    assert rows_of(table.read()) == Counter(enumerate([1, *versions, 1]))


def test_replayed_batch_is_ignored(table, rows):
    table.append(rows((1, 1)), delivery=0)
    table.append(rows((2, 1)), delivery=1)
    table.append(rows((2, 1)), delivery=1)
    table.upsert(rows((1, 9)), ["key"], KeyRanges("key"), delivery=0)
    assert rows_of(table.read()) == Counter([(1, 1), (2, 1)])
    table.upsert(rows((1, 9)), ["key"], KeyRanges("key"), delivery=2)
    assert rows_of(table.read()) == Counter([(1, 9), (2, 1)])


def test_append_metadata_stays_compact_and_stores_high_water_mark(table, rows):
    for version in (1, 7, 3, None):
        table.append(rows((1, version)), mark="version")
    assert table.version().writes == [[1, 4]]
    with unreadable(table.read().inputFiles()):
        assert table.high_water_mark("version") == 7


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows((1, 2)))
    table.append(rows((3, 4)).select("version", "key"))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows((5, 6)).withColumn("version", lit("text")))
    assert rows_of(table.read()) == Counter([(1, 2), (3, 4)])


def test_unrelated_files_in_table_dir_are_preserved(table, rows):
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 1)))
    table.replace(rows())
    assert table.read().isEmpty()
    assert unrelated_file.read_text() == "keep me"
