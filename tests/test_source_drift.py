"""What the jobs do when the files of a raw table change their types. All addresses are made up."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline

from crewledger.loads.ip_feeds import REJECTED, ip_check_load, ip_quality_load
from crewledger.loads.landing import landing_master_load
from crewledger.marts.onboarding.steps import registration_steps
from crewledger.sources.raw import (
    ColumnTypeError,
    MissingColumnsError,
    Sources,
    declared_schema,
)
from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.stored import StoredTable
from crewledger.specs import build_spec_sql
from crewledger.streaming.ip_feeds import stream_ip_quality_upsert
from crewledger.streaming.sink import write_stream_to_table
from tests.support import (
    add_source_file,
    add_file_missing_column,
    assert_matches_sql,
    rows_of,
    read_stored_table,
    write_sources,
)
from tests.test_loads import make_feed_row

INT_OVERFLOW_VALUE = 2**40


def add_retyped_file(
    source_dir: Path, table: str, records: list[dict], declared: str, found: str
) -> None:
    assert declared in SCHEMAS[table]
    add_source_file(source_dir, table, records, SCHEMAS[table].replace(declared, found))


def test_a_mart_follows_a_wider_file(spark, odd_records, tmp_path):
    narrow, wide = odd_records["process_steps"][::2], odd_records["process_steps"][1::2]
    source_dir = write_sources(tmp_path, **{**odd_records, "process_steps": narrow})
    wide = [
        {**step, "step_order": step["step_order"] + INT_OVERFLOW_VALUE} for step in wide
    ]
    add_retyped_file(
        tmp_path, "process_steps", wide, "step_order int", "step_order bigint"
    )
    assert_matches_sql(
        registration_steps(spark, source_dir),
        build_spec_sql("registration_steps"),
        source_dir,
    )


def test_declared_fields_inside_lists_widen_and_others_stay_out(spark, tmp_path):
    add_source_file(tmp_path, "contributors", [{"quiz_attempts": [{"score": 1}]}])
    attempts = [{"quiz_attempts": [{"score": INT_OVERFLOW_VALUE, "proctor": "x"}]}]
    add_retyped_file(
        tmp_path,
        "contributors",
        attempts,
        "score: int",
        "proctor: string, score: bigint",
    )
    found = (
        Sources(spark, str(tmp_path))
        .read("contributors")
        .select(inline("quiz_attempts"))
    )
    assert rows_of(found) == Counter(
        [(None, None, 1, None), (None, None, INT_OVERFLOW_VALUE, None)]
    )


@pytest.mark.parametrize(
    ("column", "declared", "found", "written", "read"),
    [
        ("user_id", "bigint", "int", 7, 7),
        ("topic", "string", "binary", "é".encode(), "é"),
        (
            "date_created",
            "timestamp_ntz",
            "timestamp",
            datetime(2024, 3, 1, tzinfo=UTC),
            datetime(2024, 3, 1),
        ),
    ],
)
def test_narrower_and_equivalent_types_are_read_as_declared(
    spark, tmp_path, column, declared, found, written, read
):
    add_retyped_file(
        tmp_path,
        "support_tickets",
        [{column: written}],
        f"{column} {declared}",
        f"{column} {found}",
    )
    tickets = Sources(spark, str(tmp_path)).read("support_tickets")
    assert (tickets.schema, tickets.first()[column]) == (
        declared_schema("support_tickets"),
        read,
    )


def test_a_clashing_type_stops_a_load_before_it_writes(spark, tmp_path, output_dir):
    source_dir = write_sources(
        tmp_path, ip_feed=[make_feed_row(1, 1, "quality", 9, quality_id=1)]
    )
    add_retyped_file(
        tmp_path,
        "ip_feed",
        [{"latitude": "north"}],
        "latitude double",
        "latitude string",
    )
    with pytest.raises(
        ColumnTypeError,
        match="latitude cannot be widened from double to hold string, .*part-0001",
    ):
        ip_quality_load(spark, source_dir, output_dir)
    assert not Path(output_dir).exists()
    intact = Sources(spark, source_dir).read_intact_columns("ip_feed")
    assert (
        set(declared_schema("ip_feed").names) - set(intact.columns),
        len(intact.collect()),
    ) == ({"latitude"}, 2)


def test_the_error_names_the_first_file_of_each_fault(spark, tmp_path):
    add_source_file(tmp_path, "support_tickets", [{}])
    for column in ("body", "topic", "body"):
        add_file_missing_column(tmp_path, "support_tickets", column)
    faults = r"part-0001.parquet \(the first of 2 such files\) lacks body; \S*part-0002.parquet lacks topic$"
    with pytest.raises(MissingColumnsError, match=faults):
        Sources(spark, str(tmp_path)).read("support_tickets")


def test_a_file_that_is_sent_again_under_its_name_is_checked_again(spark, tmp_path):
    add_source_file(tmp_path, "support_tickets", [{"ticket_id": 1}])
    sources, (file,) = Sources(spark, str(tmp_path)), tmp_path.glob("*/*.parquet")
    sources.read("support_tickets")
    before = file.parent.stat()
    pq.write_table(pq.read_table(file).drop_columns("body"), file)
    os.utime(file.parent, ns=(before.st_atime_ns, before.st_mtime_ns))
    with pytest.raises(MissingColumnsError, match="lacks body"):
        sources.read("support_tickets")


@pytest.mark.parametrize(
    ("load", "feed"),
    [
        (ip_quality_load, "quality"),
        (ip_check_load, "check"),
        (stream_ip_quality_upsert, "quality"),
    ],
)
def test_a_feed_and_its_rejects_widen_and_keep_their_rows(
    spark, tmp_path, output_dir, load, feed
):
    def delivery(number: int, day: int) -> list[dict]:
        return [
            make_feed_row(day, number, feed, day, quality_id=day),
            make_feed_row(-day, number, feed, 32),
        ]

    source_dir = write_sources(tmp_path, ip_feed=delivery(1, 1))
    load(spark, source_dir, output_dir)
    add_retyped_file(
        tmp_path,
        "ip_feed",
        delivery(INT_OVERFLOW_VALUE, 2),
        "batch_no int",
        "batch_no bigint",
    )
    load(spark, source_dir, output_dir)
    for table in (
        read_stored_table(output_dir, load.__name__),
        read_stored_table(output_dir, load.__name__, REJECTED),
    ):
        assert rows_of(table, "batch_no") == Counter([(1,), (INT_OVERFLOW_VALUE,)])


def test_the_exam_masters_widen_and_keep_their_rows(spark, tmp_path, output_dir):
    source_dir = write_sources(
        tmp_path, exam_batches=[{"exam_id": 1, "load_no": 1, "raters": ["a", "b"]}]
    )
    landing_master_load(spark, source_dir, output_dir)
    changed = [{"exam_id": 1, "load_no": INT_OVERFLOW_VALUE, "raters": ["c"]}]
    add_retyped_file(tmp_path, "exam_batches", changed, "load_no int", "load_no bigint")
    assert rows_of(
        landing_master_load(spark, source_dir, output_dir),
        "table_name",
        "payload",
        "load_no",
    ) == Counter(
        [
            ("exam", None, INT_OVERFLOW_VALUE),
            ("rater", "c", INT_OVERFLOW_VALUE),
            ("rater", "b", 1),
        ]
    )


def test_a_wider_file_stops_a_running_stream_and_the_next_start_takes_it(
    spark, tmp_path, output_dir
):
    def append(table: StoredTable, rows, number: int) -> None:
        table.append(rows, number, widen=True)

    add_source_file(tmp_path, "process_steps", [{"step_order": 1}])
    sources = Sources(spark, str(tmp_path))
    table = StoredTable(spark, output_dir)
    write_stream_to_table(table, running := sources.stream("process_steps"), append)
    add_retyped_file(
        tmp_path,
        "process_steps",
        [{"step_order": INT_OVERFLOW_VALUE}],
        "step_order int",
        "step_order bigint",
    )
    with pytest.raises(Exception, match="step_order"):
        write_stream_to_table(table, running, append)
    restarted = write_stream_to_table(table, sources.stream("process_steps"), append)
    assert rows_of(restarted, "step_order") == Counter([(1,), (INT_OVERFLOW_VALUE,)])
