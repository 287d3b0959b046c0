"""Tests for incremental loads across reruns and interruptions. All addresses and emails are synthetic."""

import os
import re
from collections import Counter
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.loads.access import last_access_load
from crewledger.loads.copies import source_snapshot_copy, status_backfill_by_period
from crewledger.loads.headcount import active_headcount_hourly
from crewledger.loads.ip_feeds import REJECTED, ip_check_load, ip_quality_load
from crewledger.loads.landing import check_landing_row_counts, landing_master_load
from crewledger.loads.periods import PERIOD_REPORT_TABLE, Periods, insert_by_period
from crewledger.marts.dimensions.contributors import employee_dim_load
from crewledger.plans.run import CHECK_REPORT
from crewledger.sources.raw import Sources
from crewledger.sources.stored import StoredTable
from crewledger.specs import build_spec_sql
from tests.support import (
    add_source_file,
    assert_matches_sql,
    capture_write_plans,
    rows_of,
    stopping_at,
    read_stored_table,
    unreadable,
    write_sources,
)


def make_feed_row(
    arrival_id: int, batch_no: int, feed_name: str, day: int, **overrides
) -> dict:
    timestamp = f"2024/05/{day:02d} 00:00:00.000000"
    defaults = {
        "created_at": timestamp,
        "login_at": timestamp,
        "ip_address": "192.0.2.1",
        "login_id": 1,
        "user_id": 1,
    }
    return {
        "arrival_id": arrival_id,
        "batch_no": batch_no,
        "feed_name": feed_name,
        **defaults,
        **overrides,
    }


def test_ip_quality_load_upserts_corrections_and_rejects_invalid_rows(
    spark, tmp_path, output_dir
):
    first_batch = [
        make_feed_row(n, 1, "quality", 9, quality_id=n, isp="first") for n in (1, 2)
    ]
    source_dir = write_sources(tmp_path, ip_feed=first_batch)
    ip_quality_load(spark, source_dir, output_dir)
    second_batch = [
        make_feed_row(3, 2, "quality", 1, quality_id=1, isp="corrected"),
        make_feed_row(4, 2, "quality", 32, quality_id=2, isp="broken"),
        make_feed_row(5, 2, "quality", 1, quality_id=None),
    ]
    add_source_file(tmp_path, "ip_feed", second_batch)
    for _ in range(2):
        result_df = ip_quality_load(spark, source_dir, output_dir)
        assert rows_of(result_df, "quality_id", "isp") == Counter(
            [(1, "corrected"), (2, "first")]
        )
    assert rows_of(
        read_stored_table(output_dir, "ip_quality_load", REJECTED),
        "arrival_id",
        "reject_reason",
    ) == Counter([(4, "created_at is not a valid time"), (5, "quality_id is missing")])
    assert rows_of(
        read_stored_table(output_dir, "ip_quality_load", CHECK_REPORT), "passed"
    ) == {(True,): 2}


@pytest.mark.parametrize(
    ("load", "source", "delivery", "late_in"),
    [
        (ip_quality_load, "ip_feed", "batch_no", 7),
        (ip_quality_load, "ip_feed", "batch_no", 1),
        (landing_master_load, "exam_batches", "load_no", 5),
        (landing_master_load, "exam_batches", "load_no", 1),
    ],
)
def test_loads_late_arriving_file_for_processed_batch(
    spark, odd_records, odd_dir, tmp_path, output_dir, load, source, delivery, late_in
):
    late_rows = [row for row in odd_records[source] if row[delivery] == late_in][::2]
    source_dir = write_sources(
        tmp_path,
        **{source: [row for row in odd_records[source] if row not in late_rows]},
    )
    load(spark, source_dir, output_dir)
    add_source_file(tmp_path, source, late_rows)
    assert_matches_sql(
        load(spark, source_dir, output_dir), build_spec_sql(load.__name__), odd_dir
    )
    if source == "ip_feed":
        rejects_sql = f"SELECT arrival_id FROM ({build_spec_sql('ip_feed_rejects')}) WHERE feed_name = 'quality'"
        assert_matches_sql(
            read_stored_table(output_dir, "ip_quality_load", REJECTED).select(
                "arrival_id"
            ),
            rejects_sql,
            odd_dir,
        )


@pytest.mark.parametrize(
    ("load", "source"),
    [
        (ip_quality_load, "ip_feed"),
        (ip_check_load, "ip_feed"),
        (landing_master_load, "exam_batches"),
    ],
)
def test_rerun_without_new_files_reads_and_writes_no_rows(
    spark, odd_records, tmp_path, output_dir, load, source
):
    source_dir = write_sources(tmp_path, **{source: odd_records[source][:20]})
    files = load(spark, source_dir, output_dir).inputFiles()
    with unreadable([*files, *Sources(spark, source_dir).read(source).inputFiles()]):
        assert set(load(spark, source_dir, output_dir).inputFiles()) == set(files)


def test_reads_only_new_and_modified_files_even_if_backdated(
    spark, tmp_path, output_dir
):
    def load_isps() -> set[str]:
        return {
            row.isp for row in ip_quality_load(spark, source_dir, output_dir).collect()
        }

    source_dir = write_sources(
        tmp_path, ip_feed=[make_feed_row(1, 1, "quality", 9, quality_id=1, isp="first")]
    )
    assert load_isps() == {"first"}
    with unreadable(Sources(spark, source_dir).read("ip_feed").inputFiles()):
        add_source_file(
            tmp_path,
            "ip_feed",
            [make_feed_row(2, 1, "quality", 9, quality_id=2, isp="late")],
        )
        late_file = max((tmp_path / "ip_feed.parquet").iterdir())
        os.utime(late_file, (1, 1))
        assert load_isps() == {"first", "late"}
        corrected_rows = [
            make_feed_row(3, 2, "quality", 9, quality_id=2, isp="corrected")
        ]
        pq.write_table(
            pa.Table.from_pylist(corrected_rows, pq.read_schema(late_file)), late_file
        )
        assert load_isps() == {"first", "corrected"}


def test_skips_loaded_file_with_mtime_between_new_files(spark, tmp_path, output_dir):
    def add_feed_file(row_id: int, modified_at: int) -> None:
        add_source_file(
            tmp_path,
            "ip_feed",
            [make_feed_row(row_id, 1, "quality", 9, quality_id=row_id)],
        )
        os.utime(
            max((tmp_path / "ip_feed.parquet").iterdir()), (modified_at, modified_at)
        )

    add_feed_file(1, 2000)
    ip_quality_load(spark, str(tmp_path), output_dir)
    with unreadable(Sources(spark, str(tmp_path)).read("ip_feed").inputFiles()):
        add_feed_file(2, 1000)
        add_feed_file(3, 3000)
        assert rows_of(
            ip_quality_load(spark, str(tmp_path), output_dir), "quality_id"
        ) == Counter([(1,), (2,), (3,)])


def test_row_count_check_detects_missing_master_rows(spark, tmp_path, output_dir):
    source_dir = write_sources(tmp_path, exam_batches=[{"exam_id": 1, "load_no": 1}])
    assert (
        check_landing_row_counts(spark, source_dir, output_dir)
        .filter("NOT passed")
        .isEmpty()
    )
    add_source_file(tmp_path, "exam_batches", [{"exam_id": 2, "load_no": 1}])
    failed_df = check_landing_row_counts(spark, source_dir, output_dir).filter(
        "NOT passed"
    )
    assert rows_of(failed_df) == {("exam", 1, 2, 1, False): 1}


def test_ip_check_load_skips_rows_at_or_below_watermark(spark, tmp_path, output_dir):
    feed = [
        make_feed_row(1, 1, "check", 5, email="a@example.org"),
        make_feed_row(2, 1, "check", 5, email="A@example.org"),
        make_feed_row(3, 1, "check", 20, ip_address=None),
        make_feed_row(4, 2, "check", 5),
        make_feed_row(5, 2, "check", 6),
    ]
    accounts = [
        {"user_id": 8, "email": "a@example.org"},
        {"user_id": 9, "email": "a@example.org"},
        {"user_id": 10},
    ]
    result_df = ip_check_load(
        spark, write_sources(tmp_path, ip_feed=feed, contributors=accounts), output_dir
    )
    assert rows_of(result_df, "arrival_id", "user_id") == Counter(
        [(1, 8), (1, 9), (2, None), (5, None)]
    )
    assert rows_of(
        read_stored_table(output_dir, "ip_check_load", REJECTED), "reject_reason"
    ) == {("ip_address is missing",): 1}


def test_ip_check_load_joins_on_email_once_for_all_batches(spark, tmp_path, output_dir):
    feed = [
        make_feed_row(n, n, "check", n, email=f"{n}@example.org") for n in (1, 2, 3)
    ]
    accounts = [{"user_id": n, "email": f"{n}@example.org"} for n in (1, 3)]
    source_dir = write_sources(tmp_path, ip_feed=feed, contributors=accounts)
    plans = capture_write_plans(lambda: ip_check_load(spark, source_dir, output_dir))
    assert re.findall(r"\w+Join\b", "\n".join(plans.values())) == ["SortMergeJoin"]
    assert rows_of(
        read_stored_table(output_dir, "ip_check_load"), "batch_no", "user_id"
    ) == Counter([(1, 1), (2, None), (3, 3)])


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (ip_quality_load, "ip_quality_load"),
        (ip_check_load, "ip_check_load"),
        (landing_master_load, "phase_master"),
        (active_headcount_hourly, "active_headcount_hourly"),
        (last_access_load, "last_access_load"),
        (employee_dim_load, "employee_dim_load"),
        (status_backfill_by_period, "status_backfill_by_period"),
    ],
)
def test_interrupted_load_stays_readable_and_completes_on_rerun(
    spark, odd_dir, output_dir, load, table
):
    with stopping_at(table, commit=2):
        load(spark, odd_dir, output_dir)
    assert read_stored_table(output_dir, table).count() > 0
    assert_matches_sql(
        load(spark, odd_dir, output_dir), build_spec_sql(load.__name__), odd_dir
    )


def test_shortened_array_leaves_stale_rows_and_fails_row_count_check(
    spark, tmp_path, output_dir
):
    documents = [
        {"exam_id": 1, "load_no": 1, "raters": ["a", "b"]},
        {"exam_id": 1, "load_no": 2, "raters": [None]},
    ]
    masters_df = landing_master_load(
        spark, write_sources(tmp_path, exam_batches=documents * 2), output_dir
    )
    assert rows_of(masters_df, "table_name", "ix0", "payload", "load_no") == Counter(
        [("exam", None, None, 2), ("rater", 0, None, 2), ("rater", 1, "b", 1)]
    )
    assert rows_of(
        read_stored_table(output_dir, "landing_row_counts").filter("NOT passed")
    ) == {("rater", 2, 1, 1, False): 1}
    assert rows_of(read_stored_table(output_dir, "exam_master"), "stamped_at") == {
        (datetime(2024, 6, 21),): 1
    }


def test_hourly_headcount_does_not_reprocess_earlier_dates(spark, tmp_path, output_dir):
    def make_assignment(assignment_id: int) -> dict:
        keys = {"assignment_id": assignment_id, "user_id": 1, "project_id": 1}
        return {
            **keys,
            "assignment_status": "ACTIVE",
            "active_date": datetime(2023, 1, 1),
        }

    contributor = {
        "user_id": 1,
        "user_status": "ACTIVE",
        "first_hired_at": datetime(2023, 1, 1),
    }
    source_dir = write_sources(
        tmp_path, contributors=[contributor], assignments=[make_assignment(1)]
    )
    after_midnight = datetime(2024, 1, 2, 8, 15)
    next_hour = datetime(2024, 1, 2, 9, 15)
    first_run_df = active_headcount_hourly(
        spark, source_dir, output_dir, [after_midnight]
    )
    add_source_file(tmp_path, "assignments", [make_assignment(2)])
    with unreadable(first_run_df.inputFiles()):
        result_df = active_headcount_hourly(
            spark, source_dir, output_dir, [next_hour, next_hour, after_midnight]
        )
    assert rows_of(result_df, "fact_date", "headcount") == Counter(
        [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)]
    )


def test_employee_dim_retains_former_employees(spark, tmp_path, output_dir):
    for user_id, month in ((1, 1), (2, 7), (3, 3)):
        manager = {"user_id": user_id, "team_types": ["PROJECT_MANAGER"]}
        source_dir = write_sources(tmp_path / str(month), contributors=[manager])
        result_df = employee_dim_load(
            spark, source_dir, output_dir, datetime(2024, month, 1), earlier_runs=()
        )
    expected = [(1, datetime(2023, 12, 31, 16)), (2, datetime(2024, 6, 30, 17))]
    assert rows_of(result_df, "user_id", "loaded_at") == Counter(expected)


def test_periods_are_start_exclusive_and_end_inclusive(spark, output_dir):
    def january(day: int, *time_parts: int) -> datetime:
        return datetime(2024, 1, day, *time_parts)

    timestamps = [
        january(1),
        january(8),
        january(8),
        january(8, 0, 0, 1),
        january(19, 23, 59, 59, 998_999),
        january(19, 23, 59, 59, 999_000),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp_ntz")
    table = StoredTable(spark, output_dir)

    report_df = insert_by_period(
        table, df, Periods("at", january(1), january(20), per_write=1)
    )
    assert rows_of(table.read()) == Counter((ts,) for ts in timestamps[1:-1])
    assert rows_of(report_df, "period_start", "rows_appended") == Counter(
        [(january(1), 2), (january(8), 1), (january(15), 1)]
    )

    assert insert_by_period(table, df, Periods("at", january(1), january(20))).isEmpty()
    assert insert_by_period(table, df, Periods("at", january(1), january(2))).isEmpty()
    assert table.read().count() == 4

    insert_by_period(
        table, df, Periods("at", january(8), january(9), "hour"), full_refresh=True
    )
    assert rows_of(table.read()) == {(january(8, 0, 0, 1),): 1}


def test_backfill_reports_all_rows_with_monthly_periods(spark, odd_dir, output_dir):
    result_df = status_backfill_by_period(spark, odd_dir, output_dir, period="month")
    assert_matches_sql(result_df, build_spec_sql("status_backfill_by_period"), odd_dir)
    report_df = read_stored_table(
        output_dir, "status_backfill_by_period", PERIOD_REPORT_TABLE
    )
    assert sum(row.rows_appended for row in report_df.collect()) == result_df.count()


@pytest.mark.parametrize("just_after", [False, True])
@pytest.mark.parametrize("stopped", ["status_backfill_by_period", PERIOD_REPORT_TABLE])
def test_backfill_report_recovers_after_interruption(
    spark, sample_dir, output_dir, stopped, just_after
):
    def run_backfill(**options):
        return status_backfill_by_period(
            spark, sample_dir, output_dir, periods_per_write=27, **options
        )

    def assert_all_rows_reported(df) -> None:
        weekly_counts = Counter(
            (row.date_created - datetime(2022, 7, 1, 0, 0, 0, 1)).days // 7
            for row in df.collect()
        )
        reported_counts = Counter()
        for row in read_stored_table(
            output_dir, "status_backfill_by_period", PERIOD_REPORT_TABLE
        ).collect():
            reported_counts[
                (row.period_start - datetime(2022, 7, 1)).days // 7
            ] += row.rows_appended
        assert reported_counts == weekly_counts

    for commit, full_refresh in ((2, False), (1, True)):
        with stopping_at(stopped, commit, just_after):
            run_backfill(full_refresh=full_refresh)
        assert_all_rows_reported(run_backfill())


def test_snapshot_files_are_sorted(spark, sample_dir, output_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source_snapshot_copy(spark, sample_dir, output_dir)
    snapshot_df = source_snapshot_copy(spark, sample_dir, output_dir)
    assert_matches_sql(snapshot_df, build_spec_sql("source_snapshot_copy"), sample_dir)
    assert len(snapshot_df.inputFiles()) > 1
    for file in snapshot_df.inputFiles():
        rows = pq.read_table(urlparse(file).path).to_pylist()
        sort_keys = [
            (row["user_id"] is None, row["user_id"] or 0, row["date_created"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
