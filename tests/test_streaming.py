"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from datetime import datetime

import pytest

from crewledger.loads.ip_feeds import REJECTED
from crewledger.sources.raw import Sources
from crewledger.sources.stored import StoredTable
from crewledger.specs import build_spec_sql
from crewledger.streaming.headcount import CURRENT_STATUSES, stream_ready_headcount
from crewledger.streaming.ip_feeds import (
    stream_ip_check_append,
    stream_ip_quality_upsert,
)
from crewledger.streaming.logins import SEEN_LOGINS, stream_hourly_logins
from crewledger.streaming.sink import write_stream_to_table
from tests.support import (
    add_source_file,
    add_file_missing_column,
    assert_matches_sql,
    rows_of,
    stopping_at,
    read_stored_table,
    unreadable,
    write_sources,
)


@pytest.mark.parametrize(
    ("stream", "source", "last_written"),
    [
        (stream_ip_check_append, "ip_feed", "stream_ip_check_append"),
        (stream_ip_quality_upsert, "ip_feed", "stream_ip_quality_upsert"),
        (stream_ready_headcount, "status_changes", CURRENT_STATUSES),
        (stream_hourly_logins, "activity_log", "stream_hourly_logins"),
    ],
)
def test_out_of_order_batches_and_restarts(
    spark, odd_records, tmp_path, output_dir, stream, source, last_written
):
    batch_1, batch_2, batch_3, batch_4 = (
        odd_records[source][start::4] for start in range(4)
    )
    source_dir = write_sources(
        tmp_path, **{"contributors": odd_records["contributors"], source: batch_1}
    )
    stream(spark, source_dir, output_dir)

    add_source_file(tmp_path, source, batch_2)
    with stopping_at(last_written):
        stream(spark, source_dir, output_dir)

    add_source_file(tmp_path, source, batch_3)
    with stopping_at(last_written, commit=2, just_after=True):
        stream(spark, source_dir, output_dir)

    add_source_file(tmp_path, source, batch_4)
    assert_matches_sql(
        stream(spark, source_dir, output_dir),
        build_spec_sql(stream.__name__),
        source_dir,
    )
    if source == "ip_feed":
        assert set(
            rows_of(
                read_stored_table(output_dir, stream.__name__, REJECTED), "arrival_id"
            ).values()
        ) == {1}


@pytest.mark.parametrize("is_remote", [False, True])
def test_stream_fails_if_new_file_is_missing_a_column(
    spark, tmp_path, remote_dir, output_dir, is_remote
):
    write_sources(tmp_path, status_changes=[{"change_id": 1}])
    source_dir = remote_dir if is_remote else str(tmp_path)
    changes_df = Sources(spark, source_dir).stream("status_changes")
    table = StoredTable(spark, output_dir)
    non_null_df = changes_df.filter("new_status IS NOT NULL")
    write_stream_to_table(table, non_null_df, StoredTable.append)
    add_file_missing_column(tmp_path, "status_changes", "new_status")
    with pytest.raises(Exception, match="lacks new_status"):
        write_stream_to_table(table, non_null_df, StoredTable.append)
    assert table.version().number == 1


def test_late_login_reads_and_rewrites_only_its_date_partition(
    spark, tmp_path, output_dir
):
    def make_login(log_id: int, day: int) -> dict:
        return {
            "log_id": log_id,
            "user_id": 1,
            "activity_type": "LOGIN",
            "date_created": datetime(2024, 5, day, 9),
        }

    source_dir = write_sources(
        tmp_path, activity_log=[make_login(day, day) for day in range(1, 8)]
    )
    stream_hourly_logins(spark, source_dir, output_dir)
    other_days_df = read_stored_table(
        output_dir, "stream_hourly_logins", SEEN_LOGINS
    ).filter("day(hour_start) != 2")
    add_source_file(tmp_path, "activity_log", [make_login(2, 2), make_login(0, 2)])
    with unreadable(file for (file,) in rows_of(other_days_df, "_metadata.file_path")):
        hourly_df = stream_hourly_logins(spark, source_dir, output_dir)
    assert {row.hour_start.day: row.logins for row in hourly_df.collect()} == {
        **dict.fromkeys(range(1, 8), 1),
        2: 2,
    }
