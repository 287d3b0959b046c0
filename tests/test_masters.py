"""Tests for the generic master table load across multiple runs."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from crewledger.loads.masters import SourceTable, load_masters, master_table_load
from crewledger.plans.run import Run
from crewledger.specs import build_spec_sql
from tests.support import (
    add_source_file,
    assert_matches_sql,
    rows_of,
    stopping_at,
    read_stored_table,
)


@pytest.fixture
def load(spark, empty_dir, output_dir):
    def run_load(table: SourceTable, month: int, schema: str, *records: tuple):
        run = Run(spark, empty_dir, output_dir, datetime(2024, month, 11))
        return load_masters(
            run, {table: spark.createDataFrame(list(records), schema).coalesce(1)}
        )

    return run_load


def test_loads_late_changes_within_lookback_window(load, output_dir):
    notes = SourceTable("notes", ("topic", "number"), "at")
    schema = "topic string, number int, at timestamp_ntz"
    cutoff = datetime(2024, 1, 10)
    load(
        notes,
        2,
        schema,
        ("a", 1, cutoff + timedelta(days=10)),
        ("a", 2, None),
        ("gone", 1, cutoff),
    )
    late_rows = [
        ("a", 2, None),
        ("b", 1, cutoff),
        ("b", 1, cutoff),
        ("b", 2, cutoff - timedelta(microseconds=1)),
    ]
    assert rows_of(load(notes, 3, schema, *late_rows)) == {("notes", 4, 3, 1, False): 1}
    load_month_by_key = {b"a-1": 2, b"gone-1": 2, b"a-2": 3, b"b-1": 3}
    assert rows_of(
        read_stored_table(output_dir, "notes_master"), "unique_key", "stamped_at"
    ) == Counter(
        (md5(key).hexdigest(), datetime(2024, month, 1))
        for key, month in load_month_by_key.items()
    )


def test_schema_evolution_preserves_existing_rows(load, output_dir):
    prices = SourceTable("prices", ("id",))
    large_id = 10**7
    load(
        prices,
        1,
        "id int, units int, price decimal(4,2)",
        (1, 1, Decimal("1.25")),
        (large_id, 2, Decimal("2.50")),
    )
    load(
        prices,
        2,
        "id bigint, units bigint, price decimal(20,1), note string",
        (1, 2**40, Decimal(10**18), "new"),
    )
    load(prices, 3, "id smallint, units smallint", (2, 3))
    assert rows_of(
        read_stored_table(output_dir, "prices_master"), "id", "units", "price", "note"
    ) == Counter(
        [
            (1, 2**40, 10**18, "new"),
            (2, 3, None, None),
            (large_id, 2, Decimal("2.50"), None),
        ]
    )
    with pytest.raises(ValueError, match="units cannot be widened"):
        load(prices, 4, "id int, units string", (1, "many"))


def test_wider_source_types_widen_master_schema_and_watermark_column(
    spark, tmp_path, output_dir
):
    def ingest_file(schema: str, *records: tuple) -> Counter:
        add_source_file(
            tmp_path,
            "steps",
            [
                dict(zip(("id", "place", "at"), record, strict=True))
                for record in records
            ],
            schema,
        )
        master_table_load(
            spark,
            str(tmp_path),
            output_dir,
            tables=[SourceTable("steps", ("id",), "at")],
        )
        return rows_of(
            read_stored_table(output_dir, "steps_master"), "id", "place", "at"
        )

    ingest_file(
        "id int, place int, at date", (1, 1, date(2024, 1, 1)), (2, 2, date(2024, 3, 1))
    )
    updated_row = (2, 2**40, datetime(2024, 3, 1, 0, 0, 1))
    too_late_row = (3, 3, datetime(2024, 2, 19, 23, 59))
    expected = Counter([(1, 1, datetime(2024, 1, 1)), updated_row])
    assert (
        ingest_file(
            "id bigint, place bigint, at timestamp_ntz", updated_row, too_late_row
        )
        == expected
    )
    assert (
        ingest_file("id int, place int, at date", (4, 4, date(2024, 2, 20))) == expected
    )
    with pytest.raises(ValueError, match="key id of steps"):
        ingest_file("id decimal(4,1), place int, at date")


def test_rerun_recovers_from_interruption_between_tables(spark, odd_dir, output_dir):
    with stopping_at("process_steps_master"):
        master_table_load(spark, odd_dir, output_dir)
    assert_matches_sql(
        master_table_load(spark, odd_dir, output_dir),
        build_spec_sql("master_table_load"),
        odd_dir,
    )
    for table in ("status_changes", "process_steps", "invoice_lines"):
        master_df = read_stored_table(output_dir, f"{table}_master").drop(
            "unique_key", "stamped_at"
        )
        assert_matches_sql(master_df, f"SELECT DISTINCT * FROM {table}", odd_dir)
