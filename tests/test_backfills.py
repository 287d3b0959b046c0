"""Tests for backfills whose source column types widen between runs."""

from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import DecimalType

from crewledger.functions.numbers import rounded_mean
from crewledger.loads.billing import BILLING_SUMMARY_TABLE, billing_summary_load
from crewledger.loads.periods import PERIOD_REPORT_TABLE, Periods, insert_by_period
from crewledger.sources.stored import StoredTable
from tests.support import add_source_file, rows_of, stopping_at, read_stored_table

NARROW_SCHEMA = "invoice_id bigint, units int, dollar_amount decimal(12,2)"
WIDE_SCHEMA = "invoice_id bigint, units bigint, dollar_amount decimal(16,4)"


def day(day_of_month: int, *time_parts: int) -> datetime:
    return datetime(2024, 1, day_of_month, *time_parts)


# (user_id, date_created) per invoice. The second run's weekly periods start at noon on January 9.
INVOICES = [
    (1, day(1)),
    (1, day(8)),
    (1, day(9, 12)),
    (2, day(16, 12)),
    (2, day(16, 12, 1)),
    (1, day(24)),
]
SUMMARY = [
    (1, day(1), 1, 3, day(8), 5, Decimal("-0.02")),
    (1, day(8), 1, 1, day(9, 12), None, None),
    (2, day(9, 12), 2, 2, day(16, 12), 2**40, Decimal("0.0002")),
    (2, day(16, 12), 2, 1, day(16, 12, 1), 1, Decimal(10**11)),
    (2, day(23, 12), 1, 1, day(24), 1, Decimal(1)),
]


@pytest.fixture
def backfill(spark, tmp_path, output_dir):
    """Run an initial load on the narrow schema, add a wide-schema source file, and return the load function."""

    def add_invoice_lines(schema: str, *lines: tuple) -> None:
        rows = [
            {"invoice_id": n, "units": units, "dollar_amount": amt and Decimal(amt)}
            for n, units, amt in lines
        ]
        add_source_file(tmp_path, "invoice_lines", rows, schema)

    def run_load(stop: datetime):
        return billing_summary_load(
            spark, str(tmp_path), output_dir, stop, start=day(1), periods_per_write=1
        )

    invoices = [
        {"invoice_id": n, "user_id": user_id, "date_created": ts}
        for n, (user_id, ts) in enumerate(INVOICES)
    ]
    add_source_file(tmp_path, "invoices", invoices)
    add_invoice_lines(
        NARROW_SCHEMA,
        (0, 9, "9"),
        (1, 5, "-0.01"),
        (1, 4, "-0.02"),
        (1, None, None),
        (2, None, None),
        (99, 9, "9"),
    )
    assert run_load(day(10)).dtypes[-2:] == [
        ("max_units", "int"),
        ("mean_dollars", "decimal(12,2)"),
    ]
    add_invoice_lines(
        WIDE_SCHEMA, (3, 2**40, "0.0001"), (3, 0, "0.0002"), (4, 1, 10**11), (5, 1, 1)
    )
    return run_load


def test_widens_summary_schema_without_rewriting_files(backfill):
    narrow_files = backfill(day(10)).inputFiles()
    for stop in (day(30), day(30), day(10)):
        summary_df = backfill(stop)
        assert rows_of(summary_df) == Counter(SUMMARY)
    assert summary_df.dtypes[-2:] == [
        ("max_units", "bigint"),
        ("mean_dollars", "decimal(16,4)"),
    ]
    assert set(narrow_files) < set(summary_df.inputFiles())


@pytest.mark.parametrize(("commit", "just_after"), [(1, False), (1, True), (2, True)])
def test_failure_during_or_after_widening_resumes_with_same_periods(
    backfill, output_dir, commit, just_after
):
    with stopping_at(BILLING_SUMMARY_TABLE, commit, just_after):
        backfill(day(30))
    assert rows_of(read_stored_table(output_dir, BILLING_SUMMARY_TABLE)) == Counter(
        SUMMARY[: 1 + commit + just_after]
    )
    assert rows_of(backfill(day(30))) == Counter(SUMMARY)
    report = rows_of(
        read_stored_table(output_dir, BILLING_SUMMARY_TABLE, PERIOD_REPORT_TABLE),
        "run_no",
        "period_start",
        "rows_appended",
    )
    assert report == Counter((run_no, start, 1) for run_no, start, *_ in SUMMARY)


def test_insert_by_period_resumes_with_widened_and_added_columns(spark, output_dir):
    table = StoredTable(spark, output_dir)
    narrow_df = spark.createDataFrame([(date(2024, 1, 3), 1)], "at date, n int")
    wide_df = spark.createDataFrame(
        [(day(3), 0, "old"), (day(3, 1), 2**40, "new")],
        "at timestamp_ntz, n long, x string",
    )
    insert_by_period(table, narrow_df, Periods("at", day(1), day(5)))
    assert rows_of(
        insert_by_period(table, wide_df, Periods("at", day(1), day(20)))
    ) == {(day(1), 1): 1}
    assert rows_of(table.read()) == Counter(
        [(day(3), 1, None), (day(3, 1), 2**40, "new")]
    )


@pytest.mark.parametrize(
    ("cents", "count"), [(1, 2), (-1, 2), (10_000, 20_001), (10**12 - 1, 1), (-5, 3)]
)
def test_rounded_mean_avoids_double_rounding(spark, cents, count):
    amounts_df = spark.range(count).selectExpr(
        f"CAST(if(id = 0, {cents} * 0.01, 0) AS decimal(12,2)) AS amount"
    )
    (mean,) = amounts_df.agg(rounded_mean("amount", DecimalType(12, 2))).first()
    assert mean == (Decimal(cents) / 100 / count).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
