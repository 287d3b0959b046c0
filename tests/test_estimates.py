"""Tests for queries whose results are checked against bounds instead of exact values."""

import math
import re
from collections import defaultdict

from crewledger.marts.invoicing.summaries import PAY_TIME_QUANTILES, approx_days_to_pay
from crewledger.reports.traffic import approx_activity_reach, discovered_value_pivot
from crewledger.specs import build_spec_sql
from tests.support import assert_matches_sql, rows_of, run_sql, read_stored_table

EXACT_REACH_SQL = """
    SELECT grain, period_start, count(*), count(DISTINCT user_id), count(DISTINCT ip_address)
    FROM (
        SELECT *, unnest(['day', 'month', 'all']) AS grain,
               unnest([date_created::DATE, date_trunc('month', date_created)::DATE, NULL]) AS period_start
        FROM activity_log
    )
    GROUP BY ALL
"""


def assert_reach_is_close(spark, source_dir: str) -> None:
    exact = {
        (grain, start): counts
        for grain, start, *counts in run_sql(EXACT_REACH_SQL, source_dir)[1]
    }
    estimated = {
        (grain, start): counts
        for grain, start, *counts in approx_activity_reach(spark, source_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == row_count
        for estimate, exact_count in zip(
            estimated[period][1:], distinct_counts, strict=True
        ):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 3) if exact_count else 0
            )


def test_reach_is_within_five_percent(spark, data_dir, odd_dir):
    assert_reach_is_close(spark, str(data_dir / "sf0.1"))
    assert_reach_is_close(spark, odd_dir)


def test_reach_is_zero_for_empty_log(spark, empty_dir):
    assert rows_of(approx_activity_reach(spark, empty_dir)) == {
        ("all", None, 0, 0, 0): 1
    }


def test_pay_time_quantile_rank_error_is_within_half_a_percent(spark, source_dir):
    paid_sql = f"FROM ({build_spec_sql('invoice_line_fact')}) WHERE invoice_status = 'PAID' AND days_to_pay IS NOT NULL"
    days = defaultdict(list)
    for client, value in run_sql(
        f"SELECT client_id, days_to_pay {paid_sql} ORDER BY days_to_pay", source_dir
    )[1]:
        days[client].append(value)
    estimates = approx_days_to_pay(spark, source_dir).collect()
    assert {row.client_id: row.line_count for row in estimates} == {
        client: len(days[client]) for client in days
    }
    for row in estimates:
        for name, quantile in PAY_TIME_QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * row.line_count)
            max_rank = math.ceil((quantile + 0.005) * row.line_count)
            assert row[name] in days[row.client_id][max(min_rank, 1) - 1 : max_rank]


def test_discovered_value_pivot_stores_columns_in_rank_order(
    spark, source_dir, output_dir
):
    cells_df = discovered_value_pivot(spark, source_dir, output_dir)
    assert_matches_sql(
        cells_df.drop("column_name"), build_spec_sql("campaign_month_cells"), source_dir
    )
    column_names = [
        name for _, name in sorted(rows_of(cells_df, "value_rank", "column_name"))
    ]
    assert len(set(column_names)) == 20
    assert all(re.fullmatch("[a-z0-9_]+", name) for name in column_names)
    assert read_stored_table(output_dir, "campaign_events_by_month").columns == [
        "event_month",
        *column_names,
    ]


def test_discovered_value_pivot_is_empty_for_empty_input(spark, empty_dir):
    assert discovered_value_pivot(spark, empty_dir).isEmpty()
