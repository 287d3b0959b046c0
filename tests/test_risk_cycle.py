"""Tests for successive runs of the risk refresh. All addresses are synthetic."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from crewledger.plans.risk_cycle import RISK_RUNS, risk_refresh
from crewledger.plans.run import CHECK_REPORT
from crewledger.sources.raw import Sources
from tests.support import (
    add_source_file,
    capture_write_plans,
    rows_of,
    stopping_at,
    read_stored_table,
    unreadable,
    write_sources,
)


def june(day: int) -> datetime:
    return datetime(2024, 6, day)


def make_rating_row(batch_no: int, login_id: int, country: str) -> dict:
    keys = {
        "arrival_id": 10 * batch_no + login_id,
        "quality_id": login_id,
        "login_id": login_id,
        "user_id": 1,
    }
    timestamps = dict.fromkeys(["created_at", "login_at"], "2024/06/01 00:00:00.000000")
    return {
        "feed_name": "quality",
        "batch_no": batch_no,
        "country_code": country,
        **keys,
        **timestamps,
    }


@pytest.fixture
def refresh(spark, tmp_path, output_dir):
    """Yield a refresh function. User 1 predates the first run; user 2 signs up and both log in at its exact time."""
    logins = [(1, june(1)), (1, june(2)), (2, june(2))]
    source_dir = write_sources(
        tmp_path,
        contributors=[
            {"user_id": user_id, "country": "XA", "date_created": june(user_id)}
            for user_id in (1, 2)
        ],
        activity_log=[
            {
                "log_id": n,
                "user_id": user_id,
                "activity_type": "LOGIN",
                "ip_address": f"192.0.2.{n}",
                "date_created": ts,
            }
            for n, (user_id, ts) in enumerate(logins)
        ],
        invoices=[
            {
                "user_id": 1,
                "invoice_status": "PAID",
                "amount_paid": Decimal(n),
                "date_created": june(n),
            }
            | {"start_date": june(n).date()}
            for n in (1, 5)
        ],
        ip_feed=[make_rating_row(1, 0, "XA")],
    )

    def run_refresh(day: int) -> Counter:
        risk_df = risk_refresh(spark, source_dir, output_dir, june(day))
        assert set(rows_of(risk_df, "run_date")) == {(june(day).date(),)}
        return rows_of(risk_df.drop("run_date", "country"))

    assert run_refresh(2) == {(1, june(1), 1, 1, 0, 1, None, 1): 1}
    with unreadable(Sources(spark, source_dir).read("ip_feed").inputFiles()):
        add_source_file(
            tmp_path,
            "ip_feed",
            [make_rating_row(2, 1, "QM"), make_rating_row(2, 2, "QM")],
        )
        yield run_refresh


EXPECTED_SECOND_RUN = Counter(
    [(1, june(2), 2, 6, 1, 1, ",QM/XA", 1), (2, june(2), 1, None, 0, 1, None, 1)]
)


def test_labels_lag_one_run_behind_the_dimension(refresh, output_dir):
    assert refresh(8) == refresh(8) == EXPECTED_SECOND_RUN
    assert refresh(9) == Counter(
        [(1, june(2), 2, 6, 1, 1, ",QM/XA", 0), (2, june(2), 1, None, 1, 1, "QM/XA", 0)]
    )
    report_df = read_stored_table(
        output_dir, RISK_RUNS, "2024-06-09", "contributor_dim", CHECK_REPORT
    )
    assert rows_of(report_df, "passed") == {(True,): 2}
    with pytest.raises(ValueError, match="already holds the run of 2024-06-09"):
        refresh(8)


def test_repeatedly_interrupted_run_produces_same_rows(refresh):
    for table in ("loaded_files", "ip_risk_profile"):
        with stopping_at(table):
            refresh(8)
    with stopping_at("contributor_dim", just_after=True):
        refresh(8)
    assert refresh(8) == EXPECTED_SECOND_RUN


def test_dimension_is_joined_once_and_sorted_only_on_write(refresh, output_dir):
    plans = capture_write_plans(lambda: refresh(8))
    sort_plan = plans[f"{output_dir}/{RISK_RUNS}/2024-06-08/contributor_dim/data/1"]
    assert "Join" not in sort_plan
    (join_plan,) = (plan for plan in plans.values() if "AS contributor_name" in plan)
    assert "ip_address" not in join_plan
    assert set(re.findall(r"(\w+Join) \[user_id.*LeftOuter", join_plan)) == {
        "ShuffledHashJoin"
    }
