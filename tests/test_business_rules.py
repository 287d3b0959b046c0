"""Tests for the most error-prone business rules, with hand-computed expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from crewledger.marts.invoicing.lines import invoice_line_fact
from crewledger.marts.invoicing.summaries import invoicing_activity
from crewledger.marts.onboarding.steps import registration_summary
from crewledger.marts.readiness.balances import readiness_balance_daily
from crewledger.marts.readiness.events import readiness_events
from crewledger.marts.recruiting.roster import work_roster
from tests.support import rows_of, write_sources

START = datetime(2024, 5, 1)
ACCOUNT = None


def make_status_log(*histories: list[tuple[int | None, str]]) -> list[dict]:
    """Build a status log with one user per history and one change per day. ``change_id`` is ``10 * user_id + day``."""
    return [
        {
            "change_id": 10 * user_id + day,
            "user_id": user_id,
            "project_id": project_id,
            "new_status": status,
            "date_created": START + timedelta(days=day - 1),
        }
        for user_id, history in enumerate(histories, start=1)
        for day, (project_id, status) in enumerate(history, start=1)
    ]


def test_readiness_requires_active_account_and_assignment(spark, tmp_path):
    status_log = make_status_log(
        [
            (ACCOUNT, "ACTIVE"),
            (7, "QUALIFYING"),
            (7, "ACTIVE"),
            (7, "ACTIVE"),
            (7, "EXAM_FAILED"),
        ],
        [
            (7, "ACTIVE"),
            (ACCOUNT, "EXPRESS_ACTIVE"),
            (ACCOUNT, "SUSPENDED"),
            (7, "REVOKED"),
        ],
        [(7, "ACTIVE"), (7, "REVOKED")],
        [(ACCOUNT, "ACTIVE"), (7, "ACTIVE"), (7, "REVOKED"), (ACCOUNT, "TERMINATED")],
    )
    source_dir = write_sources(tmp_path, status_changes=status_log * 2)
    assert dict(
        readiness_events(spark, source_dir).select("change_id", "action_type").collect()
    ) == {
        13: "project_on",
        15: "project_rejected",
        22: "account_on",
        23: "account_off",
        42: "project_on",
        43: "project_off",
    }
    assert rows_of(
        readiness_balance_daily(spark, source_dir),
        "event_date",
        "added",
        "removed",
        "balance",
    ) == Counter(
        [
            (date(2024, 5, 2), 2, 0, 2),
            (date(2024, 5, 3), 1, 2, 1),
            (date(2024, 5, 5), 0, 1, 0),
        ]
    )


def test_line_amounts_are_exact_and_round_half_away_from_zero(spark, tmp_path):
    def make_line(line_id: int, assignment_id: int, **columns) -> dict:
        return {
            "line_id": line_id,
            "invoice_id": 1,
            "is_special": False,
            "assignment_id": assignment_id,
            **columns,
        }

    before = START - timedelta(seconds=1)
    after = START + timedelta(seconds=1)
    source_dir = write_sources(
        tmp_path,
        projects=[
            {"project_id": 1, "rate_type": "HOURLY"},
            {"project_id": 2, "rate_type": "PIECERATE"},
        ],
        assignments=[
            {"assignment_id": n, "project_id": n, "effective_rate": Decimal("0.3")}
            for n in (1, 2, 3)
        ],
        invoice_lines=[
            make_line(1, 1, work_start=before, work_end=after),
            make_line(2, 1, work_start=after, work_end=before),
            make_line(3, 1, work_start=before),
            make_line(4, 2, units=7),
            make_line(5, 2),
            make_line(6, 3, units=7),
            make_line(
                7,
                1,
                is_special=True,
                units=7,
                millis=-5_400_000,
                dollar_amount=Decimal("9.99"),
            ),
        ],
    )
    assert rows_of(
        invoice_line_fact(spark, source_dir),
        "line_id",
        "worked_hours",
        "units",
        "amount",
    ) == Counter(
        [
            (1, 1 / 60, 0, Decimal("0.01")),
            (2, -1 / 60, 0, Decimal("-0.01")),
            (3, 0, 0, 0),
            (4, 0, 7, Decimal("2.10")),
            (5, 0, 0, None),
            (6, 0, 7, 0),
            (7, -1, None, Decimal("9.99")),
        ]
    )


def make_paid_special_invoices(*projects_by_day: int) -> dict[str, list[dict]]:
    """Build one paid invoice per day from ``START`` for user 1, each with one special line on the given project."""
    return {
        "invoices": [
            {
                "invoice_id": day,
                "user_id": 1,
                "invoice_status": "PAID",
                "date_created": START + timedelta(days=day),
            }
            for day in range(len(projects_by_day))
        ],
        "invoice_lines": [
            {
                "line_id": day,
                "invoice_id": day,
                "is_special": True,
                "project_id": project_id,
            }
            for day, project_id in enumerate(projects_by_day)
        ],
    }


def test_lookback_window_is_relative_to_run_time(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, contributors=[{"user_id": 1}], **make_paid_special_invoices(1, 1)
    )
    run_times = [datetime(2024, 7, 31), datetime(2024, 8, 1), datetime(2024, 8, 2)]
    assert [
        invoicing_activity(spark, source_dir, time).first().request_count
        for time in run_times
    ] == [2, 1, 0]


def test_last_paid_elsewhere_excludes_own_project(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        assignments=[
            {"user_id": 1, "project_id": n, "registration_process_id": 1}
            for n in (1, 2, 9)
        ],
        process_steps=[
            {
                "step_id": 1,
                "process_id": 1,
                "user_id": 1,
                "process_type": "REGISTRATION",
            }
        ],
        **make_paid_special_invoices(3, 2, 1, 1),
    )
    actual = rows_of(
        registration_summary(spark, source_dir), "project_id", "last_paid_elsewhere"
    )
    assert actual == Counter(
        [
            (1, datetime(2024, 5, 2)),
            (2, datetime(2024, 5, 4)),
            (9, datetime(2024, 5, 4)),
        ]
    )


def test_roster_week_starts_on_saturday(spark, tmp_path):
    def make_timesheet(
        external_user: str, day: int, hours: int, report_date: date = date(2024, 7, 1)
    ) -> dict:
        dates = {"completion_date": date(2024, 6, day), "report_date": report_date}
        return {"external_user": external_user, "millis": hours * 3_600_000, **dates}

    timesheets = [
        make_timesheet("a", 21, 1),
        make_timesheet("a", 22, 2),
        make_timesheet("b", 28, 4),
        make_timesheet("b", 29, 8, report_date=date(1970, 1, 1)),
    ]
    source_dir = write_sources(
        tmp_path,
        contributors=[{"user_id": 1}],
        projects=[{"project_id": 1}],
        assignments=[
            {
                "user_id": 1,
                "project_id": 1,
                "assignment_status": "ACTIVE",
                "timesheets": timesheets,
            }
        ],
    )
    actual = rows_of(
        work_roster(spark, source_dir),
        "external_user",
        "week_start",
        "week_hours",
        "total_hours",
    )
    assert actual == Counter(
        [("a", date(2024, 6, 22), 6, 3), ("b", date(2024, 6, 22), 6, 4)]
    )
