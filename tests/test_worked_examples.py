"""Tests on small synthetic datasets with hand-computed results. Dates are in June 2024 unless given in full."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from crewledger.marts.fraud.logins import (
    ip_risk_profile,
    login_travel_speed,
    recent_logins,
)
from crewledger.marts.fraud.sharing import shared_ip_pairs
from crewledger.marts.fraud.summary import (
    contributor_risk_summary,
    paid_or_approved_amounts,
)
from crewledger.marts.funnel.lifecycle import lifecycle_fact, lifecycle_snapshot
from crewledger.marts.funnel.stages import (
    MILESTONES,
    funnel_milestones,
    funnel_stage_flags,
)
from crewledger.marts.funnel.summaries import (
    funnel_totals,
    snapshot_funnel_totals,
    stage_durations,
)
from crewledger.marts.invoicing.history import project_activity, user_project_history
from crewledger.marts.onboarding.attempts import quiz_attempt_results
from crewledger.marts.onboarding.steps import qualification_steps, registration_steps
from crewledger.marts.readiness.events import (
    readiness_reconciliation,
    status_transitions,
)
from crewledger.marts.readiness.removals import (
    removals_after_active,
    removals_never_active,
)
from crewledger.marts.recruiting.candidates import candidate_list
from crewledger.marts.recruiting.profiles import candidate_profiles
from crewledger.quality.audits import check_sequential_values
from crewledger.reports.invoices import monthly_invoicer_overlap
from crewledger.reports.statuses import status_paths
from crewledger.reports.traffic import deduplicate_web_events
from tests.support import TICK, rows_of, table, write_sources

STAGES = ("registered", "applied", "screened", "qualified", "ready")


def day(number: int | None, seconds: float = 0) -> datetime | None:
    return number and datetime(2024, 6, number) + timedelta(seconds=seconds)


def make_status_log(*changes: tuple) -> list[dict]:
    """Build status change rows, duplicating each one to simulate redelivery."""
    return table(
        "change_id user_id project_id new_status date_created", *changes, *changes
    )


@pytest.fixture(scope="module")
def funnel_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("funnel"),
        lookups=table("kind code", ("country", "XA")),
        contributors=table(
            "user_id user_status country",
            (1, "ACTIVE", "xa"),
            (2, "CONTRACT_PENDING", "XA"),
            (3, "ON_HOLD", "XA"),
            (4, "TERMINATED", "XA"),
            (5, "INTERNAL", "XA"),
            (6, "ACTIVE", " XA"),
            (7, "ACTIVE", None),
        ),
        assignments=table(
            "assignment_id user_id project_id assignment_status date_created locale_id active_date date_updated",
            (1, 1, 7, "ACTIVE", day(1), 5, day(2), day(30, 86_399)),
            (2, 1, 7, "REGISTERED", day(2)),
            (3, 2, 7, "ACTIVE", day(3)),
            (4, 3, 7, "QUALIFYING", day(4)),
            (5, 4, 7, "REVOKED", day(5), None, day(6)),
            (6, 4, 8, "REVOKED", day(6)),
            *((number, number - 2, 7, "ACTIVE", day(1)) for number in (7, 8, 9, 10)),
        ),
        status_changes=make_status_log(
            (1, 1, 7, "APPLICATION_RECEIVED", day(10)),
            (2, 1, 7, "ACTIVE", day(11)),
            (3, 1, 7, "ACTIVE", day(12)),
            (4, 1, 7, "active", day(13)),
            (5, 3, 7, "QUALIFYING", day(14)),
            (6, 4, 7, "REVOKED", day(15)),
            (7, 4, 8, "ACTIVE", day(16)),
            (8, 4, None, "ACTIVE", day(1)),
        ),
        invoices=table(
            "invoice_id user_id invoice_status date_created",
            (1, 1, "PAID", day(20)),
            (2, 1, "PAID", day(21)),
            (3, 2, "APPROVED", day(22)),
        ),
        invoice_lines=table(
            "invoice_id assignment_id is_special",
            (1, 1, False),
            (2, 1, False),
            (3, 3, False),
        ),
        activity_log=table(
            "user_id login_result date_created",
            (1, "SUCCESS", day(24)),
            (1, "FAILURE", day(25, 9)),
        ),
    )


def test_stage_flags(spark, funnel_dir):
    assert rows_of(
        funnel_stage_flags(spark, funnel_dir),
        "assignment_id",
        "country",
        *STAGES,
        "invoiced",
    ) == Counter(
        [
            (1, "XA", 1, 1, 1, 1, 1, 1),
            (2, "XA", 1, 0, 0, 0, 0, 1),
            (3, "XA", 1, 1, 1, 1, 0, 0),
            (4, "XA", 1, 0, 0, 0, 0, 0),
            (5, "XA", 1, 1, 1, 1, 1, 0),
            (6, "XA", 1, 1, 1, 0, 0, 0),
        ]
    )


def test_milestones(spark, funnel_dir):
    milestone_days = {
        1: (1, 10, None, 12, 12, None, 12, None),
        2: (2, 10, None, 12, 12, None, 12, None),
        3: (3, None, None, None, 3, None, None, None),
        4: (4, None, 14, None, None, None, None, None),
        5: (5, None, None, 6, None, 15, None, 15),
        6: (6, None, None, 16, 16, 6, 16, None),
    }
    expected = Counter(
        (assignment_id, *map(day, days))
        for assignment_id, days in milestone_days.items()
    )
    for query in (funnel_milestones, lifecycle_fact):
        assert (
            rows_of(query(spark, funnel_dir), "assignment_id", *MILESTONES) == expected
        )


def test_lifecycle_fact(spark, funnel_dir):
    fact_df = lifecycle_fact(spark, funnel_dir)
    columns = (
        "assignment_id",
        "invoiced",
        "first_paid_at",
        "last_paid_at",
        "days_since_seen",
        "days_since_update",
    )
    assert rows_of(fact_df, *columns) == Counter(
        [
            (1, 1, day(20), day(21), 6, 1),
            (2, 1, None, None, 6, None),
            *((n, 0, *[None] * 4) for n in (3, 4, 5, 6)),
        ]
    )
    assert rows_of(fact_df, "loaded_at") == {(datetime(2024, 6, 30, 17),): 6}


def test_lifecycle_snapshot(spark, funnel_dir):
    columns = ("assignment_id", *STAGES, "registered_at", "ready_at", "last_login_at")
    assert rows_of(lifecycle_snapshot(spark, funnel_dir), *columns) == Counter(
        [
            (1, 0, 0, 0, 0, 1, None, day(13), day(24)),
            (2, 1, 0, 0, 0, 0, day(2), day(13), day(24)),
            (6, 0, 0, 0, 0, 0, None, day(16), None),
        ]
    )


def test_funnel_summaries(spark, funnel_dir):
    assert rows_of(funnel_totals(spark, funnel_dir)) == Counter(
        [
            (7, 5, date(2024, 6, 1), "XA", 1, 1, 1, 1, 1, 1),
            (7, None, date(2024, 6, 5), "XA", 4, 2, 2, 2, 1, 0),
            (8, None, date(2024, 6, 6), "XA", 1, 1, 1, 0, 0, 0),
        ]
    )
    assert rows_of(
        snapshot_funnel_totals(spark, funnel_dir), "project_id", "locale_id", *STAGES
    ) == Counter(
        [(7, 5, 0, 0, 0, 0, 1), (7, None, 1, 0, 0, 0, 0), (8, None, 0, 0, 0, 0, 0)]
    )
    assert rows_of(stage_durations(spark, funnel_dir)) == Counter(
        [
            (7, 5, 9, None, None, 0, 8),
            (7, None, 8, None, None, 0, None),
            (8, None, None, None, None, 0, None),
        ]
    )


def test_transitions_and_paths_break_ties_by_id(spark, tmp_path):
    statuses = ["REVOKED", "ACTIVE", "ACTIVE", "active", None, "REJECTED", "REVOKED"]
    log = make_status_log(
        *((n, 1, 7, status, day(1)) for n, status in enumerate(statuses)),
        (9, 1, None, "ACTIVE", day(2)),
    )
    source_dir = write_sources(tmp_path, status_changes=reversed(log))
    assert rows_of(
        status_transitions(spark, source_dir), "change_id", "action_type"
    ) == Counter([(1, "project_on"), (5, "project_off"), (9, "account_on")])
    non_null = [status for status in statuses if status]
    assert status_paths(spark, source_dir).collect() == [
        (
            1,
            7,
            ",".join(non_null),
            "REVOKED,ACTIVE",
            "[ACTIVE,REJECTED,REVOKED,active]",
            1,
            ["ACTIVE", *non_null, "ACTIVE"],
        )
    ]


def test_reconciliation(spark, tmp_path):
    log = make_status_log(
        # The account and project are activated at the same timestamp, so only the project transition counts.
        (11, 1, None, "ACTIVE", day(1)),
        (12, 1, 7, "ACTIVE", day(1)),
        (13, 1, 7, None, day(2)),
        # Account transitions count once for each project that was already active.
        (21, 2, 7, "ACTIVE", day(1)),
        (22, 2, 8, "ACTIVE", day(1)),
        (23, 2, None, "ACTIVE", day(2)),
        (24, 2, None, "SUSPENDED", day(3)),
        # A suspension counts if the revocation came less than a second before it.
        *(
            change
            for user, seconds in ((3, 0.5), (4, 1))
            for change in (
                (10 * user + 1, user, None, "ACTIVE", day(1)),
                (10 * user + 2, user, 7, "ACTIVE", day(2)),
                (10 * user + 3, user, 7, "REVOKED", day(3)),
                (10 * user + 4, user, None, "SUSPENDED", day(3, seconds)),
            )
        ),
        (51, 5, 7, "ACTIVE", day(1)),
    )
    reconciled_df = readiness_reconciliation(
        spark, write_sources(tmp_path, status_changes=log)
    )
    expected = [
        (23, 8),
        (24, 8),
        *((change_id, 7) for change_id in (12, 23, 24, 32, 33, 34, 42, 43)),
    ]
    assert rows_of(reconciled_df, "change_id", "project_id") == Counter(expected)


def test_removals(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        status_changes=make_status_log(
            (1, 1, 7, "REVOKED", day(1)),
            (2, 1, 7, "ACTIVE", day(2)),
            (3, 1, 7, "REJECTED", day(2)),
            (4, 1, 7, "EXAM_FAILED", day(2) + TICK),
            (5, 2, 7, "ACTIVE", day(1)),
            (6, 2, 7, "REVOKED", day(2)),
            (7, 2, 8, "REJECTED", day(2)),
            (8, 3, None, "ACTIVE", day(1)),
            (9, 3, None, "REVOKED", day(2)),
            (10, 3, 7, "active", day(1)),
            (11, 3, 7, "REVOKED", day(2)),
        ),
        assignments=table(
            "assignment_id user_id project_id assignment_status",
            (1, 1, 7),
            (2, 1, 7),
            (3, 3, 7, "ACTIVE"),
        ),
        invoices=table(
            "invoice_id user_id invoice_status date_created", (1, 1, "PAID", day(1))
        ),
        invoice_lines=table("invoice_id assignment_id is_special", (1, 1, False)),
    )
    after_active = rows_of(
        removals_after_active(spark, source_dir),
        "change_id",
        "assignment_id",
        "invoiced",
    )
    assert after_active == Counter([(4, 1, True), (4, 2, True), (6, None, None)])
    never_active = rows_of(
        removals_never_active(spark, source_dir),
        "change_id",
        "assignment_id",
        "removed_at",
    )
    assert never_active == Counter([(7, None, day(2)), (11, 3, day(2))])


@pytest.fixture(scope="module")
def logins_dir(spark, tmp_path_factory) -> str:
    window_start = datetime(2024, 5, 17)
    timestamp = "2024/06/01 00:00:00.000000"
    rates = table(
        "rate_type pay_rate date_updated",
        ("HOURLY", 3, day(1)),
        ("HOURLY", 4, day(1)),
        ("HOURLY", 9, None),
    )
    return write_sources(
        tmp_path_factory.mktemp("logins"),
        lookups=table(
            "kind code pay_rates", ("country", "QM", rates), ("internal_ip", "office")
        ),
        contributors=table(
            "user_id user_status country termination_reason",
            (1, "ACTIVE", "XA"),
            (2, "ON_HOLD", "QT"),
            (3, "TERMINATED", "XA", "MALICIOUSNESS"),
            (4, "ACTIVE", "XA"),
        ),
        activity_log=table(
            "log_id user_id ip_address date_created",
            *[(1, 1, "cafe", window_start)] * 2,
            (2, 1, "cafe", day(25)),
            (3, 2, "cafe", day(25) - TICK),
            (4, 9, "home", day(1)),
            (5, 1, "home", day(1)),
            (6, 3, "cafe", datetime(2022, 7, 1)),
            (7, 4, "cafe", window_start - TICK),
            *(
                (10 + user, user, address, day(1))
                for user, address in ((1, "office"), (4, "office"), (2, None))
            ),
        ),
        ip_feed=table(
            "feed_name batch_no created_at login_at arrival_id quality_id login_id user_id country_code bot_status",
            *(
                ("quality", 1, timestamp, timestamp, n, n, n, 1, code, True)
                for n, code in enumerate(["QM", "QM", "QT", "XA"], 1)
            ),
        ),
    )


def test_ip_risk_profile(spark, logins_dir):
    assert rows_of(
        ip_risk_profile(spark, logins_dir).drop(
            "vpn", "bot_status", "first_seen", "last_seen"
        )
    ) == Counter(
        [
            (
                1,
                "cafe",
                "QM",
                2,
                "Recent",
                True,
                "Country Mismatch",
                True,
                True,
                "QM/XA",
                4,
            ),
            (2, "cafe", "QT", 1, "Stale", False, "OK", False, True, "from QT", None),
            (
                9,
                "home",
                "XA",
                1,
                "Stale",
                False,
                "Country Mismatch",
                False,
                True,
                None,
                None,
            ),
            (1, "home", "", 1, "Stale", False, "", False, True, "/XA", None),
        ]
    )


def test_recent_logins_and_risk_summary(spark, logins_dir):
    assert rows_of(
        recent_logins(spark, logins_dir),
        "log_id",
        "quality_id",
        "ip_country",
        "bot_status",
    ) == Counter(
        [
            (1, 1, "QM", True),
            (2, 2, "QM", True),
            (3, 3, "QT", True),
            (4, 4, "XA", True),
            (5, None, "", False),
        ]
    )
    columns = ("user_id", "ips_45d", "high_risk_rows", "review_rows", "review_reasons")
    assert rows_of(contributor_risk_summary(spark, logins_dir), *columns) == Counter(
        [
            (1, 2, 1, 2, "/XA,QM/XA"),
            (2, 1, 0, 1, "from QT"),
            (3, 0, None, None, None),
            (4, 0, None, None, None),
        ]
    )


def test_travel_speed_across_antimeridian(spark, tmp_path):
    logins = [(0, 179.5), (1, -179.5), (1, -179.5), (1, 181.0), (1, -179.0)]
    times = [f"2024/06/01 0{hour}:00:00.000000" for hour, _ in logins]
    feed = table(
        "feed_name batch_no user_id latitude arrival_id quality_id login_id created_at login_at longitude",
        *(
            ("quality", 1, 1, 0.0, n, n, n, times[n], times[n], longitude)
            for n, (_, longitude) in enumerate(logins)
        ),
    )
    travel_df = login_travel_speed(
        spark, write_sources(tmp_path, ip_feed=feed)
    ).orderBy("quality_id")
    miles_per_degree = math.radians(3961)
    assert travel_df.select(
        "previous_quality_id", "miles", "elapsed_hours", "impossible"
    ).collect() == [
        (0, pytest.approx(miles_per_degree), 1, False),
        (1, 0, 0, False),
        (2, pytest.approx(miles_per_degree / 2), 0, True),
    ]


def test_shared_ip_pairs(spark, logins_dir):
    assert rows_of(shared_ip_pairs(spark, logins_dir)) == Counter(
        [
            ("cafe", 1, 3, "TERMINATED"),
            ("cafe", 2, 3, "TERMINATED"),
            ("cafe", 2, 1, "NOT TERMINATED"),
            ("home", 9, 1, "NOT TERMINATED"),
        ]
    )


def test_candidates(spark, tmp_path):
    january = datetime(2024, 1, 1)
    april = datetime(2024, 4, 1)
    profiles = table("age date_created", (30, day(2)), (31, day(2)), (20, None))
    opt_outs = table(
        "mail_type is_unsubscribed date_updated",
        ("RECRUITMENT", 1, day(2)),
        ("RECRUITMENT", 0, day(1)),
    )
    invoices = [
        ("PAID", april),
        ("PAID", april + TICK),
        ("PAID", day(1)),
        ("PAID", day(1)),
    ]
    invoices += [("DRAFT", day(1)), ("REJECTED", day(1))]
    source_dir = write_sources(
        tmp_path,
        contributors=table(
            "user_id user_status profiles",
            (1, "ACTIVE", profiles),
            (2, "ON_HOLD"),
            (3, "ACTIVE"),
            (4, "SUSPENDED"),
        ),
        activity_log=table(
            "user_id activity_type date_created",
            *((user, "LOGIN", january) for user in (1, 2, 4)),
            (3, "LOGIN", january - TICK),
            (3, "LOGOUT", day(1)),
        ),
        projects=table(
            "project_id project_status rate_type",
            (7, "ENABLED", "PIECERATE"),
            (8, "DISABLED"),
        ),
        assignments=table(
            "assignment_id user_id project_id locale_id effective_rate opt_outs",
            (1, 1, 7, 5, Decimal(1), opt_outs),
            (2, 1, 7, 5),
            (3, 1, 7, None),
            (4, 2, 8, 5),
        ),
        invoices=table(
            "invoice_id invoice_status date_created",
            *((n, *row) for n, row in enumerate(invoices)),
        ),
        invoice_lines=table(
            "invoice_id assignment_id is_special units",
            *((n, 1, False, 10 * n) for n in range(6)),
        ),
    )
    columns = (
        "user_id",
        "project_id",
        "locale_id",
        "paid_requests",
        "unrejected_requests",
        "avg_paid_amount",
    )
    expected = [
        (1, 7, 5, 2, 3, 30, 31, 1),
        (1, 7, None, 0, 0, None, 31, 1),
        (2, None, None, 0, 0, None, None, None),
    ]
    assert rows_of(candidate_list(spark, source_dir), *columns) == Counter(
        row[:-2] for row in expected
    )
    assert rows_of(
        candidate_profiles(spark, source_dir), *columns, "age", "is_unsubscribed"
    ) == Counter(expected)


def write_onboarding_sources(
    directory, process_type: str, attribute: str, values: list[str | None]
) -> str:
    """Write source tables with three onboarding processes for one user.

    Two belong to the same project, and the third is not referenced by any of the user's assignments. Steps within
    a process share a creation timestamp.
    """
    steps = [
        (1, 1, 1, "COMPLETE", day(1, 0.9), day(1, 1.1)),
        (2, 1, 2, "SKIPPED", day(1, 0.9), day(1, 60)),
        (3, 1, 2, "COMPLETE", day(1, 0.9), day(1, 50)),
        (4, 2, 2, "COMPLETE", day(2), day(1, 70)),
        (5, 3, 1, "COMPLETE", day(1), day(2)),
    ]
    attempts = table(
        "quiz_id score date_created", (28, 50, day(1)), (28, 60, day(1)), (28, 70, None)
    )
    return write_sources(
        directory,
        contributors=table(
            "user_id signatures quiz_attempts",
            (1, ["nda", "tax", "tax", None], attempts),
        ),
        assignments=table(
            f"assignment_id user_id project_id locale_id {process_type.lower()}_process_id",
            (2, 1, 8, 6, 1),
            (1, 1, 7, 5, 1),
            (3, 1, 7, None, 2),
            (4, 2, 7, 5, 3),
        ),
        process_steps=table(
            "user_id process_type attribute_name attribute_value "
            "step_id process_id step_order step_status date_created date_updated",
            *(
                (1, process_type, attribute, value, *step)
                for value, step in zip([*values, None], steps, strict=True)
            ),
        ),
    )


def test_registration_steps(spark, tmp_path):
    mappings = [
        '[{"quizId":"28"}]',
        '[{"quizId":29},{"quizId":28}]',
        '[{"quizId":28}',
        None,
    ]
    steps_df = registration_steps(
        spark,
        write_onboarding_sources(tmp_path, "REGISTRATION", "quiz_mapping", mappings),
    )
    columns = (
        "step_id",
        "locale_id",
        "duration_seconds",
        "quiz_id",
        "attempt_count",
        "quiz_score",
    )
    assert rows_of(steps_df, *columns) == Counter(
        [
            (1, 5, 1, 28, 3, 60),
            (2, 5, None, 29, None, None),
            (3, 5, -10, None, None, None),
            (4, *[None] * 5),
        ]
    )


def test_qualification_steps(spark, tmp_path):
    steps_df = qualification_steps(
        spark,
        write_onboarding_sources(
            tmp_path, "QUALIFICATION", "document", ["nda", "tax", "NDA", None]
        ),
    )
    columns = (
        "step_id",
        "project_id",
        "previous_updated_at",
        "duration_seconds",
        "signature_state",
    )
    assert rows_of(steps_df, *columns) == Counter(
        [
            (1, 7, None, 1, "SIGNED"),
            (2, 7, day(1, 1.1), None, "COSIGNED"),
            (3, 7, day(1, 60), -10, "NOT_SIGNED"),
            (4, 7, day(1, 50), 20, "NOT_SIGNED"),
        ]
    )


def test_quiz_attempts_are_numbered_per_quiz(spark, tmp_path):
    attempts = table(
        "quiz_id score date_created",
        (1, 30, day(2)),
        (2, 9, day(1)),
        (1, 20, day(2)),
        (1, 40),
        (None, 5),
    )
    quizzes = table(
        "quiz_id usage_type",
        (1, "QUALIFICATION"),
        (1, "QUALIFICATION"),
        (2, "REGISTRATION"),
    )
    source_dir = write_sources(
        tmp_path,
        contributors=table("user_id quiz_attempts", (1, [*attempts, None])),
        projects=table("project_id quizzes", (7, quizzes)),
        assignments=table(
            "assignment_id user_id project_id locale_id", (2, 1, 7, 5), (1, 1, 7, None)
        ),
    )
    assert rows_of(
        quiz_attempt_results(spark, source_dir), "attempt_no", "score", "locale_id"
    ) == Counter([(1, 40, None), (2, 30, None), (3, 20, None)])


def test_invoice_histories(spark, tmp_path):
    january, february, april = (date(2024, month, 1) for month in (1, 2, 4))
    source_dir = write_sources(
        tmp_path,
        contributors=table("user_id payee_code", (1, "P1")),
        assignments=table(
            "assignment_id user_id project_id",
            (1, 1, 7),
            (2, 1, 8),
            (3, 2, 7),
            (4, 3, 7),
        ),
        status_changes=make_status_log(
            (1, 3, 7, "REVOKED", day(1)), (2, 3, 7, "REVOKED", day(2))
        ),
        invoices=table(
            "invoice_id user_id invoice_status start_date date_created amount_paid",
            (1, 1, "PAID", january, day(1), Decimal(5)),
            (2, 1, "PAID", january, day(2), Decimal(5)),
            (3, 1, "APPROVED", None, day(3), Decimal(9)),
            (4, 2, "PAID", february, day(4), Decimal(5)),
            (5, 1, "PAID", april, day(5), None),
        ),
        invoice_lines=table(
            "is_special invoice_id assignment_id",
            *((False, n, max(n - 1, 1)) for n in (1, 2, 3, 4)),
        ),
    )
    history_df = user_project_history(spark, source_dir)
    assert rows_of(
        history_df, "assignment_id", "last_invoice", "last_revoked_at"
    ) == Counter(
        [(1, january, None), (2, None, None), (3, february, None), (4, None, day(2))]
    )
    assert rows_of(project_activity(spark, source_dir).drop("locale_id")) == Counter(
        [
            (1, 7, day(1), day(2), january, None, None, None, None),
            (2, 7, day(4), day(4), february, None, None, 7, january),
            (1, 8, None, None, None, 7, january, 7, february),
        ]
    )
    assert rows_of(paid_or_approved_amounts(spark, source_dir)) == Counter(
        [(1, "PAID", january, 5, "P1"), (1, "APPROVED", None, None, "P1")]
    )
    assert rows_of(monthly_invoicer_overlap(spark, source_dir)) == Counter(
        [(january, 1, 0, 1, 0), (february, 1, 0, 1, 1), (april, 1, 0, 1, 0)]
    )


def test_web_event_deduplication_keeps_latest_record(spark, tmp_path):
    events = [
        ("a", 1, "A"),
        ("a", 2, "B", None),
        ("a", 2, "B", "z"),
        ("A", 1, "A"),
        (None, 1, "B"),
        (None, 1, "A"),
    ]
    source_dir = write_sources(
        tmp_path,
        web_events=table("insert_id epoch_seconds event_name distinct_id", *events * 2),
    )
    assert rows_of(
        deduplicate_web_events(spark, source_dir),
        "insert_id",
        "event_name",
        "distinct_id",
    ) == Counter([("a", "B", "z"), ("A", "A", None), (None, "A", None)])


def test_detects_gaps_and_duplicates_in_activity_log(spark, tmp_path):
    log = table(
        "log_id date_created", (1, day(2) - TICK), *[(2, day(2))] * 3, (5, day(2, 7200))
    )
    assert rows_of(
        check_sequential_values(spark, write_sources(tmp_path, activity_log=log))
    ) == Counter(
        [
            *[("log_id", 2, 2, None, None)] * 2,
            ("log_id", 2, 5, None, None),
            ("hour", None, None, day(2), day(2, 7200)),
        ]
    )
