"""Tests for fraud flags and the scoring model. All people, phone numbers, emails and addresses are synthetic."""

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from crewledger.marts.fraud.flags import FLAGS, contributor_fraud_flags
from crewledger.marts.fraud.score import QUALITY_REPORT, malicious_account_score
from crewledger.marts.fraud.signals import duplicate_accounts
from crewledger.sources.scratch import materialize
from crewledger.specs import build_spec_sql
from tests.support import (
    assert_matches_sql,
    rows_of,
    run_sql,
    read_stored_table,
    write_sources,
)

RECENT = datetime(2024, 6, 20, 10)


def account(user_id: int, **columns) -> dict:
    return {
        "user_id": user_id,
        "user_status": "ACTIVE",
        "date_created": datetime(2023, 1, 1),
        **columns,
    }


def home(user_id: int, street: str, **columns) -> dict:
    return {
        "user_id": user_id,
        "street": street,
        "postal_code": "Z1",
        "postal_country": "XA",
        **columns,
    }


def test_duplicate_accounts_ignores_formatting_differences(spark, tmp_path):
    history = [{"quiz_id": quiz, "score": 70 + quiz} for quiz in (1, 2, 3)]
    accounts = [
        account(
            1,
            phone="+999 12-34",
            email="Ann.Lee@example.org ",
            first_name="Ann",
            last_name="Lee",
            country="XA",
        ),
        account(
            2,
            phone="(999) 1234",
            email="ann.lee@example.org",
            first_name="lee",
            last_name="ANN",
        ),
        account(
            3,
            email="annlee77+work@example.org",
            first_name="Anne",
            last_name="Lea",
            country="xa",
        ),
        account(4, payee_code="P1", quiz_attempts=history, email="annlee@example.com"),
        account(5, payee_code="P1", quiz_attempts=[None, *reversed(history)]),
        account(8, first_name="Anna", last_name="Leo", country="XA"),
        *(
            account(
                n,
                phone=" - ",
                email="",
                first_name="",
                last_name="",
                quiz_attempts=history[:2],
            )
            for n in (6, 7)
        ),
    ]
    match_groups = {
        "phone": (1, 2),
        "email": (1, 2),
        "email_stem": (1, 2, 3),
        "name": (1, 2),
        "name_sound": (1, 3),
        "payee": (4, 5),
        "quiz_history": (4, 5),
        "photo": (1, 3),
        "resume": (3, 8),
    }
    details = [
        home(1, "7 Elm Road", photo_hash="ABC1", resume_hash=""),
        home(3, "Elm Rd. 7", photo_hash="abc1", resume_hash="d2"),
        home(8, "9 Elm Road", photo_hash="", resume_hash="d2"),
    ]
    expected = [
        (user, kind, users[0], len(users))
        for kind, users in match_groups.items()
        for user in users
    ]
    source_dir = write_sources(tmp_path, contributors=accounts, account_details=details)
    assert rows_of(duplicate_accounts(spark, source_dir)) == Counter(expected)


def test_phonetic_match_rate_stays_low_as_table_grows(spark, data_dir):
    for scale, account_count in (("sf0.01", 800), ("sf0.1", 8000)):
        matches_df = duplicate_accounts(spark, str(data_dir / scale)).filter(
            "match_kind = 'name_sound'"
        )
        assert matches_df.count() / account_count < 0.005


def reference_match_keys(record: dict) -> dict[str, object]:
    """Compute an account's match keys in plain Python, excluding the phonetic name key."""
    email = (record["email"] or "").strip(" ").lower()
    local_part, domain, *_ = [*email.split("@"), ""]
    stem = re.sub(r"\+.*|[.0-9]", "", local_part)
    names = sorted(
        (record[name] or "").strip(" ").lower() for name in ("first_name", "last_name")
    )
    attempts = [
        (attempt["quiz_id"], attempt["score"])
        for attempt in record["quiz_attempts"] or []
        if attempt
    ]
    history = sorted(attempt for attempt in attempts if None not in attempt)
    return {
        "phone": re.sub("[^0-9]", "", record["phone"] or ""),
        "payee": record["payee_code"],
        "email": email,
        "email_stem": stem and (stem, domain),
        "name": all(names) and names,
        "quiz_history": len(history) >= 3 and history,
        **{
            kind: (record.get(f"{kind}_hash") or "").strip(" ").lower()
            for kind in ("photo", "resume")
        },
    }


def test_duplicate_accounts_matches_pairwise_comparison(spark, odd_records, odd_dir):
    details = {row["user_id"]: row for row in odd_records["account_details"]}
    keys_by_user = {
        row["user_id"]: reference_match_keys(row | details.get(row["user_id"], {}))
        for row in odd_records["contributors"]
    }
    expected = Counter()
    for user, match_keys in keys_by_user.items():
        for kind, match_key in match_keys.items():
            matches = [
                other
                for other in keys_by_user
                if match_key and keys_by_user[other][kind] == match_key
            ]
            if len(matches) > 1:
                expected[user, kind, min(matches), len(matches)] += 1
    assert (
        rows_of(duplicate_accounts(spark, odd_dir).filter("match_kind != 'name_sound'"))
        == expected
    )


def test_fraudulent_account_triggers_all_flags_and_legitimate_account_none(
    spark, tmp_path
):
    def make_activity(log_id: int, user_id: int, host: int) -> dict:
        context = {"ip_address": f"192.0.2.{host}", "project_id": 1}
        return {
            "log_id": log_id,
            "user_id": user_id,
            "activity_type": "PROJECT_VIEW",
            "date_created": RECENT,
            **context,
        }

    def make_ip_rating(log_id: int, user_id: int, **columns) -> dict:
        keys = {
            "arrival_id": log_id,
            "quality_id": log_id,
            "login_id": log_id,
            "user_id": user_id,
        }
        timestamps = dict.fromkeys(
            ["created_at", "login_at"], f"{RECENT:%Y/%m/%d %H:%M:%S.%f}"
        )
        coordinates = {"latitude": 0.0, "longitude": float(log_id)}
        return {
            "feed_name": "quality",
            "batch_no": 1,
            **keys,
            **timestamps,
            **coordinates,
            **columns,
        }

    def make_invoice_line(assignment_id: int, minutes: int) -> dict:
        span = {"work_start": RECENT, "work_end": RECENT + timedelta(minutes=minutes)}
        return {
            "line_id": assignment_id,
            "invoice_id": 1,
            "is_special": False,
            "assignment_id": assignment_id,
            **span,
        }

    fraudulent = 1
    duplicate = 2
    terminated = 3
    legitimate = 4
    unknown_country = 5
    uploads = {
        "photo_hash": "a1",
        "resume_hash": "b2",
        "resume_text": "Someone Else",
        "browser_zone": "South",
    }
    identity = {
        "first_name": "Ann",
        "last_name": "Lee",
        "country": "XA",
        "email": "ann@example.org",
        "phone": "1234",
        "payee_code": "P1",
        "quiz_attempts": [{"quiz_id": quiz, "score": 90} for quiz in range(3)],
    }
    malicious = {"user_status": "TERMINATED", "termination_reason": "MALICIOUSNESS"}
    languages = [{"locale_code": str(n)} for n in range(10)]
    source_dir = write_sources(
        tmp_path,
        contributors=[
            account(
                fraudulent,
                **identity,
                notes=[{"note_text": "Cheats"}],
                languages=languages,
            ),
            account(
                duplicate,
                **identity,
                notes=[{"note_text": "fraud?"}],
                date_created=datetime(2023, 1, 1, 0, 5),
            ),
            account(
                terminated,
                email="ann2@example.org",
                country="QM",
                date_created=datetime(2023, 1, 2),
                **malicious,
            ),
            account(
                legitimate,
                country=" xa",
                first_name="Lee",
                last_name="Ann",
                date_created=datetime(2023, 2, 1, 0, 5),
            ),
            account(unknown_country, country="ZZ"),
        ],
        account_details=[
            home(fraudulent, "7 Elm Road", **uploads),
            home(duplicate, "7 Elm Rd", **uploads),
            home(legitimate, "8 Elm Road", browser_zone="North", resume_text="Dr. Ann"),
        ],
        zone_countries=[
            {"zone_name": "North", "country": "XA"},
            {"zone_name": "South", "country": "QM"},
        ],
        support_tickets=[
            {"ticket_id": n, "user_id": n, "body": "a b c d e f g h i j"}
            for n in (fraudulent, duplicate)
        ],
        lookups=[
            {
                "kind": "country",
                "code": code,
                "pay_rates": [{"rate_type": "HOURLY", "pay_rate": rate}],
            }
            for code, rate in (("XA", 15), ("QM", 3))
        ],
        activity_log=[
            *(
                make_activity(10 * user + host, user, host)
                for user in (fraudulent, duplicate, terminated)
                for host in range(10)
            ),
            make_activity(99, legitimate, 99),
            make_activity(98, unknown_country, 98),
        ],
        ip_feed=[
            *(
                make_ip_rating(
                    log_id, fraudulent, country_code="QM", vpn=True, bot_status=True
                )
                for log_id in (10, 11)
            ),
            make_ip_rating(99, legitimate, country_code="XA"),
            make_ip_rating(98, unknown_country, country_code="XA"),
        ],
        assignments=[
            *(
                {
                    "assignment_id": n,
                    "user_id": fraudulent,
                    "project_id": 1,
                    "locale_id": n,
                }
                for n in range(10)
            ),
            {"assignment_id": 99, "user_id": legitimate, "project_id": 1},
        ],
        invoices=[
            {
                "user_id": user_id,
                "date_created": created_at,
                "amount_authorized": Decimal(amount),
            }
            for user_id, latest_amount in ((fraudulent, 301), (legitimate, 300))
            for created_at, amount in (
                (datetime(2024, 1, 1), 100),
                (RECENT, latest_amount),
            )
        ],
        invoice_lines=[
            make_invoice_line(0, 360),
            make_invoice_line(1, 361),
            make_invoice_line(99, 719),
        ],
    )
    rows = {
        row.user_id: row for row in contributor_fraud_flags(spark, source_dir).collect()
    }
    flag_names = [name for rules in FLAGS.values() for name in rules]
    assert [name for name in flag_names if not rows[fraudulent][f"flag_{name}"]] == []
    for user in (legitimate, unknown_country):
        assert [
            name for name in flag_names if rows[user][f"flag_{name}"] is not False
        ] == []
    assert (
        rows[fraudulent].num_flags,
        rows[fraudulent].risk_level,
        rows[legitimate].risk_level,
    ) == (len(flag_names), "HIGH", "NONE")
    # Self-matches are excluded, so only the five flags based on other kinds of account are set.
    assert (
        rows[terminated].ip_collusion_score_pct,
        rows[terminated].duplicates_score_pct,
    ) == (71, 11)
    expected = {
        "seconds_to_email_stem": (300, 86_100, None),
        "seconds_to_name": (300, None, 31 * 86_400),
        "pct_ips_suspicious": (100, 100, 0),
        "pct_hours_other_country": (100, 100, 0),
        "first_ip_country": ("QM", None, "XA"),
    }
    assert {
        name: tuple(rows[user][name] for user in (fraudulent, terminated, legitimate))
        for name in expected
    } == expected


def test_fraud_flags_match_dimension_and_measure_specs(spark, source_dir):
    flags_df = materialize(contributor_fraud_flags(spark, source_dir), "flags")
    for spec_sql in (
        build_spec_sql("contributor_dim"),
        build_spec_sql("fraud_flag_measures"),
    ):
        columns, _ = run_sql(spec_sql, source_dir)
        assert_matches_sql(flags_df.select(*dict(columns)), spec_sql, source_dir)


def test_score_meets_auc_threshold_on_held_out_accounts(spark, data_dir, output_dir):
    held_out = (
        malicious_account_score(spark, str(data_dir / "sf0.1"), output_dir)
        .filter("held_out")
        .collect()
    )
    positives, negatives = (
        [row.score for row in held_out if row.is_malicious is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert min(len(positives), len(negatives)) >= 50
    assert auc >= 0.7
    (report,) = read_stored_table(
        output_dir, "malicious_account_score", QUALITY_REPORT
    ).collect()
    assert report.area_under_roc == pytest.approx(auc, abs=0.01)


def test_held_out_labels_do_not_leak_into_scores(spark, odd_records, odd_dir, tmp_path):
    malicious = {
        "user_status": "TERMINATED",
        "termination_reason": "MALICIOUSNESS",
        "notes": None,
    }
    relabelled = [
        {**row, **malicious} if row["user_id"] % 5 == 0 else row
        for row in odd_records["contributors"]
    ]
    relabelled_dir = write_sources(
        tmp_path, **{**odd_records, "contributors": relabelled}
    )
    scores = rows_of(malicious_account_score(spark, odd_dir), "user_id", "score")
    assert (
        rows_of(malicious_account_score(spark, relabelled_dir), "user_id", "score")
        == scores
    )
    assert len(scores) == len(relabelled)
    assert all(0 <= score <= 1 for _, score in scores)


def test_scores_all_accounts_when_no_positive_labels_exist(spark, tmp_path):
    scores_df = malicious_account_score(
        spark, write_sources(tmp_path, contributors=[account(n) for n in range(9)])
    )
    assert [0 < row.score < 0.5 for row in scores_df.collect()] == [True] * 9
