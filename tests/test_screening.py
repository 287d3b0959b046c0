"""Tests for the fraud signals used in account screening. All tickets, addresses and people are synthetic."""

from collections import Counter
from datetime import date, datetime

from crewledger.marts.fraud.billing import overbilled_days
from crewledger.marts.fraud.consistency import account_consistency
from crewledger.marts.fraud.lookalikes import (
    similar_postal_addresses,
    similar_quiz_histories,
    similar_tickets,
)
from tests.support import rows_of, write_sources


def test_tickets_match_at_70_percent_similarity_and_not_transitively(spark, tmp_path):
    messages = [
        (1, "a b c d e f g h i j"),
        (2, "B, c_d e f g h i j k l!"),
        (3, "d e f g h i j k l m"),
        (3, "d e f g h i j k l m"),
        (4, "a b c d e f g h i"),
        (None, "a b c d e f g h i j"),
        *((user_id, "é q r s t u v w x y") for user_id in (3, 5, 6)),
        (7, "É q r s t u v w x y"),
        *[(8, "1 2 3 4 5 6 7 8 9 10")] * 2,
    ]
    tickets = [
        {"ticket_id": n, "user_id": user_id, "body": body}
        for n, (user_id, body) in enumerate(messages)
    ]
    assert rows_of(
        similar_tickets(spark, write_sources(tmp_path, support_tickets=tickets * 2))
    ) == Counter(
        [
            (1, 1, 1, 0.7, 2),
            (2, 1, 2, 0.7, 1),
            (3, 3, 4, 1, 5),
            (5, 1, 3, 1, 3),
            (6, 1, 3, 1, 3),
            (7, 1, 3, 7 / 9, 3),
        ]
    )


def test_widely_shared_text_and_address_are_counted_without_pairwise_comparison(
    spark, tmp_path
):
    num_users = 30_000
    address = {"street": "Elm Road", "postal_code": "Z1", "postal_country": "XA"}
    messages = (
        (user_id, body)
        for user_id in range(num_users)
        for body in ("a b c d e f g h i j", f"{user_id // 2} " * 10)
    )
    source_dir = write_sources(
        tmp_path,
        support_tickets=[
            {"ticket_id": n, "user_id": user_id, "body": body}
            for n, (user_id, body) in enumerate(messages)
        ],
        account_details=[
            {"user_id": user_id, **address} for user_id in range(num_users)
        ],
    )
    for query in (similar_tickets, similar_postal_addresses):
        assert rows_of(query(spark, source_dir), "other_users") == {
            (num_users - 1,): num_users
        }


def test_quiz_histories_match_on_half_of_quizzes_despite_retakes(spark, tmp_path):
    histories = {
        1: [(1, 50), (2, 60)],
        2: [(2, 57), (1, 53), (1, 10), (1, 10), (3, 70), (4, 80)],
        3: [(1, 56), (2, 54), (3, 70), (None, 1), (9, None)],
        4: [(1, 50), (2, 60), (5, 0), (6, 0), (7, 0)],
        5: [(1, 50), (1, 51)],
        6: [(1, 50), (1, 51)],
        7: [(3, 73), (4, 77)],
    }
    contributors = [
        {
            "user_id": user_id,
            "quiz_attempts": [
                None,
                *({"quiz_id": quiz_id, "score": score} for quiz_id, score in history),
            ],
        }
        for user_id, history in histories.items()
    ]
    matches_df = similar_quiz_histories(
        spark, write_sources(tmp_path, contributors=[*contributors, {"user_id": 8}])
    )
    assert rows_of(matches_df) == Counter(
        [(1, 1, 2, 2, 2), (2, 3, 4, 3, 3), (3, 1, 3, 2, 3), (7, 1, 2, 2, 2)]
    )


def test_addresses_match_with_typos_but_not_different_numbers(spark, tmp_path):
    addresses = [
        ("12 Elm Road", "Z1 1"),
        ("1-2, ELM road", "z11"),
        ("12 Élm Roa", "Z11"),
        ("12 Élm R", "Z11"),
        ("21 Elm Road", "Z11"),
        ("12 Elm Road", "Z12"),
        *[(" - ", "Z11"), ("12 Elm Road", None)] * 2,
    ]
    details = [
        {
            "user_id": n,
            "street": street,
            "postal_code": postal_code,
            "postal_country": "XA",
        }
        for n, (street, postal_code) in enumerate(addresses, 1)
    ]
    assert rows_of(
        similar_postal_addresses(
            spark, write_sources(tmp_path, account_details=details)
        )
    ) == Counter([(1, 2, 1, 2, 0), (2, 2, 1, 1, 0), (3, 3, 0, 1, 2), (4, 1, 0, 3, 2)])


def test_billed_minutes_are_split_by_calendar_date(spark, tmp_path):
    work_intervals = [
        (1, "2024-05-15 00:00", "2024-05-17 12:00:59"),
        (1, "2024-06-01 18:00:59", "2024-06-02 11:59"),
        (2, "2024-06-01 12:30", "2024-06-01 18:30"),
        (2, "2024-06-01 10:00:01", "2024-06-01 10:00:59"),
        (2, "2024-06-01 09:00", "2024-06-01 08:00"),
        (2, "2024-06-30 00:00", "9000-01-01 00:00"),
        (2, None, "2024-06-09 00:00"),
        (2, "2024-06-09 00:00", None),
        (3, "2024-06-05 00:00", "2024-06-06 00:00"),
    ]
    invoice_lines = [
        {"is_special": False, "assignment_id": assignment_id}
        | {
            "work_start": start and datetime.fromisoformat(start),
            "work_end": end and datetime.fromisoformat(end),
        }
        for assignment_id, start, end in work_intervals
    ]
    assignments = [{"assignment_id": n, "user_id": 7} for n in (1, 2)]
    result_df = overbilled_days(
        spark,
        write_sources(tmp_path, invoice_lines=invoice_lines, assignments=assignments),
    )
    assert rows_of(result_df) == Counter(
        [
            (7, date(2024, 5, 17), 720, 1, 0),
            (7, date(2024, 6, 1), 720, 2, 30),
            (7, date(2024, 6, 30), 1440, 1, 0),
        ]
    )


def test_accounts_are_checked_against_resume_logins_and_time_zone(spark, tmp_path):
    def make_rating_row(row_id: int, user_id: int, country: str) -> dict:
        keys = {
            "arrival_id": row_id,
            "quality_id": row_id,
            "login_id": user_id,
            "user_id": user_id,
            "batch_no": 1,
        }
        timestamps = dict.fromkeys(
            ["created_at", "login_at"], "2024/06/01 00:00:00.000000"
        )
        return {
            "feed_name": "quality",
            "country_code": country,
            "vpn": row_id == 1,
            **keys,
            **timestamps,
        }

    login = {"ip_address": "192.0.2.1", "date_created": datetime(2024, 5, 17)}
    source_dir = write_sources(
        tmp_path,
        contributors=[
            {
                "user_id": 1,
                "country": " xa",
                "email": " A@x.test",
                "first_name": "É",
                "last_name": " ",
                "phone": "1-2",
            },
            {"user_id": 2, "country": "ZZ", "email": "b@x.test", "phone": "3"},
            {"user_id": 3, "country": "QM", "email": "c@x.test"},
        ],
        account_details=[
            {"user_id": user_id, "browser_zone": "South", "resume_text": resume}
            for user_id, resume in (
                (1, "é, a@X.test, 1 or 2"),
                (2, "no digits"),
                (3, ""),
            )
        ],
        zone_countries=[
            {"zone_name": "South", "country": country} for country in ("QM", "XB", None)
        ],
        lookups=[{"kind": "country", "code": code} for code in ("XA", "QM")],
        activity_log=[{"log_id": n, "user_id": n, **login} for n in (1, 2, 3)],
        ip_feed=[
            make_rating_row(1, 1, "XA"),
            make_rating_row(2, 1, "QM"),
            make_rating_row(3, 2, "QM"),
            make_rating_row(4, 3, "xa"),
        ],
    )
    assert rows_of(account_consistency(spark, source_dir)) == Counter(
        [
            (1, True, False, None, True, "XA", "XA", True, True, True, True, True),
            (
                2,
                False,
                None,
                None,
                False,
                None,
                "QM",
                False,
                False,
                False,
                False,
                False,
            ),
            (3, None, None, None, None, "QM", "xa", False, False, False, False, False),
        ]
    )
