"""Tests for summary and recruiting tables on small synthetic datasets with hand-computed results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from crewledger.loads.headcount import qualifying_headcount_hourly
from crewledger.marts.campaigns.attribution import ready_by_campaign
from crewledger.marts.dimensions.quizzes import quiz_question_dim
from crewledger.marts.funnel.summaries import active_vs_invoiced, conversion_counts
from crewledger.marts.invoicing.summaries import (
    monthly_invoicers,
    monthly_malicious_payments,
    paid_invoice_counts,
)
from crewledger.marts.recruiting.candidates import (
    attribute_values,
    project_opt_outs,
    recent_user_languages,
)
from crewledger.marts.recruiting.targets import hiring_target_totals
from tests.support import TICK, rows_of, table, write_sources

JANUARY, APRIL, MAY = (datetime(2024, month, 1) for month in (1, 4, 5))
PROJECTS = table(
    "project_id project_name project_status project_type client_id rate_type",
    (7, "Maps", "ENABLED", "SEARCH", 3, "PIECERATE"),
    (8, "Ads", "DISABLED", None, None, "PIECERATE"),
)
LOOKUPS = table(
    "lookup_id kind code display_name language_code country_code code_3",
    (5, "locale", "qaa_XAA", "Qaa", "qaa", "XAA"),
    (1, "country", "XA", None, None, None, "XAA"),
    (2, "paid_campaign", "spring"),
)


@pytest.fixture(scope="module")
def billing_dir(spark, tmp_path_factory) -> str:
    """Write source tables for the billing tests.

    User 1 has three assignments on project 7: two in locale 5 and one with a null locale. User 3 was terminated
    for malicious activity, and user 9 has no contributor record.
    """
    assignments = table(
        "assignment_id user_id project_id locale_id assignment_status active_date",
        *((assignment_id, 1, 7, 5, "ACTIVE") for assignment_id in (10, 11)),
        (12, 1, 7, None, "ACTIVE"),
        (13, 1, 8, 5, "ACTIVE"),
        (20, 2, 7, 5, "ACTIVE"),
        (30, 3, 7, 5, "REVOKED", JANUARY),
        (31, 3, 8, 5, "REVOKED"),
        (40, 4, 7, 5, "ACTIVE"),
        (50, 5, 7, 5, "ACTIVE"),
        (60, 6, 7, 5, "REJECTED"),
        (90, 9, 7, 5, "ACTIVE"),
    )
    billing_rows = [
        (10, "PAID", APRIL, APRIL, 1),
        (10, "PAID", APRIL + TICK, APRIL - TICK, 2),
        (11, "PAID", APRIL + TICK, APRIL, 4),
        (11, "PAID", MAY, MAY, 8),
        (12, "PAID", MAY, MAY, 16),
        (13, "DRAFT", MAY, MAY, 32),
        (20, "DRAFT", MAY, APRIL, 64),
        (30, "PAID", MAY, APRIL, -128),
        (30, "APPROVED", MAY, MAY, 256),
        (31, "PAID", MAY, APRIL, 512),
        (40, "PAID", APRIL, APRIL, None),
        (90, "PAID", MAY, APRIL, 1024),
    ]
    invoices = [
        (n, assignment_id // 10, status, created_at, start.date())
        for n, (assignment_id, status, created_at, start, _) in enumerate(billing_rows)
    ]
    lines = [
        (n, assignment_id, False, units)
        for n, (assignment_id, *_, units) in enumerate(billing_rows)
    ]
    signups = [(1, "spring"), (1, "Spring"), (2, None), (None, "spring")]
    return write_sources(
        tmp_path_factory.mktemp("billing"),
        projects=PROJECTS,
        lookups=LOOKUPS,
        contributors=table(
            "user_id user_status country termination_reason",
            (1, "ACTIVE", "XA", "MALICIOUSNESS"),
            (2, "EXPRESS_ACTIVE", "XA"),
            (3, "TERMINATED", "XA", "MALICIOUSNESS"),
            (4, "INTERNAL", "XA"),
            (5, "ACTIVE", "xa"),
            (6, "ACTIVE", "XA"),
        ),
        assignments=[
            row | {"effective_rate": Decimal(1), "date_created": JANUARY}
            for row in assignments
        ],
        invoices=table(
            "invoice_id user_id invoice_status date_created start_date", *invoices
        ),
        invoice_lines=table("invoice_id assignment_id is_special units", *lines),
        web_events=table(
            "event_name user_id utm_campaign",
            *(("VerifyEmailSuccess", *signup) for signup in signups),
        ),
    )


def test_conversion_counts_distinct_users_per_stage(spark, billing_dir):
    assert rows_of(conversion_counts(spark, billing_dir)) == Counter(
        [(7, 5, "XA", 5, 5, 4, 4, 4, 2), (7, None, "XA", 1, 1, 1, 1, 1, 1)]
    )


def test_invoiced_count_is_zero_for_null_locale(spark, billing_dir):
    assert rows_of(active_vs_invoiced(spark, billing_dir)) == Counter(
        [
            (7, 5, "XA", 1, 1),
            (7, 5, "xa", 1, 0),
            (7, None, "XA", 1, 0),
            (8, 5, "XA", 1, 1),
        ]
    )


def test_paid_invoice_counts_deduplicate_timestamps_and_exclude_cutoff(
    spark, billing_dir
):
    assert rows_of(paid_invoice_counts(spark, billing_dir)) == Counter(
        [
            (1, 7, 5, "XA", 2),
            (1, 7, None, "XA", 1),
            (3, 7, 5, "XA", 1),
            (3, 8, 5, "XA", 1),
        ]
    )


def test_monthly_invoicer_average_excludes_empty_months(spark, billing_dir):
    assert rows_of(monthly_invoicers(spark, billing_dir)) == Counter(
        [(7, "XA", 5, 2.5, 2), (7, "XA", None, 1, 1)]
    )


def test_only_months_with_a_malicious_payment_are_listed(spark, billing_dir):
    assert rows_of(monthly_malicious_payments(spark, billing_dir)) == {
        (7, "Apr-2024", "SEARCH", 3, 901, 1, -128): 1
    }


def test_ready_assignments_fan_out_per_signup(spark, billing_dir):
    fanout_rows = [
        (assignment_id, source)
        for assignment_id in (10, 11, 12, 13)
        for source in ("Paid", "Not Paid")
    ]
    assert rows_of(
        ready_by_campaign(spark, billing_dir), "assignment_id", "campaign_source"
    ) == Counter([*fanout_rows, (20, "Not Paid"), (30, "Not Paid"), (50, "Not Paid")])


def test_questions_join_to_quizzes_on_quiz_id_or_item_id(spark, tmp_path):
    quizzes = table(
        "quiz_id quiz_title item_ids",
        (1, "A", [4, None]),
        (1, None, [5]),
        (2, "B"),
        (None, "C", [4]),
    )
    questions = table(
        "question_id quiz_id item_id question_text",
        (10, 1, 4, "x"),
        (11, None, 5),
        (12,),
        (None, 2),
    )
    projects = table(
        "project_id quizzes questions",
        (7, quizzes, questions[:1]),
        (8, [None], questions),
    )
    assert rows_of(
        quiz_question_dim(spark, write_sources(tmp_path, projects=projects))
    ) == Counter(
        [
            (1, "A", 10, "x"),
            (1, "A", 11, None),
            (1, None, 10, "x"),
            (1, None, 11, None),
            (2, "B", None, None),
        ]
    )


def test_qualifying_headcount_depends_on_project_type_and_hour(spark, tmp_path):
    hour = datetime(2024, 1, 2, 8)
    source_dir = write_sources(
        tmp_path,
        projects=PROJECTS,
        lookups=LOOKUPS,
        contributors=table(
            "user_id user_status country first_hired_at job_offer_start_at",
            (1, "ACTIVE", "XA", hour - TICK),
            (2, "EXPRESS_ACTIVE", "xa", hour, JANUARY),
            (3, "ACTIVE", "XA", hour),
        ),
        assignments=table(
            "user_id project_id assignment_status locale_id",
            *(
                (user, 7, status, 5)
                for user in (1, 3)
                for status in ("EXAM_SCHEDULED", "EXAM_FAILED")
            ),
            *((2, project, "QUALIFYING") for project in (7, 8, 9)),
            (1, 8, "EXAM_SCHEDULED"),
        ),
    )
    headcount_df = qualifying_headcount_hourly(
        spark, source_dir, None, [hour.replace(minute=15)]
    )
    keys = [b"7-XAA-5-XAA-qaa----2024-01-01", b"8--------2024-01-01"]
    assert rows_of(
        headcount_df, "unique_key", "fact_date", "fact_time", "headcount"
    ) == Counter(
        (md5(key).hexdigest(), date(2024, 1, 1), datetime(2024, 1, 2, 0, 15), 1)
        for key in keys
    )


@pytest.fixture(scope="module")
def recruiting_dir(spark, tmp_path_factory) -> str:
    """Write source tables for the recruiting tests.

    Users 1 and 2 are eligible for outreach. User 3 last logged in just before the cutoff, and user 4 is suspended.
    """
    attribute_rows = [(1, "x"), (0, "a ", 2, -3), (None, "y"), (0, None, 1), (0,)]
    attributes = table(
        "is_disabled string_value boolean_value numeric_value", *attribute_rows
    )
    opt_outs = table(
        "mail_type is_unsubscribed",
        ("NEWS", 1),
        ("NEWS", 1),
        ("NEWS", 0),
        ("RECRUITMENT", 1),
        (None, 1),
    )
    languages = table(
        "locale_code is_primary language_status",
        ("qaa_XAA", 1, "ACTIVE"),
        ("qaa_XAA", 1),
        ("QAA_XAA",),
    )
    targets = table(
        "locale_code owner_email headcount",
        *[("qaa_XAA", "a@x.test", 2)] * 2,
        ("qaa_XAA", "a@x.test", -1),
        ("other", "A@x.test", 3),
        ("other", None, 4),
        (None, None, 0),
    )
    return write_sources(
        tmp_path_factory.mktemp("recruiting"),
        projects=[project | {"hiring_targets": targets} for project in PROJECTS],
        lookups=LOOKUPS,
        contributors=table(
            "user_id user_status languages email first_name last_name",
            (1, "ON_HOLD", languages, "a@x.test", "Ann", "Lee"),
            (2, "ACTIVE", None, "a@x.test", "Bo", "Li"),
            (3, "ACTIVE", languages),
            (4, "SUSPENDED", languages),
        ),
        activity_log=table(
            "user_id activity_type date_created",
            *((user, "LOGIN", JANUARY) for user in (1, 1, 2, 4)),
            (3, "LOGIN", JANUARY - TICK),
            (3, "LOGOUT", MAY),
        ),
        assignments=table(
            "assignment_id user_id project_id custom_attributes opt_outs",
            (1, 1, 7, attributes),
            (2, 1, 8, attributes, opt_outs),
            (3, 3, 7, attributes),
            (4, 99, 7, None, opt_outs),
        ),
    )


def test_typed_attribute_values_are_concatenated(spark, recruiting_dir):
    attributes_df = attribute_values(spark, recruiting_dir)
    assert rows_of(
        attributes_df,
        "assignment_id",
        "attribute_no",
        "boolean_text",
        "attribute_value",
    ) == Counter(
        [(1, 1, "False", "a False-3"), (1, 3, "True", "True"), (1, 4, None, "")]
    )


def test_shared_owner_email_does_not_double_count_targets(spark, recruiting_dir):
    totals_df = hiring_target_totals(spark, recruiting_dir)
    assert rows_of(
        totals_df, "project_id", "locale_code", "owner_name", "locale_name", "headcount"
    ) == Counter([(7, "qaa_XAA", "Ann Lee", "Qaa", 4), (7, "other", None, None, 7)])


def test_deduplicates_languages_and_keeps_users_without_languages(
    spark, recruiting_dir
):
    languages_df = recent_user_languages(spark, recruiting_dir)
    assert rows_of(
        languages_df, "user_id", "locale_code", "is_primary", "locale_id"
    ) == Counter(
        [(1, "qaa_XAA", 1, 5), (1, "QAA_XAA", None, None), (2, None, None, None)]
    )


def test_later_opt_in_does_not_override_opt_out(spark, recruiting_dir):
    assert rows_of(project_opt_outs(spark, recruiting_dir)) == {
        (99, "7 - Maps", "NEWS"): 2
    }
