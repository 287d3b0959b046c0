"""Declared schemas of the raw tables. Timestamps are in UTC and stored without a time zone."""

SCHEMAS = {
    "contributors": """
        user_id bigint, user_status string, first_name string, last_name string, email string, phone string,
        country string, primary_locale string, tenant string, payee_code string, termination_reason string,
        date_created timestamp_ntz, date_updated timestamp_ntz,
        first_hired_at timestamp_ntz, job_offer_start_at timestamp_ntz,
        team_types array<string>,
        profiles array<struct<age: int, gender: string, date_created: timestamp_ntz>>,
        languages array<struct<
            locale_code: string, spoken_fluency: string, written_fluency: string, is_primary: int,
            language_status: string, date_created: timestamp_ntz>>,
        notes array<struct<note_text: string, date_created: timestamp_ntz>>,
        signatures array<string>,
        quiz_attempts array<struct<quiz_id: bigint, quiz_result: string, score: int, date_created: timestamp_ntz>>
    """,
    "projects": """
        project_id bigint, project_name string, project_type string, project_status string, rate_type string,
        customer_id bigint, customer_name string, client_id bigint, client_name string, internal_notes string,
        date_created timestamp_ntz, date_updated timestamp_ntz,
        hiring_targets array<struct<
            locale_code: string, hiring_country: string, owner_email: string, priority: string, headcount: int>>,
        quizzes array<struct<quiz_id: bigint, quiz_title: string, usage_type: string, item_ids: array<bigint>>>,
        questions array<struct<question_id: bigint, quiz_id: bigint, item_id: bigint, question_text: string>>
    """,
    "lookups": """
        lookup_id bigint, kind string, code string, display_name string, code_3 string,
        language_code string, country_code string,
        pay_rates array<struct<province: string, rate_type: string, pay_rate: double, date_updated: timestamp_ntz>>
    """,
    "assignments": """
        assignment_id bigint, user_id bigint, project_id bigint, locale_id bigint, to_locale_id bigint,
        assignment_status string, effective_rate decimal(10,4),
        registration_process_id bigint, qualification_process_id bigint,
        date_created timestamp_ntz, date_updated timestamp_ntz, application_date timestamp_ntz,
        screened_date timestamp_ntz, active_date timestamp_ntz, revoked_date timestamp_ntz, revoked_reason string,
        custom_attributes array<struct<
            attribute_name: string, is_disabled: int, string_value: string, numeric_value: int, boolean_value: int>>,
        opt_outs array<struct<mail_type: string, is_unsubscribed: int, date_updated: timestamp_ntz>>,
        timesheets array<struct<external_user: string, completion_date: date, report_date: date, millis: bigint>>
    """,
    "status_changes": """
        change_id bigint, user_id bigint, project_id bigint, new_status string, reason string,
        date_created timestamp_ntz
    """,
    "activity_log": """
        log_id bigint, user_id bigint, activity_type string, login_result string, ip_address string,
        project_id bigint, user_agent string, date_created timestamp_ntz
    """,
    "ip_feed": """
        arrival_id bigint, batch_no int, feed_name string, created_at string, ip_address string,
        quality_id bigint, login_id bigint, user_id bigint, login_at string, country_code string, isp string,
        latitude double, longitude double, fraud_score string,
        vpn boolean, active_vpn boolean, tor boolean, is_proxy boolean, bot_status boolean,
        email string, vendor string, check_status string
    """,
    "invoices": """
        invoice_id bigint, user_id bigint, invoice_status string, direct_pay_type string,
        start_date date, end_date date, amount_authorized decimal(12,2), amount_paid decimal(12,2),
        date_created timestamp_ntz, date_updated timestamp_ntz,
        invoice_events array<struct<event_type: string, date_created: timestamp_ntz>>
    """,
    "invoice_lines": """
        line_id bigint, invoice_id bigint, is_special boolean, assignment_id bigint, description string,
        units int, work_start timestamp_ntz, work_end timestamp_ntz,
        project_id bigint, special_type string, special_rate decimal(10,4), millis bigint,
        dollar_amount decimal(12,2)
    """,
    "process_steps": """
        step_id bigint, process_id bigint, user_id bigint, process_type string, step_order int, step_name string,
        step_status string, attribute_name string, attribute_value string,
        date_created timestamp_ntz, date_updated timestamp_ntz
    """,
    "web_events": """
        insert_id string, event_name string, epoch_seconds bigint, distinct_id string, user_id bigint,
        utm_campaign string, utm_content string, page_url string
    """,
    "exam_batches": """
        exam_id bigint, load_no int, exam_title string, exam_status string, raters array<string>,
        phases array<struct<
            phase_name: string,
            rater_scores: array<struct<rater: string, scores: array<struct<metric: string, score: double>>>>>>
    """,
    "account_details": """
        user_id bigint, street string, city string, postal_code string, postal_country string, browser_zone string,
        photo_hash string, resume_hash string, resume_text string
    """,
    "support_tickets": "ticket_id bigint, user_id bigint, topic string, body string, date_created timestamp_ntz",
    "zone_countries": "entry_id bigint, zone_name string, country string",
}
