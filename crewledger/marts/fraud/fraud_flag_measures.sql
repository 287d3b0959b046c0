-- uses: ip_risk_profile, login_travel_speed, ip_quality_summary, shared_ip_exposure
-- uses: account_consistency, overbilled_days, similar_postal_addresses, similar_tickets, similar_quiz_histories
-- The measures of contributor_fraud_flags, without the counts of duplicate accounts.
WITH spans AS (
    SELECT user_id,
           date_diff('minute', date_trunc('minute', work_start), date_trunc('minute', work_end)) AS minutes,
           work_end > lead(work_start) OVER (PARTITION BY user_id ORDER BY work_start, line_id) AS runs_into_next
    FROM invoice_lines JOIN assignments USING (assignment_id)
    WHERE NOT is_special AND work_start >= TIMESTAMP '2024-05-17' AND minutes > 0
)
SELECT user_id,
       coalesce(len(list_distinct([l.locale_code FOR l IN languages])), 0) AS language_count,
       (SELECT count(DISTINCT locale_id) FROM assignments x WHERE x.user_id = c.user_id) AS locale_count,
       (SELECT count(*) FROM login_travel_speed x WHERE x.user_id = c.user_id AND impossible) AS impossible_moves,
       coalesce(a.other_users, 0) AS others_with_similar_address,
       coalesce(t.other_users, 0) AS others_with_similar_ticket,
       coalesce(h.other_users, 0) AS others_with_similar_quizzes, coalesce(h.shared_quizzes, 0) AS shared_quizzes,
       (SELECT min(ip_pay_rate) FROM ip_risk_profile x WHERE x.user_id = c.user_id) AS lowest_ip_pay_rate,
       (SELECT count(*) FROM overbilled_days x WHERE x.user_id = c.user_id) AS long_days,
       (SELECT count(*) FROM spans x WHERE x.user_id = c.user_id AND runs_into_next) AS overlapping_spans,
       (SELECT max(amount_authorized) FROM invoices x
        WHERE x.user_id = c.user_id AND x.date_created >= TIMESTAMP '2024-05-17') AS top_recent_invoice,
       (SELECT max(amount_authorized) FROM invoices x
        WHERE x.user_id = c.user_id AND x.date_created < TIMESTAMP '2024-05-17' AND amount_authorized > 0)
           AS top_earlier_invoice,
       coalesce(q.bot_status_logins, 0) AS bot_status_logins, k.* EXCLUDE (user_id), e.* EXCLUDE (user_id)
FROM contributors c
LEFT JOIN ip_quality_summary q USING (user_id)
LEFT JOIN shared_ip_exposure e USING (user_id)
LEFT JOIN account_consistency k USING (user_id)
LEFT JOIN similar_postal_addresses a USING (user_id)
LEFT JOIN similar_tickets t USING (user_id)
LEFT JOIN similar_quiz_histories h USING (user_id)
