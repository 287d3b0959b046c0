-- uses: funnel_stage_flags, funnel_milestones, invoice_line_fact
SELECT s.*, m.* EXCLUDE (assignment_id, user_id, project_id), last_seen_at, first_paid_at, last_paid_at,
       date_diff('day', last_seen_at::DATE, DATE '2024-07-01')::INT AS days_since_seen,
       date_diff('day', a.date_updated::DATE, DATE '2024-07-01')::INT AS days_since_update,
       TIMESTAMP '2024-06-30 17:00:00' AS loaded_at
FROM funnel_stage_flags s
JOIN funnel_milestones m ON m.assignment_id = s.assignment_id
JOIN assignments a ON a.assignment_id = s.assignment_id
LEFT JOIN (SELECT user_id, max(date_created) AS last_seen_at FROM activity_log GROUP BY ALL) v ON v.user_id = s.user_id
LEFT JOIN (
    SELECT user_id, project_id, locale_id, min(requested_at) AS first_paid_at, max(requested_at) AS last_paid_at
    FROM invoice_line_fact WHERE invoice_status = 'PAID' GROUP BY ALL
) p ON p.user_id = s.user_id AND p.project_id = s.project_id AND p.locale_id = s.locale_id
