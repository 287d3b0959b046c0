-- uses: invoice_line_fact
SELECT assignment_id, s.process_id, a.user_id, a.project_id, a.locale_id, started_at, is_complete,
       CASE WHEN is_complete THEN date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at))
       END AS duration_seconds,
       coalesce(assignment_status = 'ACTIVE' AND user_status IN ('ACTIVE', 'EXPRESS_ACTIVE'), false) AS is_ready,
       (SELECT max(requested_at) FROM invoice_line_fact f
        WHERE invoice_status = 'PAID' AND f.user_id = a.user_id AND f.project_id = a.project_id
          AND f.locale_id = a.locale_id) AS last_paid_here,
       (SELECT max(requested_at) FROM invoice_line_fact f
        WHERE invoice_status = 'PAID' AND f.user_id = a.user_id AND f.project_id != a.project_id) AS last_paid_elsewhere
FROM assignments a
JOIN (
    SELECT user_id, process_id, min(date_created) AS started_at, max(date_updated) AS ended_at,
           bool_and(step_status = 'COMPLETE') AS is_complete
    FROM process_steps WHERE process_type = 'REGISTRATION' GROUP BY ALL
) s ON s.user_id = a.user_id AND s.process_id = a.registration_process_id
LEFT JOIN contributors c ON c.user_id = a.user_id
