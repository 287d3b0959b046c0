-- uses: reachable_contributors, invoice_line_fact
WITH places AS (
    SELECT DISTINCT user_id, project_id, locale_id, assignment_status, project_name
    FROM assignments JOIN projects USING (project_id) WHERE project_status = 'ENABLED'
), requests AS (
    SELECT user_id, project_id, locale_id, user_country, start_date, requested_at, invoice_status, rate_type,
           sum(amount) AS amount
    FROM invoice_line_fact WHERE requested_at > TIMESTAMP '2024-04-01' GROUP BY ALL
)
SELECT c.user_id, p.project_id, p.locale_id, assignment_status, email, country, user_status, last_login, project_name,
       count(*) FILTER (invoice_status = 'PAID') AS paid_requests,
       count(*) FILTER (invoice_status != 'REJECTED') AS unrejected_requests,
       avg(amount) FILTER (invoice_status = 'PAID') AS avg_paid_amount
FROM reachable_contributors c
LEFT JOIN places p ON p.user_id = c.user_id
LEFT JOIN requests r ON r.user_id = p.user_id AND r.project_id = p.project_id AND r.locale_id = p.locale_id
GROUP BY ALL
