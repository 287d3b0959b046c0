-- uses: invoice_line_fact
WITH requests AS (
    SELECT user_id, project_id, locale_id, invoice_status, rate_type, requested_at,
           sum(worked_hours) + sum(units) AS quantity, sum(amount) AS amount
    FROM invoice_line_fact
    WHERE requested_at > TIMESTAMP '2024-04-01'
    GROUP BY ALL
)
SELECT c.user_id, r.project_id, r.locale_id, r.invoice_status, r.rate_type, c.country, p.project_name,
       avg(quantity) AS avg_quantity, avg(amount) AS avg_amount, min(requested_at) AS first_request,
       max(requested_at) AS last_request, count(requested_at) AS request_count
FROM contributors c
LEFT JOIN requests r ON r.user_id = c.user_id
LEFT JOIN projects p ON p.project_id = r.project_id
GROUP BY ALL
