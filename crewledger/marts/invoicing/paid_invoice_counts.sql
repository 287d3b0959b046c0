-- uses: invoice_line_fact
SELECT user_id, project_id, locale_id, country, count(*) AS paid_count
FROM (
    SELECT DISTINCT user_id, project_id, locale_id, requested_at, rate_type
    FROM invoice_line_fact
    WHERE invoice_status = 'PAID' AND requested_at > TIMESTAMP '2024-04-01' AND project_id IS NOT NULL
) JOIN contributors USING (user_id)
GROUP BY ALL
