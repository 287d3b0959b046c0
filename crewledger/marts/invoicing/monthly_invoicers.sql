-- uses: invoice_line_fact
SELECT project_id, user_country, locale_id, avg(n) AS mean_invoicers, floor(avg(n))::BIGINT AS whole_invoicers
FROM (
    SELECT project_id, user_country, locale_id, date_trunc('month', start_date), count(DISTINCT user_id) AS n
    FROM invoice_line_fact JOIN projects USING (project_id) JOIN contributors USING (user_id)
    WHERE start_date >= DATE '2024-04-01' AND project_status = 'ENABLED' AND user_status NOT IN ('INTERNAL', 'PARTNER')
    GROUP BY ALL
)
GROUP BY ALL
