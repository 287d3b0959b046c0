WITH months AS (
    SELECT date_trunc('month', start_date)::DATE AS invoice_month, list(DISTINCT user_id) AS users
    FROM invoices WHERE invoice_status = 'PAID' AND start_date IS NOT NULL GROUP BY ALL
)
SELECT m.invoice_month, len(m.users) AS invoicers, len(list_intersect(m.users, coalesce(p.users, []))) AS kept,
       invoicers - kept AS gained, coalesce(len(p.users), 0) - kept AS lost
FROM months m LEFT JOIN months p ON p.invoice_month = m.invoice_month - INTERVAL 1 MONTH
