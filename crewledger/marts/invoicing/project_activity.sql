-- uses: invoice_line_fact
WITH lines AS (
    SELECT * FROM invoice_line_fact WHERE user_id IS NOT NULL AND project_id IS NOT NULL
), payments AS (
    SELECT user_id, project_id, locale_id,
           min(requested_at) FILTER (invoice_status = 'PAID') AS first_paid_at,
           max(requested_at) FILTER (invoice_status = 'PAID') AS last_paid_at,
           max(start_date) FILTER (invoice_status = 'PAID') AS last_paid_period
    FROM lines GROUP BY ALL
), pairs AS (
    SELECT user_id, project_id,
           lag(project_id) OVER own AS previous_project, lag(last_period) OVER own AS previous_period,
           lag(project_id) OVER overall AS overall_previous_project,
           lag(last_period) OVER overall AS overall_previous_period
    FROM (SELECT user_id, project_id, max(start_date) AS last_period FROM lines GROUP BY ALL)
    WINDOW own AS (PARTITION BY user_id ORDER BY last_period NULLS LAST, project_id),
           overall AS (ORDER BY last_period NULLS LAST, user_id, project_id)
)
SELECT * FROM payments JOIN pairs USING (user_id, project_id)
