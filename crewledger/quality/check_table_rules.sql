WITH results AS (
    SELECT check_name, left_count, right_count, NULL::TIMESTAMP AS most_recent,
           abs(left_count - right_count) AS failures
    FROM (VALUES
        ('log_delivered_once', (SELECT count(*) FROM activity_log), (SELECT count(DISTINCT log_id) FROM activity_log)),
        ('accounts_logged', (SELECT count(*) FROM contributors),
         (SELECT count(DISTINCT user_id) FROM status_changes WHERE project_id IS NULL))
    ) t(check_name, left_count, right_count)
    UNION ALL
    SELECT check_name, a, b, NULL, CASE WHEN a < b THEN 0 WHEN a = b THEN 1 ELSE a - b END
    FROM (VALUES
        ('invoices_below_lines', (SELECT count(*) FROM invoices), (SELECT count(*) FROM invoice_lines)),
        ('assignments_below_contributors', (SELECT count(*) FROM assignments), (SELECT count(*) FROM contributors))
    ) t(check_name, a, b)
    UNION ALL
    SELECT check_name, NULL, NULL, latest, if(latest < TIMESTAMP '2024-06-30', 1, 0)
    FROM (VALUES
        ('activity_fresh', (SELECT max(date_created) FROM activity_log)),
        ('projects_fresh', (SELECT max(date_created) FROM projects))
    ) t(check_name, latest)
)
SELECT *, failures = 0 AS passed FROM results
