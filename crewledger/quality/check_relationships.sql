SELECT check_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'assignment_user' AS check_name, user_id AS missing_id
    FROM assignments ANTI JOIN contributors USING (user_id)
    UNION ALL
    SELECT 'active_assignment_project', project_id FROM assignments
    WHERE assignment_status = 'ACTIVE'
      AND project_id NOT IN (SELECT project_id FROM projects WHERE project_status = 'ENABLED')
    UNION ALL
    SELECT 'assignment_locale', locale_id FROM assignments
    WHERE locale_id NOT IN (SELECT lookup_id FROM lookups WHERE kind = 'locale')
    UNION ALL
    SELECT 'activity_user', user_id FROM activity_log ANTI JOIN contributors USING (user_id)
    UNION ALL
    SELECT 'line_invoice', invoice_id FROM invoice_lines ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT 'line_assignment', assignment_id FROM invoice_lines
    WHERE NOT is_special
      AND assignment_id NOT IN (SELECT assignment_id FROM assignments WHERE effective_rate IS NOT NULL)
    UNION ALL
    SELECT 'quality_login', login_id FROM ip_feed
    WHERE feed_name = 'quality' AND login_id NOT IN (SELECT log_id FROM activity_log WHERE activity_type = 'LOGIN')
)
WHERE missing_id IS NOT NULL
GROUP BY check_name, missing_id
