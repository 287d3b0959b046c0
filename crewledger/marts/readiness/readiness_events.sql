-- uses: readiness_reconciliation
SELECT change_id, project_id, locale_id, user_id,
       if(action_type = 'project_off' AND new_status != 'REVOKED', 'project_rejected', action_type) AS action_type,
       new_status, date_created
FROM (
    SELECT *, lag(action_type, 1, '') OVER (PARTITION BY user_id, project_id ORDER BY date_created, change_id) AS prior
    FROM readiness_reconciliation
) e
LEFT JOIN (SELECT DISTINCT user_id, project_id, locale_id FROM assignments) USING (user_id, project_id)
WHERE NOT (e.action_type = 'project_off' AND prior = 'account_off')
  AND NOT (e.action_type = 'account_off' AND prior = 'project_off')
