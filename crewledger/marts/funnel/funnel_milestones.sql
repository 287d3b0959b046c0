-- uses: funnel_assignments
WITH logged AS (
    SELECT user_id, project_id,
           max(date_created) FILTER (new_status = 'APPLICATION_RECEIVED') AS applied,
           max(date_created) FILTER (new_status = 'QUALIFYING') AS qualifying,
           max(date_created) FILTER (new_status = 'ACTIVE') AS active,
           max(date_created) FILTER (new_status = 'REVOKED') AS revoked
    FROM status_changes GROUP BY ALL
), assigned AS (
    SELECT user_id, project_id,
           max(date_created) FILTER (assignment_status = 'ACTIVE') AS active,
           max(date_created) FILTER (assignment_status = 'REVOKED') AS revoked
    FROM assignments GROUP BY ALL
)
SELECT assignment_id, user_id, project_id, date_created AS registered_at,
       coalesce(application_date, logged.applied) AS applied_at,
       coalesce(screened_date, logged.qualifying) AS screened_at,
       coalesce(logged.active, active_date) AS active_at,
       CASE WHEN hired OR pending THEN coalesce(logged.active, assigned.active) END AS qualified_at,
       CASE WHEN hired OR pending THEN coalesce(logged.revoked, assigned.revoked) END AS qualified_revoked_at,
       CASE WHEN hired THEN logged.active END AS ready_at,
       CASE WHEN hired THEN logged.revoked END AS ready_revoked_at
FROM funnel_assignments LEFT JOIN logged USING (user_id, project_id) LEFT JOIN assigned USING (user_id, project_id)
