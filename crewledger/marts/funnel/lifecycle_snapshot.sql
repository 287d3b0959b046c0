-- uses: funnel_assignments
SELECT * FROM (
    SELECT assignment_id, user_id, project_id, locale_id, country, registration_date,
           (assignment_status = 'REGISTERED' AND (working OR pending OR user_status = 'ON_HOLD'))::INT AS registered,
           (assignment_status = 'APPLICATION_RECEIVED' AND (working OR pending))::INT AS applied,
           (assignment_status IN ('QUALIFYING', 'EXAM_SCHEDULED') AND (working OR pending))::INT AS screened,
           (assignment_status = 'ACTIVE' AND pending)::INT AS qualified,
           (assignment_status = 'ACTIVE' AND working)::INT AS ready,
           CASE WHEN registered = 1 THEN date_created END AS registered_at,
           CASE WHEN applied = 1 THEN application_date END AS applied_at,
           CASE WHEN screened = 1 THEN screened_date END AS screened_at,
           CASE WHEN pending THEN last_active END AS qualified_at,
           CASE WHEN working OR user_id IN (
                    SELECT user_id FROM status_changes WHERE project_id IS NULL AND new_status = 'ACTIVE')
                THEN CASE WHEN has_active THEN last_change ELSE last_active END END AS ready_at,
           last_login_at
    FROM funnel_assignments
    JOIN (SELECT user_id, project_id, bool_or(assignment_status = 'ACTIVE') AS has_active FROM assignments GROUP BY ALL)
        USING (user_id, project_id)
    LEFT JOIN (
        SELECT user_id, project_id, max(date_created) AS last_change,
               max(date_created) FILTER (new_status = 'ACTIVE') AS last_active
        FROM status_changes GROUP BY ALL
    ) USING (user_id, project_id)
    LEFT JOIN (
        SELECT user_id, max(date_created) AS last_login_at FROM activity_log WHERE login_result = 'SUCCESS' GROUP BY ALL
    ) USING (user_id)
)
WHERE coalesce(registered_at, applied_at, screened_at, qualified_at, ready_at) IS NOT NULL
