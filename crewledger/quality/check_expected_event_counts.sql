-- uses: readiness_events
WITH windows AS (
    SELECT user_id, date_created AS opens, date_created + INTERVAL 365 DAY AS closes,
           unnest(['project_on', 'project_off', 'project_rejected', 'account_on', 'account_off']) AS action_type
    FROM contributors
), promised AS (
    SELECT user_id, 'project_on' AS action_type, active_date AS date_created FROM assignments
    UNION ALL SELECT user_id, 'project_off', revoked_date FROM assignments
)
SELECT * FROM (
    SELECT user_id, action_type,
           (SELECT count(*) FROM promised e
            WHERE e.user_id = w.user_id AND e.action_type = w.action_type
              AND date_created > opens AND date_created < closes) AS expected_count,
           (SELECT count(*) FROM readiness_events e
            WHERE e.user_id = w.user_id AND e.action_type = w.action_type
              AND date_created > opens AND date_created < closes) AS actual_count
    FROM windows w
)
WHERE expected_count != actual_count
