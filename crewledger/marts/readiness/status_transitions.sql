WITH states AS (
    SELECT DISTINCT change_id, user_id, project_id, new_status, date_created,
           CASE WHEN project_id IS NULL THEN
                    CASE WHEN new_status IN ('ACTIVE', 'EXPRESS_ACTIVE') THEN 'on'
                         WHEN new_status IN ('REGISTERED', 'ON_HOLD', 'CONTRACT_PENDING', 'SUSPENDED', 'TERMINATED',
                                             'INTERNAL', 'PARTNER') THEN 'off' END
                WHEN new_status = 'ACTIVE' THEN 'on'
                WHEN new_status IN ('REGISTERED', 'APPLICATION_RECEIVED', 'QUALIFYING', 'EXAM_SCHEDULED', 'EXAM_FAILED',
                                    'REJECTED', 'REVOKED') THEN 'off' END AS state
    FROM status_changes
)
SELECT change_id, user_id, project_id, if(project_id IS NULL, 'account_', 'project_') || state AS action_type,
       new_status, date_created
FROM states
WHERE state IS NOT NULL
QUALIFY state != lag(state, 1, 'off') OVER (PARTITION BY user_id, project_id ORDER BY date_created, change_id)
