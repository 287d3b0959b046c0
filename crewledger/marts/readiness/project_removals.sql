SELECT r.change_id, a.assignment_id, r.user_id, r.project_id, r.new_status, r.reason, r.date_created AS removed_at,
       a.date_created AS registered_at, a.active_date, a.revoked_date, a.revoked_reason,
       (SELECT max(s.date_created) FROM status_changes s
        WHERE s.user_id = r.user_id AND s.project_id = r.project_id AND s.new_status = 'ACTIVE') AS last_active
FROM (
    SELECT DISTINCT * FROM status_changes
    WHERE project_id IS NOT NULL AND new_status IN ('REVOKED', 'REJECTED', 'EXAM_FAILED')
) r
LEFT JOIN assignments a ON a.user_id = r.user_id AND a.project_id = r.project_id
