WITH statuses AS (
    SELECT DISTINCT ON (user_id, project_id) * FROM status_changes WHERE new_status IS NOT NULL
    ORDER BY date_created DESC, change_id DESC
)
SELECT p.project_id, count(*) AS members, count(*) FILTER (p.new_status = 'ACTIVE') AS active_members,
       count(*) FILTER (p.new_status = 'ACTIVE' AND a.new_status IN ('ACTIVE', 'EXPRESS_ACTIVE')) AS ready_members
FROM statuses p LEFT JOIN statuses a ON a.user_id = p.user_id AND a.project_id IS NULL
WHERE p.project_id IS NOT NULL
GROUP BY p.project_id
