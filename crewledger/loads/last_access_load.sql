SELECT project_id, user_id, project_id || '-' || user_id AS unique_key, project_name, email,
       max(l.date_created) AS last_access
FROM activity_log l JOIN projects USING (project_id) LEFT JOIN contributors USING (user_id)
WHERE activity_type = 'PROJECT_VIEW' AND user_id IS NOT NULL
GROUP BY ALL
