-- uses: reachable_contributors
SELECT assignment_id, user_id, project_id, locale_id, project_name, project_type, assignment_status, user_status,
       c.date_updated AS last_user_update, a.date_updated AS last_project_update
FROM assignments a JOIN reachable_contributors c USING (user_id) JOIN projects USING (project_id)
WHERE project_status = 'ENABLED'
