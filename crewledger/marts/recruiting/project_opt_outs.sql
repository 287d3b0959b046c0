SELECT user_id, project_id || ' - ' || project_name AS project_label, e.mail_type
FROM (SELECT user_id, project_id, unnest(opt_outs) AS e FROM assignments) JOIN projects USING (project_id)
WHERE project_status = 'ENABLED' AND e.is_unsubscribed = 1 AND e.mail_type NOT IN ('RECRUITMENT', 'PROJECT_OPERATIONAL')
