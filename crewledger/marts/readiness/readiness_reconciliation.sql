-- uses: status_transitions
WITH accounts AS (
    SELECT user_id,
           coalesce(list(date_created) FILTER (action_type = 'account_on'), []) AS account_ons,
           coalesce(list(date_created) FILTER (action_type = 'account_off'), []) AS account_offs
    FROM status_transitions GROUP BY user_id
), pairs AS (
    SELECT user_id, project_id,
           list(date_created) FILTER (action_type = 'project_on') AS project_ons,
           coalesce(list(date_created) FILTER (action_type = 'project_off'), []) AS project_offs
    FROM status_transitions WHERE project_id IS NOT NULL GROUP BY user_id, project_id
), candidates AS (
    -- One row per candidate and switch-on of the other level.
    SELECT s.* EXCLUDE (project_id), p.project_id, s.date_created AS t, account_ons, account_offs, project_offs,
           unnest(if(s.project_id IS NULL, project_ons, account_ons)) AS other_on
    FROM pairs p
    JOIN accounts USING (user_id)
    JOIN status_transitions s USING (user_id)
    WHERE s.project_id IS NULL OR s.project_id = p.project_id
)
SELECT DISTINCT change_id, project_id, user_id, action_type, new_status, date_created
FROM candidates
WHERE CASE action_type
    WHEN 'project_on' THEN other_on <= t
        AND (len(account_offs) = 0 OR len([r FOR r IN account_offs IF r < other_on OR r > t]) > 0)
    WHEN 'account_on' THEN (t = list_min(account_ons) OR len([r FOR r IN account_offs IF r < t]) > 0) AND other_on < t
        AND (len(project_offs) = 0 OR len([q FOR q IN project_offs IF q < other_on OR q > t]) > 0)
    WHEN 'account_off' THEN other_on <= t
        AND (len(project_offs) = 0
             OR len([q FOR q IN project_offs IF q + INTERVAL 1 SECOND NOT BETWEEN other_on AND t]) > 0)
    WHEN 'project_off' THEN other_on <= t
        AND (len([r FOR r IN account_offs IF r > other_on]) = 0 OR len([r FOR r IN account_offs IF r > t]) > 0)
END
