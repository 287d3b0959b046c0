SELECT md5(concat(organization, '-', team_type)) AS team_key, organization, team_type,
       count(DISTINCT user_id) AS member_count, TIMESTAMP '2024-06-30 17:00:00' AS loaded_at
FROM (SELECT user_id, nullif(tenant, '') AS organization, unnest(team_types) AS team_type FROM contributors)
WHERE team_type IS NOT NULL
GROUP BY organization, team_type
