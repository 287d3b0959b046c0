WITH series AS (
    SELECT user_id, project_id, list(new_status ORDER BY date_created, change_id) AS statuses
    FROM (SELECT DISTINCT * FROM status_changes WHERE new_status IS NOT NULL)
    GROUP BY user_id, project_id
)
SELECT p.user_id, p.project_id, array_to_string(p.statuses, ',') AS status_path,
       array_to_string(p.statuses[1:2], ',') AS first_two,
       '[' || array_to_string(list_sort(list_distinct(p.statuses)), ',') || ']' AS distinct_statuses,
       list_contains(p.statuses, 'ACTIVE') AS ever_active,
       if(a.user_id IS NULL, p.statuses, [a.statuses[1]] || p.statuses || [a.statuses[-1]]) AS journey
FROM series p LEFT JOIN series a ON a.user_id = p.user_id AND a.project_id IS NULL
WHERE p.project_id IS NOT NULL
