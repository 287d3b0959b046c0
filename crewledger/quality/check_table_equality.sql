WITH a AS (
    SELECT user_id, project_id, assignment_status AS compared_status FROM assignments
), b AS (
    SELECT user_id, project_id, last(new_status ORDER BY date_created, change_id)
    FROM status_changes WHERE project_id IS NOT NULL GROUP BY user_id, project_id
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
