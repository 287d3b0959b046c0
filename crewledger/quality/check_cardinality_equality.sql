WITH a AS (
    SELECT user_id, count(*) AS num_rows FROM assignments WHERE registration_process_id IS NOT NULL GROUP BY user_id
), b AS (
    SELECT user_id, count(*) FROM process_steps WHERE process_type = 'REGISTRATION' AND step_order = 1 GROUP BY user_id
)
SELECT 'assignments' AS side, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'process_steps', * FROM (FROM b EXCEPT FROM a)
