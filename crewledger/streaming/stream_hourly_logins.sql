SELECT hour_start, timezone('America/Los_Angeles', timezone('UTC', hour_start))::DATE AS business_date,
       count(*) AS logins, count(*) FILTER (login_result = 'FAILURE') AS failed_logins,
       count(DISTINCT user_id) AS user_count
FROM (SELECT DISTINCT *, date_trunc('hour', date_created) AS hour_start FROM activity_log WHERE activity_type = 'LOGIN')
GROUP BY hour_start
