SELECT 'log_id' AS check_name, lag(log_id) OVER (ORDER BY log_id) AS previous_id, log_id
FROM activity_log
QUALIFY log_id != previous_id::HUGEINT + 1
UNION ALL BY NAME
SELECT 'hour' AS check_name, lag(log_hour) OVER (ORDER BY log_hour) AS previous_hour, log_hour
FROM (SELECT DISTINCT date_trunc('hour', date_created) AS log_hour FROM activity_log)
QUALIFY log_hour != previous_hour + INTERVAL 1 HOUR
