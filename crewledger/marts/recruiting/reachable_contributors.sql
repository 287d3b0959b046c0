SELECT *
FROM contributors
JOIN (
    SELECT user_id, max(date_created) AS last_login FROM activity_log
    WHERE activity_type = 'LOGIN' AND date_created >= TIMESTAMP '2024-01-01' GROUP BY user_id
) USING (user_id)
WHERE user_status IN ('ACTIVE', 'EXPRESS_ACTIVE', 'CONTRACT_PENDING', 'REGISTERED', 'ON_HOLD')
