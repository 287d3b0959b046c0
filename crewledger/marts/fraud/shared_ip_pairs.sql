-- uses: recent_logins, malicious_accounts
WITH matches AS (
    SELECT ip_address, user_id AS matched_user_id, 'NOT TERMINATED' AS matched_status
    FROM recent_logins JOIN contributors USING (user_id)
    WHERE user_status IN ('ACTIVE', 'EXPRESS_ACTIVE', 'CONTRACT_PENDING')
    UNION
    SELECT ip_address, user_id, 'TERMINATED' FROM activity_log JOIN malicious_accounts USING (user_id)
)
SELECT DISTINCT ip_address, user_id, matched_user_id, matched_status
FROM recent_logins JOIN matches USING (ip_address)
WHERE user_id != matched_user_id
