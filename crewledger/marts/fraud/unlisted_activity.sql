SELECT DISTINCT * FROM activity_log
WHERE user_id IS NOT NULL AND ip_address IS NOT NULL
  AND ip_address NOT IN (SELECT code FROM lookups WHERE kind IN ('internal_ip', 'suspicious_ip'))
