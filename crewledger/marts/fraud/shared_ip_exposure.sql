-- uses: unlisted_activity, malicious_accounts, home_countries, contributor_risk_summary
WITH visits AS (
    SELECT DISTINCT user_id, ip_address, project_id, date_trunc('hour', date_created) AS hour,
           date_created >= TIMESTAMP '2024-05-17' AS recent,
           user_id IN (SELECT user_id FROM malicious_accounts) AS malicious,
           user_id IN (
               SELECT user_id FROM contributors WHERE user_status IN ('ACTIVE', 'EXPRESS_ACTIVE', 'CONTRACT_PENDING')
           ) AS live,
           user_id IN (
               SELECT user_id FROM contributors JOIN contributor_risk_summary USING (user_id)
               WHERE user_status = 'SUSPENDED' OR fraud_note IS NOT NULL
           ) AS suspicious,
           home_country
    FROM unlisted_activity LEFT JOIN home_countries USING (user_id)
), met AS (
    SELECT v.user_id, v.ip_address, v.hour, o.malicious, o.live AND o.recent AS live,
           o.recent AND o.project_id = v.project_id AS same_project, o.hour = v.hour AS same_hour,
           o.suspicious, o.home_country != v.home_country AS other_country
    FROM visits v LEFT JOIN visits o ON o.ip_address = v.ip_address AND o.user_id != v.user_id
    WHERE v.recent
)
SELECT user_id,
       100 * count(DISTINCT ip_address) FILTER (malicious) / count(DISTINCT ip_address) AS pct_ips_malicious,
       100 * count(DISTINCT ip_address) FILTER (live) / count(DISTINCT ip_address) AS pct_ips_live,
       100 * count(DISTINCT ip_address) FILTER (same_project) / count(DISTINCT ip_address) AS pct_ips_same_project,
       100 * count(DISTINCT (ip_address, hour)) FILTER (same_hour) / count(DISTINCT (ip_address, hour))
           AS pct_hours_shared,
       100 * count(DISTINCT (ip_address, hour)) FILTER (same_hour AND malicious) / count(DISTINCT (ip_address, hour))
           AS pct_hours_malicious,
       100 * count(DISTINCT ip_address) FILTER (suspicious) / count(DISTINCT ip_address) AS pct_ips_suspicious,
       100 * count(DISTINCT (ip_address, hour)) FILTER (same_hour AND other_country)
           / count(DISTINCT (ip_address, hour)) AS pct_hours_other_country,
       count(DISTINCT (ip_address, hour)) AS slots
FROM met
GROUP BY user_id
