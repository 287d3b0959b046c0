-- uses: ip_quality_load
SELECT user_id, count(*) AS rated_logins, count(DISTINCT ip_address) AS rated_addresses,
       count(*) FILTER (vpn) AS vpn_logins, count(*) FILTER (active_vpn) AS active_vpn_logins,
       count(*) FILTER (tor) AS tor_logins, count(*) FILTER (is_proxy) AS is_proxy_logins,
       count(*) FILTER (bot_status) AS bot_status_logins,
       count(*) FILTER (
           country != '' AND country_code != ''
           AND translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               != translate(country_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       ) AS abroad_logins,
       avg(fraud_score) AS mean_fraud_score, max(fraud_score) AS max_fraud_score,
       first(coalesce(vpn, false) ORDER BY login_at, quality_id) AS first_login_vpn
FROM ip_quality_load LEFT JOIN contributors USING (user_id)
GROUP BY user_id
