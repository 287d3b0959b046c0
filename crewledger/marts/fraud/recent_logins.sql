-- uses: unlisted_activity, ip_quality_load
SELECT l.log_id, q.quality_id, l.user_id, l.ip_address, l.date_created, q.ip_address AS rated_ip,
       coalesce(q.country_code, '') AS ip_country, coalesce(q.active_vpn, false) AS active_vpn,
       q.vpn, q.tor, q.is_proxy, coalesce(q.bot_status, false) AS bot_status
FROM unlisted_activity l LEFT JOIN ip_quality_load q ON q.login_id = l.log_id
WHERE l.date_created >= TIMESTAMP '2024-05-17'
