-- uses: recent_logins, country_pay_rates
SELECT u.*, if(last_seen >= TIMESTAMP '2024-06-25', 'Recent', 'Stale') AS recency,
       recency = 'Recent' AND bot_status AS recent_bot,
       CASE WHEN c.country = '' OR ip_country = '' THEN '' WHEN c.country = ip_country THEN 'OK'
            ELSE 'Country Mismatch' END AS country_match,
       coalesce(c.country IN ('XA', 'XB', 'XC') AND ip_country IN ('QM', 'QN', 'QO', 'QP'), false) AS high_risk,
       country_match != 'OK' OR c.country = 'QT' AS needs_review,
       CASE WHEN country_match != 'OK' THEN ip_country || '/' || c.country WHEN c.country = 'QT' THEN 'from QT'
            ELSE '' END AS review_reason,
       r.pay_rate AS ip_pay_rate
FROM (
    SELECT user_id, ip_address, ip_country, vpn, bot_status, count(*) AS occurrences,
           min(date_created) AS first_seen, max(date_created) AS last_seen
    FROM recent_logins GROUP BY ALL
) u
LEFT JOIN contributors c ON c.user_id = u.user_id
LEFT JOIN country_pay_rates r ON r.country = u.ip_country
