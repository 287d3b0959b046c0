-- uses: home_countries, ip_quality_load, recent_logins
WITH firsts AS (
    SELECT DISTINCT ON (user_id) user_id, country_code, vpn FROM ip_quality_load ORDER BY user_id, login_at, quality_id
), accounts AS (
    SELECT user_id, home_country, country_code, vpn,
           [translate(nullif(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR text IN [resume_text, trim(email, ' '), trim(first_name, ' '), trim(last_name, ' ')]] AS texts,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
           (SELECT list(ip_country) FROM recent_logins l
            WHERE l.user_id = c.user_id AND ip_country IN (SELECT code FROM lookups WHERE kind = 'country')) AS by_ip,
           (SELECT list(z.country) FROM zone_countries z
            WHERE zone_name = browser_zone AND z.country IS NOT NULL) AS by_zone
    FROM contributors c JOIN home_countries USING (user_id)
    LEFT JOIN account_details USING (user_id) LEFT JOIN firsts USING (user_id)
)
SELECT user_id, contains(texts[1], texts[2]) AS email_in_resume, contains(texts[1], texts[3]) AS first_name_in_resume,
       contains(texts[1], texts[4]) AS last_name_in_resume,
       contains(regexp_replace(texts[1], '[^0-9]', '', 'g'), phone_digits) AS phone_in_resume,
       home_country, country_code AS first_ip_country, vpn AS first_ip_vpn,
       coalesce(list_min(by_ip) != home_country OR list_max(by_ip) != home_country, false) AS ip_mismatch,
       ip_mismatch AND by_ip && ['QM', 'QN', 'QO', 'QP'] AND home_country IN ('XA', 'XB', 'XC') AS ip_high_risk,
       coalesce(NOT list_contains(by_zone, home_country), false) AS zone_mismatch,
       zone_mismatch AND by_zone && ['QM', 'QN', 'QO', 'QP'] AND home_country IN ('XA', 'XB', 'XC') AS zone_high_risk
FROM accounts
