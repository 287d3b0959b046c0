-- uses: hiring_target_fact
SELECT project_id, locale_code, hiring_country, owner_name, priority, l.lookup_id AS locale_id,
       l.display_name AS locale_name, l.language_code, l.country_code AS locale_country,
       sum(headcount)::BIGINT AS headcount
FROM hiring_target_fact t
LEFT JOIN (
    SELECT DISTINCT ON (email) email, first_name || ' ' || last_name AS owner_name FROM contributors ORDER BY user_id
) ON email = owner_email
LEFT JOIN lookups l ON l.kind = 'locale' AND l.code = locale_code
WHERE project_status = 'ENABLED' AND t.headcount > 0
GROUP BY ALL
