-- uses: reachable_contributors
SELECT DISTINCT user_id, e.locale_code, e.spoken_fluency, e.written_fluency, e.is_primary, country,
       l.lookup_id AS locale_id, l.display_name AS locale_name, l.language_code, l.country_code AS locale_country
FROM reachable_contributors
LEFT JOIN (SELECT user_id, unnest(languages) AS e FROM contributors) USING (user_id)
LEFT JOIN lookups l ON l.kind = 'locale' AND l.code = e.locale_code
