SELECT l.lookup_id AS locale_id, l.code AS locale_code, l.display_name AS locale_name, l.language_code,
       g.display_name AS language_name, l.country_code, c.code_3 AS country_3, c.display_name AS country_name
FROM lookups l
JOIN lookups g ON g.kind = 'language' AND g.code = l.language_code
JOIN lookups c ON c.kind = 'country' AND c.code = l.country_code
WHERE l.kind = 'locale'
