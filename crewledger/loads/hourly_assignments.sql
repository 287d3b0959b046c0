-- Every assignment of a hired worker, once per hourly run that sees it.
SELECT md5(group_text || '-' || fact_date) AS unique_key, md5(group_text) AS project_locale_key, *
FROM (
    SELECT a.*, r.*, n.code_3 AS user_country, l.country_code AS locale_country, l.language_code AS locale_lang,
           t.country_code AS to_locale_country, t.language_code AS to_locale_lang,
           concat(project_id, '-', user_country, '-', locale_id, '-', locale_country, '-', locale_lang, '-',
                  to_locale_id, '-', to_locale_country, '-', to_locale_lang) AS group_text
    FROM assignments a
    JOIN contributors c USING (user_id)
    JOIN (VALUES
        (TIMESTAMP '2024-06-29 20:00:00', DATE '2024-06-29', TIMESTAMP '2024-06-29 13:15:00'),
        (TIMESTAMP '2024-06-30 07:00:00', DATE '2024-06-29', TIMESTAMP '2024-06-30 00:15:00'),
        (TIMESTAMP '2024-07-01 00:00:00', DATE '2024-06-30', TIMESTAMP '2024-06-30 17:15:00')
    ) r(run_hour, fact_date, fact_time) ON first_hired_at < run_hour OR job_offer_start_at < run_hour
    LEFT JOIN lookups n ON n.kind = 'country' AND n.code = c.country
    LEFT JOIN lookups l ON l.kind = 'locale' AND l.lookup_id = a.locale_id
    LEFT JOIN lookups t ON t.kind = 'locale' AND t.lookup_id = a.to_locale_id
    WHERE user_status IN ('ACTIVE', 'EXPRESS_ACTIVE')
)
