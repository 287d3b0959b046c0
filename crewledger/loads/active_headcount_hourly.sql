-- uses: hourly_assignments
SELECT * FROM (
    SELECT unique_key, project_locale_key, project_id, user_country, locale_id, locale_country, locale_lang,
           to_locale_id, to_locale_country, to_locale_lang, fact_date, fact_time, count(*) AS headcount
    FROM hourly_assignments
    WHERE assignment_status = 'ACTIVE' AND active_date < run_hour
    GROUP BY ALL
)
QUALIFY fact_time = max(fact_time) OVER (PARTITION BY unique_key)
