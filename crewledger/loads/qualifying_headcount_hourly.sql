-- uses: hourly_assignments
SELECT * FROM (
    SELECT unique_key, project_locale_key, project_id, user_country, locale_id, locale_country, locale_lang,
           to_locale_id, to_locale_country, to_locale_lang, fact_date, fact_time, count(DISTINCT user_id) AS headcount
    FROM hourly_assignments JOIN projects USING (project_id)
    WHERE CASE WHEN project_type = 'SEARCH' THEN assignment_status IN ('EXAM_SCHEDULED', 'EXAM_FAILED')
               ELSE assignment_status IN ('QUALIFYING', 'EXAM_FAILED') END
    GROUP BY ALL
)
QUALIFY fact_time = max(fact_time) OVER (PARTITION BY unique_key)
