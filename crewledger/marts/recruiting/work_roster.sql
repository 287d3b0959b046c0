-- uses: project_note_labels
WITH sheets AS (
    SELECT user_id, project_id, e.*, max(e.completion_date) OVER (PARTITION BY user_id, project_id) AS latest,
           latest - ((dayofweek(latest) + 1) % 7)::INT AS week_start
    FROM (SELECT user_id, project_id, unnest(timesheets) AS e FROM assignments)
    WHERE e.report_date > DATE '2021-09-05'
), pools AS (
    SELECT user_id, project_id, week_start,
           sum(millis) FILTER (completion_date BETWEEN week_start AND week_start + 6) / 3600000 AS week_hours
    FROM sheets WHERE week_start IS NOT NULL GROUP BY user_id, project_id, week_start
), totals AS (
    SELECT user_id, project_id, external_user, sum(millis) / 3600000 AS total_hours FROM sheets GROUP BY ALL
)
SELECT assignment_id, external_user, user_id, project_id, assignment_status, email, country,
       l.country_code AS project_country, l.language_code AS project_language, work_mode, vertical,
       week_start, week_hours, total_hours
FROM assignments
JOIN pools USING (user_id, project_id)
JOIN totals USING (user_id, project_id)
JOIN contributors USING (user_id)
JOIN project_note_labels USING (project_id)
LEFT JOIN lookups l ON l.kind = 'locale' AND l.lookup_id = locale_id
WHERE assignment_status NOT IN ('REJECTED', 'QUALIFYING', 'APPLICATION_RECEIVED')
