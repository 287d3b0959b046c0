WITH attempts AS (
    SELECT user_id, e.*,
           row_number() OVER (PARTITION BY user_id, e.quiz_id ORDER BY e.date_created NULLS FIRST, n)::INT AS attempt_no
    FROM (SELECT user_id, unnest(quiz_attempts) AS e, generate_subscripts(quiz_attempts, 1) AS n FROM contributors)
), listed AS (
    SELECT DISTINCT project_id, q.quiz_id FROM (SELECT project_id, unnest(quizzes) AS q FROM projects)
    WHERE q.usage_type = 'QUALIFICATION'
)
SELECT user_id, quiz_id, project_id, attempt_no, locale_id, quiz_result, score, date_created AS attempted_at
FROM attempts
JOIN listed USING (quiz_id)
LEFT JOIN (
    SELECT DISTINCT ON (user_id, project_id) user_id, project_id, locale_id FROM assignments ORDER BY assignment_id
) USING (user_id, project_id)
