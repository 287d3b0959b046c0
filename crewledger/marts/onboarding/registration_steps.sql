-- uses: timed_steps
WITH steps AS (
    SELECT *, CASE WHEN attribute_name = 'quiz_mapping' AND json_valid(attribute_value) THEN attribute_value END
                  ->> '$[0].quizId' AS quiz_text,
           CASE WHEN regexp_full_match(quiz_text, '[0-9]{1,18}') THEN quiz_text::BIGINT END AS quiz_id
    FROM timed_steps WHERE process_type = 'REGISTRATION'
), attempts AS (
    SELECT user_id, e.quiz_id, count(*)::INT AS attempt_count, last(e ORDER BY e.date_created NULLS FIRST, n) AS latest
    FROM (SELECT user_id, unnest(quiz_attempts) AS e, generate_subscripts(quiz_attempts, 1) AS n FROM contributors)
    GROUP BY user_id, e.quiz_id
)
SELECT step_id, process_id, user_id, project_id, locale_id, step_name, step_order, step_status, duration_seconds,
       quiz_id, attempt_count, latest.quiz_result, latest.score AS quiz_score
FROM steps LEFT JOIN attempts USING (user_id, quiz_id)
