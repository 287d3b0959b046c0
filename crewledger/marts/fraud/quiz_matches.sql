WITH results AS (
    SELECT user_id, attempt.quiz_id, attempt.score::BIGINT AS score,
           count(DISTINCT attempt.quiz_id) OVER (PARTITION BY user_id) AS quizzes
    FROM (SELECT user_id, unnest(quiz_attempts) AS attempt FROM contributors)
    WHERE attempt.quiz_id IS NOT NULL AND attempt.score IS NOT NULL
)
SELECT a.user_id, b.user_id AS other_user, list(DISTINCT a.quiz_id) FILTER (abs(a.score - b.score) <= 3) AS shared
FROM results a JOIN results b ON a.quiz_id = b.quiz_id AND a.user_id != b.user_id
GROUP BY a.user_id, a.quizzes, b.user_id, b.quizzes
HAVING len(shared) >= 2 AND 2 * len(shared) >= a.quizzes + b.quizzes - count(DISTINCT a.quiz_id)
