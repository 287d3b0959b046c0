WITH all_quizzes AS (
    SELECT q.* FROM (SELECT unnest(quizzes) AS q FROM projects) WHERE q.quiz_id IS NOT NULL
), all_questions AS (
    SELECT q.* FROM (SELECT unnest(questions) AS q FROM projects) WHERE q.question_id IS NOT NULL
), items AS (
    SELECT quiz_id, flatten(list(item_ids)) AS all_items FROM all_quizzes GROUP BY quiz_id
)
SELECT DISTINCT z.quiz_id, z.quiz_title, q.question_id, q.question_text
FROM all_quizzes z
JOIN items USING (quiz_id)
LEFT JOIN all_questions q ON q.quiz_id = z.quiz_id OR list_contains(all_items, q.item_id)
