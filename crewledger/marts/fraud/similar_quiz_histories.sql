-- uses: quiz_matches
SELECT user_id, count(*) AS other_users, len(list_distinct(flatten(list(shared)))) AS shared_quizzes,
       first(other_user ORDER BY len(shared) DESC, other_user) AS closest_user_id, max(len(shared)) AS most_shared
FROM quiz_matches GROUP BY user_id
