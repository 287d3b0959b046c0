-- uses: ticket_matches
SELECT user_id, count(DISTINCT ticket_id) AS matched_tickets, count(DISTINCT other_user) AS other_users,
       max(similarity) AS best_similarity, first(other_user ORDER BY similarity DESC, other_user) AS closest_user_id
FROM ticket_matches GROUP BY user_id
