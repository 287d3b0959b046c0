-- uses: address_matches
SELECT user_id, count(*) AS other_users, count(*) FILTER (edits = 0) AS same_street_users,
       first(other_user ORDER BY edits, other_user) AS closest_user_id, min(edits)::INTEGER AS fewest_edits
FROM address_matches GROUP BY user_id
