-- uses: ticket_matches, quiz_matches, address_matches, malicious_accounts
WITH RECURSIVE matches AS (
    SELECT user_id, other_user, 'ticket' AS kind FROM ticket_matches
    UNION SELECT user_id, other_user, 'quiz' FROM quiz_matches
    UNION SELECT user_id, other_user, 'address' FROM address_matches
), reached AS (
    -- Only a user without a smaller match can be the smallest of a ring.
    SELECT user_id, user_id AS origin FROM matches GROUP BY user_id HAVING user_id < min(other_user)
    UNION SELECT other_user, origin FROM reached JOIN matches USING (user_id)
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
), evidence AS (
    SELECT user_id, bool_or(kind = 'ticket') AS by_ticket, bool_or(kind = 'quiz') AS by_quiz,
           bool_or(kind = 'address') AS by_address
    FROM matches GROUP BY user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_size,
       count(malicious_accounts.user_id) OVER ring AS malicious_members, by_ticket, by_quiz, by_address
FROM members JOIN evidence USING (user_id) LEFT JOIN malicious_accounts USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
