WITH worded AS (
    SELECT DISTINCT ticket_id, user_id,
           regexp_extract_all(translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '(?:[a-z0-9]|[^\x00-\x7F])+') AS words
    FROM support_tickets WHERE user_id IS NOT NULL
), placed AS (
    SELECT ticket_id, user_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded WHERE len(words) >= 10
), phrases AS (
    SELECT DISTINCT ticket_id, user_id, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY ticket_id ORDER BY place) QUALIFY phrase IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY ticket_id) AS size FROM phrases
)
SELECT a.user_id, a.ticket_id, b.user_id AS other_user, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.user_id != b.user_id
GROUP BY a.user_id, a.ticket_id, a.size, b.user_id, b.ticket_id, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
