-- uses: typed_ip_feed
WITH valid AS (
    SELECT * FROM typed_ip_feed WHERE feed_name = 'check' AND created_at IS NOT NULL AND ip_address IS NOT NULL
)
SELECT arrival_id, c.user_id, batch_no, created_at, ip_address, v.email, vendor, check_status
FROM valid v LEFT JOIN contributors c ON c.email = v.email
WHERE coalesce(created_at > (SELECT max(e.created_at) FROM valid e WHERE e.batch_no < v.batch_no), true)
