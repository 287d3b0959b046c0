-- uses: typed_ip_feed
SELECT arrival_id, c.user_id, created_at, ip_address, f.email, vendor, check_status
FROM typed_ip_feed f LEFT JOIN contributors c ON c.email = f.email
WHERE feed_name = 'check' AND created_at IS NOT NULL AND ip_address IS NOT NULL
