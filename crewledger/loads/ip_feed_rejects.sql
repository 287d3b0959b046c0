-- uses: typed_ip_feed
SELECT arrival_id, raw.feed_name, raw.batch_no,
       CASE WHEN raw.created_at IS NULL THEN 'created_at is missing'
            WHEN raw.feed_name = 'check' THEN
                CASE WHEN raw.ip_address IS NULL THEN 'ip_address is missing'
                     WHEN typed.created_at IS NULL THEN 'created_at is not a valid time' END
            WHEN raw.login_at IS NULL THEN 'login_at is missing'
            WHEN raw.quality_id IS NULL THEN 'quality_id is missing'
            WHEN raw.login_id IS NULL THEN 'login_id is missing'
            WHEN raw.user_id IS NULL THEN 'user_id is missing'
            WHEN typed.created_at IS NULL THEN 'created_at is not a valid time'
            WHEN typed.login_at IS NULL THEN 'login_at is not a valid time' END AS reject_reason
FROM ip_feed raw JOIN typed_ip_feed typed USING (arrival_id)
WHERE raw.feed_name IN ('quality', 'check') AND reject_reason IS NOT NULL
