-- uses: typed_ip_feed
SELECT quality_id, created_at, login_at, login_id, user_id, ip_address, country_code, isp, latitude, longitude,
       fraud_score, vpn, active_vpn, tor, is_proxy, bot_status
FROM typed_ip_feed
WHERE feed_name = 'quality' AND created_at IS NOT NULL AND login_at IS NOT NULL
  AND quality_id IS NOT NULL AND login_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY quality_id ORDER BY batch_no DESC, arrival_id DESC) = 1
