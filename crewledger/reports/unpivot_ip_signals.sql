SELECT arrival_id,
       unnest(['vpn', 'active_vpn', 'tor', 'is_proxy', 'bot_status', 'country_code', 'fraud_score', 'batch_no'])
           AS field_name,
       ip_address,
       unnest([vpn::TEXT, active_vpn::TEXT, tor::TEXT, is_proxy::TEXT, bot_status::TEXT, country_code, fraud_score,
               batch_no::TEXT]) AS field_value
FROM ip_feed
WHERE feed_name = 'quality'
