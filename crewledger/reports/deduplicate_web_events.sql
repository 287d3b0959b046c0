SELECT * FROM web_events
QUALIFY row_number() OVER (
    PARTITION BY insert_id
    ORDER BY epoch_seconds DESC, event_name, distinct_id NULLS LAST, user_id NULLS LAST, utm_campaign NULLS LAST,
             utm_content NULLS LAST, page_url NULLS LAST
) = 1
