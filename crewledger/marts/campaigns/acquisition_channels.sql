SELECT DISTINCT user_id,
       if(regexp_matches(utm_campaign, '(?s)Campaign.'), 'Digital Acquisition', 'Organic Acquisition') AS acquisition
FROM web_events
WHERE event_name = 'VerifyEmailSuccess' AND epoch_seconds >= epoch(TIMESTAMP '2022-08-15')
