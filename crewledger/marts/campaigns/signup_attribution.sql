SELECT distinct_id, user_id,
       CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(epoch_seconds * 1000000)::DATE END AS signup_date,
       utm_campaign, utm_content,
       CASE WHEN utm_campaign IN (SELECT code FROM lookups WHERE kind = 'paid_campaign') THEN 'Paid'
            WHEN utm_campaign IS NULL THEN 'No Campaign' ELSE 'Others' END AS campaign_source
FROM web_events
WHERE event_name = 'VerifyEmailSuccess'
