-- The cells of discovered_value_pivot, without the generated column names.
WITH dated AS (
    SELECT utm_campaign,
           CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
                THEN date_trunc('month', make_timestamp(epoch_seconds * 1000000))::DATE END AS event_month
    FROM web_events
), ranked AS (
    SELECT utm_campaign, row_number() OVER (ORDER BY count(*) DESC, utm_campaign)::INT AS value_rank
    FROM web_events WHERE utm_campaign IS NOT NULL GROUP BY utm_campaign
)
SELECT event_month, value_rank, r.utm_campaign, count(*) FILTER (d.utm_campaign = r.utm_campaign) AS event_count
FROM dated d JOIN ranked r ON value_rank <= 20
GROUP BY event_month, value_rank, r.utm_campaign
