-- uses: readiness_events
SELECT *, added - removed AS net,
       (sum(added - removed) OVER (PARTITION BY project_id, locale_id ORDER BY event_date))::BIGINT AS balance
FROM (
    SELECT project_id, locale_id, date_created::DATE AS event_date,
           count(*) FILTER (action_type IN ('project_on', 'account_on')) AS added,
           count(*) FILTER (action_type IN ('project_off', 'account_off', 'project_rejected')) AS removed
    FROM readiness_events GROUP BY ALL
)
