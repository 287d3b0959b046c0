-- uses: readiness_events
SELECT *, added - removed AS net,
       (sum(added - removed) OVER (PARTITION BY project_id ORDER BY event_month))::BIGINT AS balance
FROM (
    SELECT project_id, date_trunc('month', date_created)::DATE AS event_month,
           count(*) FILTER (action_type IN ('project_on', 'account_on')) AS added,
           count(*) FILTER (action_type IN ('project_off', 'account_off', 'project_rejected')) AS removed
    FROM readiness_events GROUP BY ALL
)
