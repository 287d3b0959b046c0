-- uses: readiness_events
SELECT project_id, calendar_date,
       coalesce(sum(change) FILTER (event_date = calendar_date), 0)::BIGINT AS net,
       coalesce(sum(change) FILTER (event_date <= calendar_date), 0)::BIGINT AS balance
FROM (
    SELECT project_id, date_created::DATE AS event_date,
           if(action_type IN ('project_on', 'account_on'), 1, -1) AS change,
           unnest(range(DATE '2024-04-01', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM readiness_events
)
GROUP BY project_id, calendar_date
