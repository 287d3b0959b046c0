-- uses: funnel_stage_flags
SELECT project_id, locale_id, country,
       count(DISTINCT user_id) FILTER (f.registered = 1) AS registered,
       count(DISTINCT user_id) FILTER (f.applied = 1) AS applied,
       count(DISTINCT user_id) FILTER (f.screened = 1) AS screened,
       count(DISTINCT user_id) FILTER (f.qualified = 1) AS qualified,
       count(DISTINCT user_id) FILTER (f.ready = 1) AS ready,
       count(DISTINCT user_id) FILTER (f.invoiced = 1) AS invoiced
FROM funnel_stage_flags f JOIN projects USING (project_id)
WHERE project_status = 'ENABLED'
GROUP BY project_id, locale_id, country
