-- uses: invoicing_mart_run, funnel_mart_run, recruiting_mart_run, fraud_mart_run, dimension_mart_run, campaign_mart_run
-- uses: ip_quality_load, ip_check_load, landing_master_load, active_headcount_hourly, qualifying_headcount_hourly
-- uses: last_access_load, work_roster
SELECT 'invoicing_mart_run' AS job_name, table_name, row_count FROM invoicing_mart_run
UNION ALL SELECT 'funnel_mart_run', table_name, row_count FROM funnel_mart_run
UNION ALL SELECT 'recruiting_mart_run', table_name, row_count FROM recruiting_mart_run
UNION ALL SELECT 'fraud_mart_run', table_name, row_count FROM fraud_mart_run
UNION ALL SELECT 'dimension_mart_run', table_name, row_count FROM dimension_mart_run
UNION ALL SELECT 'campaign_mart_run', table_name, row_count FROM campaign_mart_run
UNION ALL
SELECT job_name, job_name, row_count
FROM (
    SELECT 'ip_quality_load', count(*) FROM ip_quality_load
    UNION ALL SELECT 'ip_check_load', count(*) FROM ip_check_load
    UNION ALL SELECT 'landing_master_load', count(*) FROM landing_master_load
    UNION ALL SELECT 'active_headcount_hourly', count(*) FROM active_headcount_hourly
    UNION ALL SELECT 'qualifying_headcount_hourly', count(*) FROM qualifying_headcount_hourly
    UNION ALL SELECT 'last_access_load', count(*) FROM last_access_load
    UNION ALL SELECT 'work_roster', count(*) FROM work_roster
) t(job_name, row_count)
