-- uses: signup_attribution, ready_by_campaign, invoices_by_campaign
SELECT table_name, row_count, total::DECIMAL(38, 2) AS control_total, failures
FROM (
    SELECT 'signup_attribution', count(*), count(*) FILTER (campaign_source = 'Paid'), count(*) - count(distinct_id)
    FROM signup_attribution
    UNION ALL SELECT 'ready_by_campaign', count(*), count(*) FILTER (campaign_source = 'Paid'), 0 FROM ready_by_campaign
    UNION ALL SELECT 'invoices_by_campaign', count(*), count(*) FILTER (campaign_source = 'Paid'), 0
              FROM invoices_by_campaign
) t(table_name, row_count, total, failures)
