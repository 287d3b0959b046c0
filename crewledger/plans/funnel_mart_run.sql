-- uses: lifecycle_fact, lifecycle_snapshot, funnel_totals, snapshot_funnel_totals, stage_durations, project_activity
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'lifecycle_fact', count(*), sum(ready) FROM lifecycle_fact
    UNION ALL SELECT 'lifecycle_fact_sorted', count(*), sum(ready) FROM lifecycle_fact
    UNION ALL SELECT 'lifecycle_snapshot', count(*), sum(ready) FROM lifecycle_snapshot
    UNION ALL SELECT 'funnel_totals', count(*), sum(ready) FROM funnel_totals
    UNION ALL SELECT 'snapshot_funnel_totals', count(*), sum(ready) FROM snapshot_funnel_totals
    UNION ALL SELECT 'stage_durations', count(*), count(days_to_first_pay) FROM stage_durations
    UNION ALL SELECT 'project_activity', count(*), count(previous_project) FROM project_activity
) t(table_name, row_count, total)
