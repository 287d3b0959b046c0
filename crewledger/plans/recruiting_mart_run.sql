-- uses: readiness_events, readiness_balance_daily, readiness_balance_monthly, conversion_counts, active_vs_invoiced
-- uses: user_project_history, candidate_list, active_enabled_assignments, attribute_values, hiring_target_totals
-- uses: recent_user_languages, project_opt_outs, acquisition_channels, qualification_steps, registration_steps
-- uses: registration_summary, quiz_attempt_results, removals_after_active, removals_never_active
SELECT 'readiness_events' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (user_id IS NULL OR project_id IS NULL) AS failures FROM readiness_events
UNION ALL SELECT 'readiness_balance_daily', count(*), NULL,
                 count(*) FILTER (project_id IS NULL OR event_date IS NULL) FROM readiness_balance_daily
UNION ALL SELECT 'readiness_balance_monthly', count(*), NULL, 0 FROM readiness_balance_monthly
UNION ALL SELECT 'conversion_counts', count(*), NULL, 0 FROM conversion_counts
UNION ALL SELECT 'active_vs_invoiced', count(*), NULL, 0 FROM active_vs_invoiced
UNION ALL SELECT 'user_project_history', count(*), count(DISTINCT user_id),
                 count(*) FILTER (user_id IS NULL OR project_id IS NULL) FROM user_project_history
UNION ALL SELECT 'candidate_list', count(*), count(DISTINCT user_id), 0 FROM candidate_list
UNION ALL SELECT 'active_enabled_assignments', count(*), count(DISTINCT user_id), 0 FROM active_enabled_assignments
UNION ALL SELECT 'attribute_values', count(*), count(DISTINCT user_id), 0 FROM attribute_values
UNION ALL SELECT 'hiring_target_totals', count(*), NULL, 0 FROM hiring_target_totals
UNION ALL SELECT 'recent_user_languages', count(*), count(DISTINCT user_id), 0 FROM recent_user_languages
UNION ALL SELECT 'project_opt_outs', count(*), count(DISTINCT user_id), 0 FROM project_opt_outs
UNION ALL SELECT 'acquisition_channels', count(*), count(DISTINCT user_id), 0 FROM acquisition_channels
UNION ALL SELECT 'qualification_steps', count(*), count(DISTINCT user_id), 0 FROM qualification_steps
UNION ALL SELECT 'registration_steps', count(*), count(DISTINCT user_id),
                 count(*) FILTER (user_id IS NULL OR project_id IS NULL) FROM registration_steps
UNION ALL SELECT 'registration_summary', count(*), count(DISTINCT user_id),
                 count(*) FILTER (user_id IS NULL OR project_id IS NULL) FROM registration_summary
UNION ALL SELECT 'quiz_attempt_results', count(*), count(DISTINCT user_id), 0 FROM quiz_attempt_results
UNION ALL SELECT 'removals_after_active', count(*), count(DISTINCT user_id), 0 FROM removals_after_active
UNION ALL SELECT 'removals_never_active', count(*), count(DISTINCT user_id), 0 FROM removals_never_active
