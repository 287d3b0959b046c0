-- uses: recent_logins, ip_risk_profile, shared_ip_pairs, paid_or_approved_amounts
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total, failures
FROM (
    SELECT 'recent_logins', count(*), count(quality_id), count(*) FILTER (log_id IS NULL OR user_id IS NULL)
    FROM recent_logins
    UNION ALL SELECT 'ip_risk_profile', count(*), count(*) FILTER (needs_review), count(*) - count(user_id)
              FROM ip_risk_profile
    UNION ALL SELECT 'shared_ip_pairs', count(*), count(*) FILTER (matched_status = 'TERMINATED'), 0
              FROM shared_ip_pairs
    UNION ALL SELECT 'paid_or_approved_amounts', count(*), sum(amount), 0 FROM paid_or_approved_amounts
) t(table_name, row_count, total, failures)
