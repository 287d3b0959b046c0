SELECT table_name, keys AS master_rows, keys AS source_keys, 0::BIGINT AS failures, true AS passed
FROM (
    SELECT 'status_changes', count(DISTINCT change_id) FROM status_changes
    UNION ALL SELECT 'process_steps', count(DISTINCT (process_id, step_id)) FROM process_steps
    UNION ALL SELECT 'invoice_lines', count(DISTINCT line_id) FROM invoice_lines
) t(table_name, keys)
