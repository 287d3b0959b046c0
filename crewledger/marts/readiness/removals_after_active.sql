-- uses: project_removals, invoice_line_fact
SELECT * EXCLUDE (last_active),
       (SELECT bool_or(true) FROM invoice_line_fact f
        WHERE f.user_id = r.user_id AND f.project_id = r.project_id AND invoice_status = 'PAID') AS invoiced
FROM project_removals r
WHERE removed_at > last_active
