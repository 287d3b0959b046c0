-- uses: invoice_line_fact
SELECT assignment_id, user_id, project_id, locale_id, assignment_status,
       (SELECT min(start_date) FROM invoice_line_fact f WHERE f.user_id = a.user_id AND f.project_id = a.project_id)
           AS first_invoice,
       (SELECT max(start_date) FROM invoice_line_fact f WHERE f.user_id = a.user_id AND f.project_id = a.project_id)
           AS last_invoice,
       (SELECT max(s.date_created) FROM status_changes s
        WHERE s.user_id = a.user_id AND s.project_id = a.project_id AND new_status = 'REVOKED') AS last_revoked_at
FROM assignments a
